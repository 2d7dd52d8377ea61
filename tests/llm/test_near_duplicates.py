"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from querytoll.llm import near_duplicates
from querytoll.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from querytoll.llm.sketches import Similarity
from tests.comparing import rows_of
from tests.llm.samples import LONG_TEXT, collect_by_id, make_docs, random_words


def brute_force_groups(texts, percent):
    tokenized_texts = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in tokenized_texts
    ]
    groups = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (len(shingles), group, doc_id == group)
        for doc_id, (shingles, group) in enumerate(zip(shingle_sets, groups))
    ]


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


def make_near_duplicate_texts():
    """Clouds of variants around the threshold, a chain, a common passage, and very short texts."""
    rng = random.Random(1)
    passage = random_words(1, 70)
    chain = random_words(2, 400)
    texts = [
        apply_random_edits(random_words(3, 150), rng, rng.randint(0, 5))
        for _ in range(70)
    ]
    texts += [apply_random_edits(random_words(4, 200), rng, 2) for _ in range(50)]
    texts += [chain[start : start + 100] for start in range(0, 300, 7)]
    texts += [random_words(100 + size, size) + passage for size in range(45)]
    texts += [random_words(5, 30)[:size] for size in range(30)] + [
        random_words(seed, 80) for seed in range(200, 230)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("session", "percent", "block_nodes"), [("spark", 80, 200), ("wide_spark", 85, 8)]
)
def test_groups_match_brute_force_regardless_of_block_size(
    request, session, percent, block_nodes
):
    texts = make_near_duplicate_texts()
    result = find_near_duplicates(
        make_docs(request.getfixturevalue(session), texts),
        Similarity(percent),
        block_nodes,
    )
    assert collect_by_id(
        result, "n_shingles", "component_id", "kept"
    ) == brute_force_groups(texts, percent)


def test_similarity_threshold_is_exact_and_inclusive(spark):
    texts = []
    for seed, (n_shingles, n_shared) in enumerate(
        [(20, 17), (100, 85), (100, 84), (2000, 1700), (2000, 1699)] * 12
    ):
        words = random_words(seed, n_shingles + 4)
        texts += [" ".join(words), " ".join(words[: n_shared + 4])]
    kept_flags = collect_by_id(
        find_near_duplicates(make_docs(spark, texts), Similarity(85)), "kept"
    )
    assert kept_flags[::2] == [True] * 60
    assert kept_flags[1::2] == [False, False, True, False, True] * 12


def make_texts_with_shared_passage(n_extra_words, n_texts):
    return [
        random_words(2, 150) + random_words(9 + i, n_extra_words)
        for i in range(n_texts)
    ]


@pytest.mark.parametrize(
    ("original", "others", "n_groups", "trips"),
    [
        pytest.param(
            random_words(1, 300),
            make_texts_with_shared_passage(200, 1000),
            1001,
            1,
            id="a common passage",
        ),
        pytest.param(
            random_words(1, 300),
            make_texts_with_shared_passage(60, 1000),
            1001,
            1,
            id="texts that are mostly a passage",
        ),
        pytest.param(
            random_words(1, 300),
            [random_words(1, 300)[:size] for size in (200, 201)],
            2,
            2,
            id="excerpts for all to meet",
        ),
        pytest.param(
            random_words(2, 150) + random_words(1, 90),
            make_texts_with_shared_passage(60, 2000),
            2001,
            1,
            id="the passage in the original",
        ),
    ],
)
def test_large_group_among_other_texts_scales_linearly(
    spark, monkeypatch, original, others, n_groups, trips
):
    rng = random.Random(4)
    original_link_in_cells = near_duplicates._link_in_cells
    cell_sizes = []

    def spy_link_in_cells(cell_assignments, similarity):
        cell_sizes.extend(
            size
            for (size,) in rows_of(cell_assignments.groupBy("cell").count(), "count")
        )
        return original_link_in_cells(cell_assignments, similarity)

    monkeypatch.setattr(near_duplicates, "_link_in_cells", spy_link_in_cells)
    texts = [apply_random_edits(original, rng, 1) for _ in range(1000)] + others
    result = find_near_duplicates(
        make_docs(spark, map(" ".join, texts)), block_nodes=50
    )
    assert result.filter("kept").count() == n_groups
    assert max(cell_sizes) < 3 * 50
    # Excluding the hub or the two excerpts replicated to each cell, a text is assigned to at most `trips` cells.
    assert sum(cell_sizes) - trips * len(cell_sizes) < trips * len(texts)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Few Words"),
        (6, "few\twords "),
        (7, "few words more"),
        (8, "É"),
        (9, "é"),
        (10, "repeated row"),
        (10, "repeated row"),
        (10, "same id"),
        (11, "same id"),
        (None, "few words"),
        (None, "no id"),
        (12, LONG_TEXT),
        (13, LONG_TEXT + " end"),
    ]
    docs = make_docs(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    docs = docs.selectExpr(
        "*", "1 AS row_key", "2 AS kept", "3 AS named_id", "4 AS node", "5 AS count"
    )
    assert rows_of(find_near_duplicates(docs), "doc_id", "component_id", "kept") == [
        *((doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5)),
        (6, 5, False),
        *((doc_id, doc_id, True) for doc_id in (7, 8, 9, 10, 10, 10)),
        (11, 10, False),
        (12, 12, True),
        (13, 12, False),
        (None, 5, False),
        (None, None, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_by_id(deduplicated, "doc_id") == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        10,
        12,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_docs(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="sketches of this size"):
        Similarity(percent=20, sketch_size=16)
