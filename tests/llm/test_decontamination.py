"""Test the suffix automaton and contamination detection against a brute-force n-gram search."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from querytoll.llm.decontamination import find_contamination
from querytoll.llm.suffix_automaton import ItemAutomaton
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs,
    get_physical_plan,
    random_words,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def make_items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


def word_ngrams(words, size):
    return [words[start : start + size] for start in range(len(words) - size + 1)]


def find_occurrences(words, items, window):
    """Return (item index, start position, size) for every occurrence of an item's n-gram in `words`."""
    return {
        (item_id, start, size)
        for item_id, item in enumerate(items)
        if (size := min(window, len(item)))
        for start, ngram in enumerate(word_ngrams(words, size))
        if ngram in word_ngrams(item, size)
    }


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(SEQUENCES, max_size=4),
    st.lists(st.integers(0, 3), max_size=25),
    st.integers(1, 5),
)
def test_automaton_finds_all_ngrams_and_longest_match(items, words, window):
    automaton = ItemAutomaton(list(enumerate(items)), window)
    occurrences = set()
    for last, state, match_length in automaton.scan(words):
        size = automaton.window_size[state]
        occurrences |= {
            (item_id, last + 1 - size, size)
            for item_id in automaton.window_items[state]
        }
        suffixes = (words[start : last + 1] for start in range(last + 1))
        assert match_length == max(
            len(suffix)
            for suffix in suffixes
            if any(suffix in word_ngrams(item, len(suffix)) for item in items)
        )
    assert occurrences == find_occurrences(words, items, window)


@pytest.mark.parametrize("shard_bytes", [4 << 20, 100])
def test_contamination_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(5)
    items = [random_words(seed, rng.randint(2, 12), vocabulary=5) for seed in range(12)]
    texts = [
        random_words(100 + seed, rng.randint(0, 60), vocabulary=7) for seed in range(80)
    ]
    expected = []
    for words in texts:
        occurrences = find_occurrences(words, items, window=4)
        hit_positions = {
            start + offset for _, start, size in occurrences for offset in range(size)
        }
        clean_words = [
            word for position, word in enumerate(words) if position not in hit_positions
        ]
        expected.append(
            (
                len(words),
                len(hit_positions),
                sorted({str(item_id) for item_id, _, _ in occurrences}),
                clean_words,
            )
        )
    docs = make_docs(spark, map(" ".join, texts))
    benchmark = make_items(spark, enumerate(map(" ".join, items)))
    result = find_contamination(docs, benchmark, 4, shard_bytes=shard_bytes)
    actual = collect_by_id(result, "n_words", "n_hit", "item_ids", "clean_text")
    assert [(*counts, text.split()) for *counts, text in actual] == expected


def test_ignores_case_and_punctuation_and_thresholds_are_inclusive(spark):
    item = random_words(1, 20)
    leak = "--".join(item[3:16]).upper()
    texts = [
        f"é😀 ({leak})" + " x" * 246,
        f"{leak}" + " x" * 248,
        " ".join(item[:12]),
        f"{LONG_TEXT} {leak}",
    ]
    result = find_contamination(
        make_docs(spark, texts), make_items(spark, [(7, " ".join(item))])
    )
    assert collect_by_id(result, "n_hit", "contaminated") == [
        (13, True),
        (13, False),
        (0, False),
        (13, False),
    ]
    assert collect_by_id(result, "clean_text") == [
        "é😀 ()" + " x" * 246,
        " x" * 248,
        texts[2],
        LONG_TEXT + " ",
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_case_benchmark_items(spark):
    items = make_items(
        spark,
        [
            (10, "the same"),
            (10, "the same"),
            (9, "THE same"),
            (None, "one"),
            (3, None),
            (4, "?"),
        ],
    )
    result = find_contamination(make_docs(spark, EDGE_CASE_TEXTS[:6]), items)
    assert collect_by_id(result, "n_words", "n_hit", "item_ids", "contaminated") == [
        *[(0, 0, [], False)] * 3,
        (1, 1, [], True),
        (5, 0, [], False),
        (3, 2, ["10", "9"], True),
    ]
    assert (
        collect_by_id(
            find_contamination(
                make_docs(spark, EDGE_CASE_TEXTS), make_items(spark, [])
            ),
            "clean_text",
        )
        == EDGE_CASE_TEXTS
    )
