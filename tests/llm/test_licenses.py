"""Test patience alignment against brute force, and the license scanner on realistic notices."""

from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from querytoll.llm.license_templates import TEMPLATES, Template
from querytoll.llm.licenses import LicenseScanner, find_licenses
from querytoll.llm.patience import align, longest_increasing_subsequence
from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS, collect_by_id, make_docs

SCANNER = LicenseScanner(TEMPLATES, min_coverage=0.8)
WORDS = st.lists(st.integers(0, 6), max_size=14)


def strip_template_braces(template: Template) -> str:
    return template.text.replace("{", "").replace("}", "")


def scan(*texts: str) -> list[list[tuple[str, str]]]:
    rows = zip(texts, SCANNER.scan(pa.array(texts)).to_pylist())
    return [
        [(match["license"], text[match["start"] : match["end"]]) for match in matches]
        for text, matches in rows
    ]


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    increasing_subseqs = (
        subseq
        for size in range(9)
        for subseq in combinations(values, size)
        if list(subseq) == sorted(subseq)
    )
    actual = longest_increasing_subsequence(list(enumerate(values)))
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(actual))
    assert (
        len(actual) == len(align(values, range(8))) == max(map(len, increasing_subseqs))
    )


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_aligns_equal_words_in_order_with_no_shared_words_in_gaps(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    for (a, b), (c, d) in pairwise([(-1, -1), *pairs, (len(text), len(template))]):
        assert a < c and b < d
        assert set(text[a + 1 : c]).isdisjoint(template[b + 1 : d])


def test_aligns_words_that_are_unique_only_within_a_gap():
    assert align("q x A q x B q x".split(), "x r A x r B x r".split()) == [
        (1, 0),
        (2, 2),
        (4, 3),
        (5, 5),
        (7, 6),
    ]


def test_each_template_matches_only_itself():
    actual = SCANNER.scan(
        pa.array(
            [
                f"Of the text. {strip_template_braces(template)} The end."
                for template in TEMPLATES
            ]
        )
    ).to_pylist()
    assert [
        [(match["license"], match["coverage"]) for match in row] for row in actual
    ] == [[(template.license, 1.0)] for template in TEMPLATES]


def test_adjacent_and_repeated_notices_match_separately():
    mit = "Released under the MIT License"
    apache = "LICENSED under the Apache License, Version 2.0"
    assert scan(f"é😀 {mit}. {apache}.\n{mit}.\n{mit}.") == [
        [("MIT", mit), ("Apache-2.0", apache)] + [("MIT", mit)] * 2
    ]


def test_similar_wording_without_keywords_does_not_match():
    texts = [
        "Released under the Other License.",
        "All human rights are reserved",
        "Released under the",
        "MIT License",
    ]
    assert scan(*texts) == [[]] * 4


def test_coverage_is_fraction_of_template_words_matched(spark):
    words = [f"t{i}" for i in range(20)]
    edited = [*words[:5], "Acme", "Ltd", *words[5:9], "changed", *words[11:]]
    docs = make_docs(
        spark, [" ".join(edited), " ".join(words[:15]), " ".join(reversed(words))]
    )
    result = find_licenses(docs, [Template("Made-Up", " ".join(words))])
    assert collect_by_id(result, "license", "coverage") == [
        ("Made-Up", pytest.approx(0.9)),
        (None, 0),
        (None, 0),
    ]


def test_edge_case_texts_have_no_license_and_ties_resolve_to_first_match(spark):
    result = find_licenses(
        make_docs(
            spark,
            [
                *EDGE_CASE_TEXTS,
                LONG_TEXT + " All rights reserved. Licensed under CC BY 4.0.",
            ],
        )
    )
    assert collect_by_id(result, "license") == [None] * len(EDGE_CASE_TEXTS) + [
        "LicenseRef-All-Rights-Reserved"
    ]
