"""Test word tokenization and batch slicing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from querytoll.llm.batches import SLICE_BYTES, slices
from querytoll.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, TokenizedTexts

PATTERNS = {
    WHITE_SPACE: r"[^ \t-\r]+",
    NON_ALPHANUMERIC: r"[0-9A-Za-z\x80-\U0010ffff]+",
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aZ9 _\n\x00\x1cÉé 😀", max_size=12), max_size=6),
    st.sampled_from(list(PATTERNS)),
)
def test_tokens_and_offsets_match_regex_reference(texts, separators):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], separators
    )
    token_indices = np.arange(len(tokenized.ids))
    tokens = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    actual = zip(
        tokenized.text_of(token_indices),
        tokens,
        *tokenized.offsets(*[token_indices] * 2)
    )
    assert list(actual) == [
        (text_index, match[0].encode().lower(), *match.span())
        for text_index, text in enumerate(texts)
        for match in re.finditer(PATTERNS[separators], text)
    ]


def test_runs_do_not_cross_text_boundaries():
    tokenized = TokenizedTexts(pa.array(["a b", "", "c d e"]))
    first, last = tokenized.runs(np.array([False, True, True, False, True]))
    assert (first.tolist(), last.tolist()) == ([1, 2, 4], [1, 2, 4])


def test_slices_are_size_bounded_without_splitting_texts():
    texts = pa.array(["", "x" * 3 * SLICE_BYTES, "", "y" * SLICE_BYTES, "z"])
    assert list(slices(texts)) == [slice(0, 2), slice(2, 4), slice(4, 5)]
    assert list(slices(texts[:0])) == []
