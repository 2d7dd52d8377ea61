"""Vectorized tokenization of a batch of texts into flat arrays, with no per-word Python loop."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from querytoll.llm.batches import (
    binary_array,
    concat_bytes,
    sizes_to_offsets,
    to_python_list,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts:
    """The words of a batch of texts, with A-Z lowercased, indexed consecutively across the batch.

    Word `i` is `vocabulary[ids[i]]`, and text `t` spans the words from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, separators: bytes = NON_ALPHANUMERIC) -> None:
        self._data, self._text_offsets = concat_bytes(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        normalized = np.frombuffer(self._data.translate(translation_table), np.uint8)
        in_word = normalized != ord(" ")
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self._text_offsets] = True
        self._starts = np.flatnonzero(in_word & is_boundary[:-1])
        self._ends = np.flatnonzero(in_word & is_boundary[1:]) + 1

        encoded = binary_array(
            normalized[in_word], sizes_to_offsets(self._ends - self._starts)
        ).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy()
        self.bounds: np.ndarray = np.searchsorted(self._starts, self._text_offsets)
        self.counts: np.ndarray = np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word in `positions`."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in another `vocabulary`, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()[self.ids]
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word that is stable across processes."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_python_list(self.vocabulary)), np.uint64
        )

    def offsets(
        self, first: np.ndarray | int, last: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of words `first` through `last`, relative to their text."""
        text_start = self._code_points(self._text_offsets[self.text_of(first)])
        return (
            self._code_points(self._starts[first]) - text_start,
            self._code_points(self._ends[last]) - text_start,
        )

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self._data, np.uint8) & 0xC0 == 0x80)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each contiguous run selected by `mask` within a single text."""
        is_boundary = np.ones(len(mask) + 1, bool)
        is_boundary[1:-1] = mask[1:] != mask[:-1]
        is_boundary[self.bounds] = True
        return np.flatnonzero(mask & is_boundary[:-1]), np.flatnonzero(
            mask & is_boundary[1:]
        )
