"""Word-level caching for byte-level tokenizers that pre-tokenise with `SPLIT_PATTERN`.

No match of that pattern contains whitespace after non-whitespace, or a period or comma after a letter. A text can
therefore be split at those positions and the ids of its chunks concatenated. Most chunks are previously seen words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from querytoll.llm.batches import binary_array, concat_bytes, list_array

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimiters that can start a new chunk.
CUT_SPACES, CUT_MARKS = b" \n", b".,"

IDS = pa.list_(pa.int32())

# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def chunk_starts(data: bytes) -> np.ndarray:
    """Return the offsets in UTF-8 `data` where a pattern match is guaranteed to start, regardless of context."""
    codes = np.frombuffer(data, np.uint8)
    delimiter_table = bytes(code in CUT_SPACES + CUT_MARKS for code in range(256))
    candidates = (
        np.flatnonzero(np.frombuffer(data.translate(delimiter_table), bool)[2:]) + 2
    )
    prev_byte = codes[candidates - 1]
    follows_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    prev_two_bytes = codes[candidates - 2].astype(np.uint16) << 8 | prev_byte
    may_follow_space = (prev_byte <= ord(" ")) | np.isin(
        prev_two_bytes, _UNICODE_SPACE_SUFFIXES
    )
    return candidates[
        np.where(codes[candidates] > ord(" "), follows_letter, ~may_follow_space)
    ]


class ChunkEncoder:
    """Encodes texts chunk by chunk with `encode_chunks`, caching about `memo_bytes` of results.

    Most distinct chunks never recur, so a full cache evicts every entry that has had no hit since the last eviction.
    Each call scans the whole cache once, so use larger batches with a larger cache.
    """

    def __init__(
        self, encode_chunks: Callable[[pa.Array], pa.Array], memo_bytes: int
    ) -> None:
        self._encode_chunks = encode_chunks
        self._memo_bytes = memo_bytes
        self._memo = pa.table(
            {"chunk": pa.array([], pa.large_string()), "ids": pa.array([], IDS)}
        )
        self._has_recurred = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = concat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[chunk_starts(data)] = is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = (
            binary_array(data, chunk_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        encoded = self._look_up(chunks.dictionary).take(chunks.indices)
        return list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        while len(self._memo) and self._memo.nbytes > self._memo_bytes:
            self._memo = self._memo.filter(self._has_recurred)
            self._has_recurred = np.zeros(len(self._memo), bool)
        indices = pc.index_in(self._memo["chunk"], chunks)
        hits = self._memo.filter(indices.is_valid())
        hit_idx = indices.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(chunks)), hit_idx)
        new_chunks = chunks.take(miss_idx)
        misses = pa.table({"chunk": new_chunks, "ids": self._encode_chunks(new_chunks)})
        self._memo = pa.concat_tables([self._memo, misses])
        self._has_recurred = np.append(
            self._has_recurred | indices.is_valid().to_numpy(),
            np.zeros(len(misses), bool),
        )
        return (
            pa.concat_tables([hits, misses])["ids"]
            .combine_chunks()
            .take(np.argsort(np.append(hit_idx, miss_idx)))
        )
