"""Byte-level BPE encoding, incremental re-encoding and decoding from a rank file, without special tokens.

The rank file is read on the driver and shipped to the executors. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from querytoll.llm.batches import (
    list_array,
    sizes_to_offsets,
    broadcast_per_worker,
    to_python_list,
    make_text_udf,
)
from querytoll.llm.chunks import IDS, SPLIT_PATTERN, ChunkEncoder, chunk_starts
from querytoll.llm.columns import sanitize_text, with_struct_fields
from querytoll.llm.prefix_bpe import PrefixEncoder, read_ranks

# Each worker needs memory for a cache of this size, plus several times the size of the slice being encoded.
_CACHE_BYTES = 24 << 20
_SLICE_BYTES = _CACHE_BYTES // 16


def encode_texts(
    docs: DataFrame, ranks_path: str, round_trip: bool = False
) -> DataFrame:
    """Add the token `ids` of each text, encoding each split-pattern match separately. Null or empty text has no ids.

    With `round_trip`, also decode the ids in the same pass and add the bytes as `decoded`.
    """
    ranks = read_ranks(ranks_path)
    get_encoder = broadcast_per_worker(docs.sparkSession, text_encoder(ranks))
    decode_table = _build_decode_table(ranks)
    result_type = pa.struct(
        {"ids": IDS, "decoded": pa.binary()} if round_trip else {"ids": IDS}
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(
            [ids, _decode(ids, decode_table)] if round_trip else [ids], type=result_type
        )

    return with_struct_fields(
        docs, make_text_udf(encode, result_type, _SLICE_BYTES)(sanitize_text())
    )


def decode_ids(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, which is null if the list is null or has a null or unknown id."""
    decode_table = _build_decode_table(read_ranks(ranks_path))

    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, decode_table)

    return docs.withColumn("decoded", arrow_udf(decode, "binary")("ids"))


def reencode_edits(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Incrementally encode each edited `text` into `ids`, reusing the `old_ids` of its `old_text`.

    Only the words from the first to the last change are encoded, so the cost of an append scales with the appended
    text. Falls back to encoding the whole text if the old ids are null or don't decode to the old text.
    """
    ranks = read_ranks(ranks_path)
    get_encoder = broadcast_per_worker(docs.sparkSession, text_encoder(ranks))
    decode_table = _build_decode_table(ranks)
    token_sizes = pc.binary_length(decode_table).fill_null(0).to_numpy()

    def reencode(texts: pa.Array, old_texts: pa.Array, old_ids: pa.Array) -> pa.Array:
        reusable_mask = pc.equal(_decode(old_ids, decode_table), old_texts).to_pylist()
        prefix_ids, changed_texts, suffix_ids = [], [], []
        for text, old, ids, can_reuse in zip(
            to_python_list(texts), to_python_list(old_texts), old_ids, reusable_mask
        ):
            old, ids = (
                (old, ids.values.to_numpy())
                if can_reuse
                else (b"", np.zeros(0, np.int32))
            )
            prefix_len, suffix_len = _unchanged_chunk_bytes(old, text)
            start, end = np.searchsorted(
                sizes_to_offsets(token_sizes[ids]), [prefix_len, len(old) - suffix_len]
            )
            prefix_ids.append(ids[:start])
            changed_texts.append(text[prefix_len : len(text) - suffix_len])
            suffix_ids.append(ids[end:])
        changed_ids = (
            get_encoder()
            .encode(pa.array(changed_texts, pa.binary()))
            .to_numpy(zero_copy_only=False)
        )
        return pa.array(
            map(np.concatenate, zip(prefix_ids, changed_ids, suffix_ids)), IDS
        )

    text_cols = [
        sanitize_text(column).cast("binary") for column in ("text", "old_text")
    ]
    return docs.withColumn(
        "ids", arrow_udf(reencode, "array<int>")(*text_cols, "old_ids")
    )


def text_encoder(
    ranks: dict[bytes, int], memo_bytes: int = _CACHE_BYTES
) -> ChunkEncoder:
    """Build the caching encoder that tasks use to encode whole texts."""
    prefix_encoder = PrefixEncoder(ranks)
    pattern = regex.compile(SPLIT_PATTERN)

    def encode_chunk(chunk: str) -> list[int]:
        return [
            token
            for piece in pattern.findall(chunk)
            for token in prefix_encoder.encode(piece.encode())
        ]

    return ChunkEncoder(
        lambda chunks: pa.array(map(encode_chunk, to_python_list(chunks)), IDS),
        memo_bytes,
    )


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build a lookup table from token id to bytes, with null for unused ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())


def _decode(ids: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = decode_table.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(decode_table)))
    )
    decoded = pc.binary_join(
        list_array(
            tokens, sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ),
        b"",
    )
    return pc.if_else(ids.is_valid(), decoded, None)


def _unchanged_chunk_bytes(old: bytes, new: bytes) -> tuple[int, int]:
    """Return the byte lengths of the common prefix and suffix, counting whole chunks only."""
    prefix_len = _common_prefix_length(old, new)
    suffix_len = _common_prefix_length(old[prefix_len:][::-1], new[prefix_len:][::-1])
    aligned_prefix_len = chunk_starts(new[:prefix_len]).max(initial=0)
    return aligned_prefix_len, suffix_len - chunk_starts(
        new[len(new) - suffix_len :]
    ).min(initial=suffix_len)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    mismatches = (
        np.frombuffer(left, np.uint8)[:size] != np.frombuffer(right, np.uint8)[:size]
    )
    return int(mismatches.argmax()) if mismatches.any() else size
