"""Store token ids on disk as separately compressed byte planes with a chunk index.

The ids of all documents form one stream. It is stored in a directory as two Parquet tables, so Spark handles commits
on any file system and a failed task leaves no partial output:

- `segments`: one row per group of consecutive whole documents, covering a few megabytes of text. Each row lists its
  `documents` and stores their ids in fixed-size `chunks`, the last of which may be shorter. A chunk is four zstandard
  frames, one per byte plane, least significant first. The high planes are nearly constant and compress very well.
- `index`: one row per chunk, with its position in the stream and the compressed size of each plane.

A `shard` is the part of the stream written by one task, and `offset` is a segment's start position within its shard.
"""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from querytoll.llm.batches import (
    binary_array,
    concat_bytes,
    list_array,
    sizes_to_offsets,
    broadcast_per_worker,
    to_python_list,
    slices,
)
from querytoll.llm.chunks import CUT_MARKS, CUT_SPACES, IDS, ChunkEncoder
from querytoll.llm.columns import sanitize_text

# Token ids are stored as little-endian 32-bit integers.
ID_TYPE = np.dtype("<i4")

_SEGMENT_TEXT_BYTES = 3 << 20
_CACHE_BYTES = 80 << 20

_SEGMENT_SCHEMA = (
    "offset bigint, n_ids bigint, documents array<struct<doc_id: bigint, n_tokens: bigint>>,"
    " chunk_ids int, plane_bytes array<array<int>>, chunks array<array<binary>>"
)
# Segments are large and already compressed. Small row groups let range reads skip most of a file.
_SEGMENT_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def pack_planes(ids: np.ndarray, level: int = 1) -> list[bytes]:
    """Transpose a block of ids into byte planes, least significant first, and compress each plane."""
    planes = ids.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return [compressor.compress(np.ascontiguousarray(plane)) for plane in planes]


def unpack_planes(planes: list[bytes]) -> np.ndarray:
    """Decompress byte planes into a block of ids. Raises `zstandard.ZstdError` if a plane is corrupt."""
    columns = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    return np.column_stack(columns).view(ID_TYPE).ravel()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int = 0,
    chunk_ids: int = 1 << 16,
    level: int = 1,
) -> None:
    """Encode each text with a `tokenizers` file, append `eos_id`, and write all ids in ascending `doc_id` order.

    A null or empty text produces only the EOS token. Rows with a null `doc_id` sort last, and rows with a duplicate
    `doc_id` are all written, ordered by text hash. Other columns are ignored, and empty input produces an empty stream.
    The tables under `path` must not already exist. Texts are range-partitioned once; token ids are never shuffled.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_per_worker(
        spark, _build_encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, but by default `tokenizers` starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        offset = 0
        for batch in batches:
            for row_slice in slices(batch["text"], _SEGMENT_TEXT_BYTES):
                encoded = get_encoder().encode(batch["text"][row_slice])
                token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
                ids = np.insert(
                    encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
                )
                documents = pa.StructArray.from_arrays(
                    [batch["doc_id"][row_slice], token_counts + 1],
                    ["doc_id", "n_tokens"],
                )
                yield _build_segment(offset, documents, ids, chunk_ids, level)
                offset += len(ids)

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    # Salt with the input partition id so that exact duplicate rows can be spread across tasks.
    texts = texts.withColumn("split", spark_partition_id())
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "split"]
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("split")
    )
    segments = sorted_texts.mapInArrow(encode_segments, _SEGMENT_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    segments.write.options(**_SEGMENT_FILE_OPTIONS).parquet(f"{path}/segments")
    _build_chunk_index(spark.read.parquet(f"{path}/segments")).write.parquet(
        f"{path}/index"
    )


def _build_segment(
    offset: int, documents: pa.Array, ids: np.ndarray, chunk_ids: int, level: int
) -> pa.RecordBatch:
    chunks = [
        pack_planes(ids[start : start + chunk_ids], level)
        for start in range(0, len(ids), chunk_ids)
    ]
    columns = {
        "offset": [offset],
        "n_ids": [len(ids)],
        "documents": list_array(documents, np.array([0, len(documents)])),
        "chunk_ids": pa.array([chunk_ids], pa.int32()),
        "plane_bytes": pa.array(
            [[list(map(len, planes)) for planes in chunks]],
            pa.list_(pa.list_(pa.int32())),
        ),
        "chunks": [chunks],
    }
    return pa.record_batch(columns)


def _build_chunk_index(segments: DataFrame) -> DataFrame:
    """Compute each chunk's stream position. The unpartitioned window sees only one row per shard (write task)."""
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_sizes = segments.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_starts = shard_sizes.select(
        "shard", zeroifnull(F.sum("size").over(preceding_window)).alias("shard_start")
    )
    chunks = segments.selectExpr(
        "shard",
        "offset",
        "n_ids",
        "chunk_ids",
        "posexplode(plane_bytes) AS (chunk, planes)",
    )
    return chunks.join(broadcast(shard_starts), "shard").selectExpr(
        "shard",
        "offset",
        "chunk",
        "shard_start + offset + bigint(chunk) * chunk_ids AS start",
        "least(chunk_ids, n_ids - bigint(chunk) * chunk_ids) AS n_ids",
        "planes AS plane_bytes",
    )


def read_token_files(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Return each document's `doc_id`, `start` position in the stream, `n_tokens` and `ids`, including the EOS token.

    If `binary` is set, `ids` holds little-endian int32 bytes instead of an array. No large data is shuffled.
    """

    def unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, documents, chunks in zip(*batch.columns):
                doc_ids, token_counts = documents.values.flatten()
                offsets = sizes_to_offsets(token_counts.to_numpy())
                ids = np.concatenate(
                    [unpack_planes(planes) for planes in chunks.as_py()]
                )
                ids = (
                    binary_array(ids, offsets * ids.itemsize).cast(pa.binary())
                    if binary
                    else list_array(ids, offsets)
                )
                columns = {
                    "doc_id": doc_ids,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": token_counts,
                    "ids": ids,
                }
                yield pa.record_batch(columns)

    shard_starts = (
        spark.read.parquet(f"{path}/index")
        .filter("offset = 0 AND chunk = 0")
        .select("shard", "start")
    )
    segments = spark.read.parquet(f"{path}/segments").join(
        broadcast(shard_starts), "shard"
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if binary else 'array<int>'}"
    return segments.selectExpr(
        "start + offset AS start", "documents", "chunks"
    ).mapInArrow(unpack_segments, schema)


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the stream range [`start`, `end`) as one row of `start` and `ids` per chunk.

    Overlapping chunks are looked up in the index. Only those are decompressed, and files without any are skipped.
    """

    def unpack_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array([unpack_planes(planes) for planes in chunks.to_pylist()], IDS)

    overlap_start = greatest("start", lit(start))
    overlap_end = least(col("start") + col("n_ids"), lit(end))
    index_entries = spark.read.parquet(f"{path}/index").filter(
        overlap_start < overlap_end
    )
    segment_key = struct("shard", "offset")
    min_key, max_key = (
        bound or (0, 0)
        for bound in index_entries.agg(F.min(segment_key), F.max(segment_key)).first()
    )
    segments = (
        spark.read.parquet(f"{path}/segments")
        .filter(
            f"shard > {min_key[0]} OR shard = {min_key[0]} AND offset >= {min_key[1]}"
        )
        .filter(
            f"shard < {max_key[0]} OR shard = {max_key[0]} AND offset <= {max_key[1]}"
        )
    )
    chunks = segments.selectExpr(
        "shard", "offset", "posexplode(chunks) AS (chunk, planes)"
    )
    ids = arrow_udf(unpack_chunks, "array<int>")("planes")
    ids_in_range = F.slice(
        ids,
        (overlap_start - col("start") + 1).cast("int"),
        (overlap_end - overlap_start).cast("int"),
    )
    return chunks.join(index_entries, ["shard", "offset", "chunk"]).select(
        overlap_start.alias("start"), ids_in_range.alias("ids")
    )


class _HuggingFaceEncoder:
    """A Hugging Face tokenizer with padding and truncation disabled, pickled as its JSON definition."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # A byte-level vocabulary represents each byte as one character.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )

    def __reduce__(self) -> tuple:
        return _HuggingFaceEncoder, (self._definition,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            to_python_list(texts), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], IDS)

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks in batches, then recover the chunk boundaries from each token's byte length."""
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        batches = batched(to_python_list(chunks), 512)
        ids = np.fromiter(
            chain.from_iterable(encode([batch])[0].ids for batch in batches), np.int32
        )
        _, chunk_offsets = concat_bytes(chunks)
        return list_array(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), chunk_offsets),
        )


def _build_encoder(definition: str) -> ChunkEncoder | _HuggingFaceEncoder:
    """Return a chunk-deduplicating encoder for plain byte-level BPE (the ids are identical), else a whole-text one."""
    config = json.loads(definition)
    hf_encoder = _HuggingFaceEncoder(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and config["normalizer"] is None
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and all(
            set(CUT_SPACES + CUT_MARKS).isdisjoint(token["content"].encode())
            for token in config["added_tokens"]
        )
    )
    return (
        ChunkEncoder(hf_encoder.encode_chunks, _CACHE_BYTES)
        if is_plain_bpe
        else hf_encoder
    )
