"""Test that token files round-trip the IDs produced by the tokenizers library, in order."""

import random
from itertools import accumulate, chain

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from querytoll.llm import corpus
from querytoll.llm.token_files import (
    pack_planes,
    read_token_files,
    read_token_range,
    unpack_planes,
    write_token_files,
)
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_docs

TOKENIZER_PATH = corpus.vocabulary_path(corpus.BYTE_LEVEL_TOKENIZER)
_TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "'s",
    "word",
    "12",
    ".",
    "é",
    " ",
    "　",
    "😀",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "".join(random.Random(seed).choices(_TEXT_FRAGMENTS, k=seed % 40))
        for seed in range(400)
    ),
]


def get_expected_token_ids(texts, path=TOKENIZER_PATH):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


@pytest.fixture(scope="module")
def expected():
    return get_expected_token_ids(TEXTS)


@pytest.fixture(scope="module")
def folder(wide_spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens"))
    write_token_files(
        make_docs(wide_spark, TEXTS[::-1], range(len(TEXTS))[::-1]),
        path,
        TOKENIZER_PATH,
        chunk_ids=1000,
    )
    return path


def test_byte_planes_round_trip_and_detect_corruption():
    ids = np.array([0, 1, 255, 256, 65_536, 2**31 - 1] * 50)
    planes = pack_planes(ids)
    assert zstandard.decompress(planes[1]) == bytes([0, 0, 0, 1, 0, 255] * 50)
    assert unpack_planes(planes).tolist() == ids.tolist()
    # The last byte is deliberately corrupted.
    with pytest.raises(zstandard.ZstdError):
        unpack_planes([planes[0][:-1] + bytes([planes[0][-1] ^ 1]), *planes[1:]])


def test_documents_are_stored_contiguously_in_doc_id_order(spark, folder, expected):
    starts = accumulate(map(len, expected), initial=0)
    stored = collect_by_id(read_token_files(spark, folder), "start", "n_tokens", "ids")
    assert stored == [(start, len(ids), ids) for start, ids in zip(starts, expected)]
    binary_df = read_token_files(spark, folder, binary=True)
    assert collect_by_id(binary_df, "ids") == [
        np.array(ids, "<u4").tobytes() for ids in expected
    ]


def test_index_covers_stream_with_contiguous_compressed_chunks(spark, folder, expected):
    chunks = collect_by_id(
        spark.read.parquet(f"{folder}/index"),
        "start",
        "n_ids",
        "plane_bytes",
        "shard",
        key="start",
    )
    starts, sizes, plane_bytes, shards = zip(*chunks)
    assert list(accumulate(sizes, initial=0)) == [*starts, sum(map(len, expected))]
    assert max(sizes) == 1000
    assert len(set(shards)) > 1
    assert sum(map(sum, plane_bytes)) < 2 * sum(sizes)


def test_range_reads_match_stream_slices(spark, folder, expected):
    stream = list(chain.from_iterable(expected))
    for start, end in [
        (0, 1),
        (999, 2001),
        (len(stream) - 9000, len(stream) + 5),
        (7, 7),
    ]:
        chunks = collect_by_id(
            read_token_range(spark, folder, start, end), "ids", key="start"
        )
        assert list(chain.from_iterable(chunks)) == stream[start:end]


def test_existing_files_are_never_overwritten(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(make_docs(spark, ["a"]), folder, TOKENIZER_PATH)


def test_duplicate_doc_ids_are_preserved_and_nulls_sort_last(spark, tmp_path):
    docs_df = make_docs(
        spark, ["a", "b", "b", "c", None], [None, 5, 5, 5, -1]
    ).selectExpr("*", "1 AS split", "2 AS shard")
    write_token_files(docs_df, str(tmp_path), TOKENIZER_PATH)
    stored = collect_by_id(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", key="start"
    )
    assert stored == [(-1, 0), (5, 1), (5, 3), (5, 5), (None, 7)]


def test_empty_input_produces_empty_stream(spark, tmp_path):
    write_token_files(make_docs(spark, []), str(tmp_path), TOKENIZER_PATH)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 9).collect() == []


def test_non_byte_level_tokenizer_encodes_whole_texts(spark, tmp_path):
    path = corpus.vocabulary_path("word_bpe_49k.json")
    texts = TEXTS[-50:]
    write_token_files(make_docs(spark, texts), str(tmp_path), path)
    assert collect_by_id(
        read_token_files(spark, str(tmp_path)), "ids"
    ) == get_expected_token_ids(texts, path)
