"""Test the built-in queries on the sample data against plain SQL or reference libraries."""

import html
import re
import struct
import zlib
from hashlib import sha256
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from querytoll.cli import main
from querytoll.llm import queries
from querytoll.llm.__main__ import QUERIES
from querytoll.llm.secret_scan import BASE_RULES
from querytoll.plain_sql import plain_sql
from tests.comparing import assert_matches_sql
from tests.llm import test_bpe, test_secret_scan, test_token_files
from tests.llm.samples import collect_by_id


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def digest(values):
    return sha256(",".join(map(str, values)).encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_groups]
)
def test_query_matches_plain_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), plain_sql(query.__name__), data_dir)


def test_query_runs_from_cli(spark, data_dir, tmp_path):
    assert len(QUERIES) == 10
    assert (
        main(["license_matches", data_dir, "--save", str(tmp_path / "result")], QUERIES)
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).filter("license = 'MIT'").count()
        > 0
    )


def test_bpe_round_trip(spark, data_dir, texts):
    encoded = test_bpe.make_tiktoken_encoding(test_bpe.RANKS).encode_ordinary_batch(
        texts
    )
    actual = collect_by_id(
        queries.bpe_round_trip(spark, data_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == [
        (len(ids), digest(ids), digest([text])) for ids, text in zip(encoded, texts)
    ]


def test_token_file_contents(spark, data_dir, texts):
    encoded = test_token_files.get_expected_token_ids(texts)
    assert collect_by_id(
        queries.token_file_contents(spark, data_dir), "start", "n_tokens", "ids_crc32"
    ) == [
        (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for start, ids in zip(accumulate(map(len, encoded), initial=0), encoded)
    ]


def test_secret_spans(spark, data_dir, texts):
    expected = []
    for text in texts:
        spans = test_secret_scan.brute_force(text, BASE_RULES)
        counts = (sum(kind == rule.kind for kind, _, _ in spans) for rule in BASE_RULES)
        expected.append(
            (*counts, digest(f"{kind}:{start}:{end}" for kind, start, end in spans))
        )
    assert (
        collect_by_id(
            queries.secret_spans(spark, data_dir),
            "n_assign",
            "n_access",
            "n_hex",
            "base_sha256",
        )
        == expected
    )


def test_license_matches(spark, data_dir, texts):
    notice_counts = [
        len(re.findall(r"(?im)^.*(licensed? |mit license|rights reserved)", text))
        for text in texts
    ]
    assert any(notice_counts)
    assert (
        collect_by_id(queries.license_matches(spark, data_dir), "n_matches")
        == notice_counts
    )


def test_page_texts(spark, data_dir):
    pages = (
        pq.read_table(f"{data_dir}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    articles = (re.search("(?s)<article>(.*)</article>", page)[1] for page in pages)
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert (
        collect_by_id(queries.page_texts(spark, data_dir), "text", key="page_id")
        == expected
    )


def test_formatted_chats(spark, data_dir):
    sort_keys = [("conv_id", "ascending"), ("turn", "ascending")]
    turns = pq.read_table(f"{data_dir}/conversations.parquet").sort_by(sort_keys)
    rendered = "".join(
        collect_by_id(queries.formatted_chats(spark, data_dir), "text", key="conv_id")
    )
    expected = "".join(
        f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
        for turn in turns.to_pylist()
    )
    assert rendered.replace("<|im_start|>assistant\n<|im_end|>\n", "") == expected
