"""Test prefix-table BPE encoding against tiktoken and check that round trips are lossless."""

import random
import unicodedata
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from querytoll.llm import chunks, corpus
from querytoll.llm.bpe import decode_ids, encode_texts, reencode_edits, text_encoder
from querytoll.llm.prefix_bpe import NO_TOKEN, PrefixEncoder, read_ranks
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_docs

RANKS_PATH = corpus.vocabulary_path(corpus.MULTILINGUAL_RANKS)
RANKS = read_ranks(RANKS_PATH)
EDGE_CASE_TEXT_STRATEGY = st.text("   \n\t\r'stlld1.aeé \u0085　\x1c中😀à", max_size=30)
PIECES = st.text("aeinrst", max_size=120).map(str.encode)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=chunks.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected():
    return make_tiktoken_encoding(RANKS).encode_ordinary


@pytest.fixture(scope="module")
def encoder():
    return text_encoder(RANKS)


@pytest.fixture(scope="module")
def pieces():
    return PrefixEncoder(RANKS)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
def test_whitespace_edge_cases_match_tiktoken(encoder, expected, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected, texts)
    )


def test_assigned_unicode_characters_match_tiktoken(encoder, expected):
    characters = (
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn", "Co")
    )
    texts = [f"a{char}1 {char}{char}  .{char}'s" for char in characters]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


@pytest.mark.parametrize("seed", range(8))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = rng.sample(
        [
            bytes(letters)
            for size in (2, 3, 4)
            for letters in product(b"ab", repeat=size)
        ],
        16,
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([code]) for code in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(400)]
    assert text_encoder(ranks).encode(
        pa.array(texts)
    ).to_pylist() == make_tiktoken_encoding(ranks).encode_ordinary_batch(texts)


@settings(deadline=None, database=None)
@given(PIECES, PIECES, PIECES, PIECES)
def test_incremental_prefix_table_updates_match_full_rebuild(
    pieces, head, old, new, tail
):
    def build_prefix_table(piece):
        return pieces.extend([NO_TOKEN], piece)

    assert pieces.extend(build_prefix_table(head), head + tail) == build_prefix_table(
        head + tail
    )
    edited = pieces.edit(
        build_prefix_table(head + old + tail),
        head + new + tail,
        len(head),
        len(head + new),
    )
    assert edited == build_prefix_table(head + new + tail)


def test_cache_eviction_does_not_change_token_ids(expected):
    encoder = text_encoder(RANKS, memo_bytes=0)
    for text in ("one two", "two three", "", "one two"):
        assert encoder.encode(pa.array([text])).to_pylist() == [expected(text)]


def test_full_cache_keeps_recurring_words_and_evicts_others():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([[len(word)] for word in words.to_pylist()], chunks.IDS)

    encoder = chunks.ChunkEncoder(encode_as_lengths, memo_bytes=500)
    for i in [*range(100, 300), 100]:
        assert encoder.encode(pa.array([f"common rare{i}"])).to_pylist() == [[6, 8]]
    assert (cache_misses.count("common"), cache_misses.count(" rare100")) == (1, 2)


def test_edge_case_texts_round_trip(spark, expected):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "ab" * 30_000]
    encoded = encode_texts(make_docs(spark, texts), RANKS_PATH, round_trip=True)
    assert collect_by_id(encoded, "ids", "decoded") == [
        (expected(text or ""), (text or "").encode()) for text in texts
    ]


def test_invalid_token_ids_decode_to_null(spark, expected):
    id_lists = [
        expected("né 😀"),
        [],
        None,
        [1, None],
        [-1],
        [len(RANKS)],
        [RANKS[b"\xff"]],
    ]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id bigint, ids array<int>"
    )
    assert collect_by_id(decode_ids(df, RANKS_PATH), "decoded") == [
        "né 😀".encode(),
        b"",
        None,
        None,
        None,
        None,
        b"\xff",
    ]


def test_incremental_reencoding_matches_full_encoding(spark, expected):
    rng = random.Random(2)
    parts = [
        ["".join(rng.choices("   \n'ste1.é ", k=rng.randint(0, 12))) for _ in range(4)]
        for _ in range(500)
    ]
    edits = [
        (head + new + tail, head + old + tail, expected(head + old + tail))
        for head, old, new, tail in parts
    ]
    edits += [
        ("now some", None, None),
        (None, "gone", expected("gone")),
        ("a b c d", "a b c", [1, 2, 3]),
    ]
    schema = "doc_id bigint, text string, old_text string, old_ids array<int>"
    df = spark.createDataFrame(
        [(doc_id, *edit) for doc_id, edit in enumerate(edits)], schema
    )
    assert collect_by_id(reencode_edits(df, RANKS_PATH), "ids") == [
        expected(text or "") for text, _, _ in edits
    ]
