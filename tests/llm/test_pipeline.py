"""Test the corpus pipeline on a synthetic corpus with an injected case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from querytoll.llm import corpus
from querytoll.llm.bpe import decode_ids
from tests.llm.samples import LONG_TEXT, collect_by_id, make_docs, random_words

BENCHMARK_ITEM = " ".join(random_words(1000, 20))
CLEAN_TEXTS = [" ".join(random_words(seed, 60)) for seed in range(60)]
LONG_DOCUMENT = " ".join(random_words(1001, 900))
# Maps each input text to its expected output, or to None if it is dropped. The insults and the password are fake.
INJECTED_TEXTS = {
    **{
        f"{' '.join(random_words(seed, 60))} snargle w1 grubnik": None
        for seed in range(100, 120)
    },
    CLEAN_TEXTS[0].upper(): None,
    f"{CLEAN_TEXTS[1]} more": None,
    f"Question: {BENCHMARK_ITEM}": None,
    f"{LONG_DOCUMENT} [{BENCHMARK_ITEM}]": f"{LONG_DOCUMENT} []",
    "log in with password: madeup123 today": "log in with password: [REDACTED] today",
}
TEXTS = [*CLEAN_TEXTS, *INJECTED_TEXTS]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": {
            "doc_id": range(len(TEXTS)),
            "text": TEXTS,
            "n_chars": list(map(len, TEXTS)),
        },
        "labels": {
            "doc_id": range(len(TEXTS)),
            "toxic": [int("snargle" in text) for text in TEXTS],
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_handles_injected_cases_and_preserves_clean_documents(spark, data_dir):
    decoded = decode_ids(
        corpus_pipeline.run(spark, data_dir),
        corpus.vocabulary_path(corpus.MULTILINGUAL_RANKS),
    )
    expected = enumerate([*CLEAN_TEXTS, *INJECTED_TEXTS.values()])
    assert collect_by_id(decoded, "doc_id", "decoded") == [
        (doc_id, text.encode()) for doc_id, text in expected if text
    ]


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.remove_benchmark_passages, corpus_pipeline.mask_credentials],
)
def test_updates_n_chars_when_text_changes(spark, data_dir, stage):
    rows = collect_by_id(
        stage(spark, corpus.read_table(spark, data_dir, "documents"), data_dir),
        "text",
        "n_chars",
    )
    assert any(text not in TEXTS for text, _ in rows)
    assert all(len(text) == n_chars for text, n_chars in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_clean_edge_case_rows_and_all_columns(
    spark, data_dir, name, stage
):
    docs = make_docs(
        spark,
        [None, "", "no id", "one id", "two texts", LONG_TEXT],
        [1000, 1001, None, 1002, 1002, 1003],
    )
    extra_columns = (
        "score",
        "predicted",
        "kept",
        "contaminated",
        "secrets",
        "given",
        "ids",
    )
    docs = docs.selectExpr(
        "*",
        "bigint(NULL) AS n_chars",
        *(f"'given' AS {column}" for column in extra_columns),
    )
    result = stage(spark, docs, data_dir)
    if name == "bpe_encoding":
        assert [count > 0 for count in collect_by_id(result, "n_tokens")] == [
            False,
            False,
            True,
            True,
            True,
            True,
        ]
    else:
        assert result.dtypes == docs.dtypes
        assert sorted(result.collect(), key=str) == sorted(docs.collect(), key=str)
    assert stage(spark, docs.filter("false"), data_dir).collect() == []
