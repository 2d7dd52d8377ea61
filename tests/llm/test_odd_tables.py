"""Test the edge-case behaviour shared by all operators that add columns to documents."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from querytoll.llm import corpus
from querytoll.llm.bpe import encode_texts
from querytoll.llm.crf import FeatureWeights, Tagger
from querytoll.llm.decontamination import find_contamination
from querytoll.llm.licenses import find_licenses
from querytoll.llm.quality import apply_quality_rules
from querytoll.llm.secret_scan import find_secrets
from querytoll.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.samples import make_docs

MODEL = ToxicityModel(
    Tagger(FeatureWeights(np.array([1]), np.array([1.0])), -5.0, 1.0), np.ones(3), -3.0
)
OPERATORS = {
    "toxicity": lambda docs: score_toxicity(docs, MODEL),
    "licenses": find_licenses,
    "contamination": lambda docs: find_contamination(
        docs, docs.sparkSession.sql("SELECT 1 AS item_id, 'b' AS text")
    ),
    "bpe": lambda docs: encode_texts(
        docs, corpus.vocabulary_path(corpus.MULTILINGUAL_RANKS)
    ),
    "secrets": find_secrets,
    "quality": apply_quality_rules,
}
# Names that could collide with the operators' intermediate columns.
INTERNAL_COLUMN_NAMES = [
    "result",
    "RESULT_",
    "findings",
    "row_key",
    "candidate_for",
    "data",
    "segment",
    "start",
    "a.b",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_extra_columns_and_overwrites_output_columns(spark, name):
    # The password is fake, and the last text is deliberately invalid UTF-8.
    docs = make_docs(
        spark, [None, "", "a b", "a b", "passwd=madeup"], [None, None, 1, 1, 1]
    )
    docs = docs.union(spark.sql("SELECT 2L, string(X'61FF20C3')"))
    baseline = OPERATORS[name](docs)
    output_columns = [
        column for column in baseline.columns if column not in docs.columns
    ]
    result = OPERATORS[name](
        docs.select(
            "*",
            *(
                lit("given").alias(column)
                for column in output_columns + INTERNAL_COLUMN_NAMES
            )
        )
    )

    baseline_rows = baseline.drop("text", "clean_text").toArrow().to_pylist()
    expected = [
        row | dict.fromkeys(INTERNAL_COLUMN_NAMES, "given") for row in baseline_rows
    ]
    actual = result.drop("text", "clean_text").toArrow().to_pylist()
    assert len(actual) == 6
    assert all(actual.count(row) == expected.count(row) for row in expected)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](make_docs(spark, [])).collect() == []
