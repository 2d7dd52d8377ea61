"""Corpus preprocessing pipeline: filter toxic text, deduplicate, decontaminate, mask secrets and tokenise.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns. This file belongs to `querytoll.llm`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from querytoll.llm import corpus
from querytoll.llm.bpe import encode_texts
from querytoll.llm.decontamination import find_contamination
from querytoll.llm.near_duplicates import drop_near_duplicates
from querytoll.llm.secret_scan import find_secrets, mask_secrets
from querytoll.llm.toxicity import fit_toxicity, score_toxicity
from querytoll.operators.lineage import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop all predicted as toxic. Without labels, drop nothing."""
    model = fit_toxicity(docs, corpus.training_labels(spark, sf_dir))
    return (
        score_toxicity(_nest_original_row(docs), model)
        .filter("predicted = 0")
        .select("given.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from those with only a small overlap."""
    contamination = find_contamination(
        _nest_original_row(docs), corpus.read_table(spark, sf_dir, "benchmark")
    )
    return _restore_original_row(
        contamination.filter("NOT contaminated"),
        col("clean_text"),
        is_changed=col("n_hit") > 0,
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask each detected secret without dropping any documents."""
    masked = mask_secrets(find_secrets(_nest_original_row(docs)))
    return _restore_original_row(masked, col("text"), is_changed=size("secrets") > 0)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, token `ids` and `n_tokens`. Null or empty text yields no tokens."""
    encoded = encode_texts(docs, corpus.vocabulary_path(corpus.MULTILINGUAL_RANKS))
    return encoded.select("doc_id", "ids", size("ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", mask_credentials),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet in the shared directory."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Nest the input row in a `given` struct so that operator outputs can't overwrite columns of the same name."""
    return docs.select("doc_id", "text", struct("*").alias("given"))


def _restore_original_row(df: DataFrame, text: Column, is_changed: Column) -> DataFrame:
    """Unnest the original row with the new `text`, updating `n_chars`, if present, where the text changed."""
    original_row = col("given").withField("text", text)
    if "n_chars" in df.schema["given"].dataType.names:
        original_row = original_row.withField(
            "n_chars", when(is_changed, length(text)).otherwise(col("given.n_chars"))
        )
    return df.select(original_row.alias("given")).select("given.*")
