"""Queries that run each corpus operator on a full table in a data directory, with output easy to store and compare."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from querytoll.llm import corpus
from querytoll.llm.bpe import encode_texts
from querytoll.llm.chat import format_chats
from querytoll.llm.columns import joined_sha256
from querytoll.llm.corpus import read_table
from querytoll.llm.decontamination import find_contamination
from querytoll.llm.html_text import extract_main_text
from querytoll.llm.licenses import find_licenses
from querytoll.llm.near_duplicates import find_near_duplicates
from querytoll.llm.quality import BASE_THRESHOLDS, apply_quality_rules
from querytoll.llm.secret_scan import BASE_RULES, find_secrets
from querytoll.llm.sketches import Similarity
from querytoll.llm.token_files import read_token_files, write_token_files
from querytoll.llm.toxicity import fit_toxicity, score_toxicity
from querytoll.operators.lineage import new_folder


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's `fields` with colons."""
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Training excludes the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, corpus.training_labels(spark, data_dir))
    )
    spans = _format_spans("toxic_spans", "start", "end")
    return scored_df.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        "predicted",
        spans.alias("spans"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-coverage license and the spans of all its license texts and notices."""
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "coverage",
        size("licenses").cast("bigint").alias("n_matches"),
        _format_spans("licenses", "license", "start", "end").alias("spans"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as training text with a valid turn sequence, along with the repairs applied."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumn("roles", concat_ws(",", "roles"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark word overlap, a count and digest of matched items, and a contamination flag."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        joined_sha256(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    ranks_path = corpus.vocabulary_path(corpus.MULTILINGUAL_RANKS, tokenizer_dir)
    return encode_texts(
        read_table(spark, data_dir, "documents"), ranks_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        joined_sha256(col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (85% Jaccard similarity on five-word shingles) and `kept` flag."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(percent=85)
    ).drop("row_key")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of credentials in each document, with counts and a digest of the base-rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            _format_spans(filter_by_kind(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans("secrets", "kind", "start", "end").alias("spans"),
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    path = output_dir or new_folder(spark, "token-files")
    tokenizer_path = corpus.vocabulary_path(corpus.BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path)
    tokens_df = read_token_files(spark, path, binary=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page, with markup and boilerplate removed."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap(
            "failed_rules", lit([rule.name for rule in BASE_THRESHOLDS])
        ).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )
