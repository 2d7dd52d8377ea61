"""Derive token-level toxicity labels from document-level labels (weak supervision)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from querytoll.llm.batches import list_array, slices, make_text_udf
from querytoll.llm.crf import (
    NO_FEATURE,
    FeatureWeights,
    find_feature_indices,
    word_features,
)
from querytoll.llm.fitting import fit_logistic
from querytoll.llm.words import TokenizedTexts

SEQUENCE_WORDS = 16
# Minimum log-likelihood ratio for a candidate feature, comparing its toxic document rate with the base rate.
_MIN_EVIDENCE = 5.0
# A word is a toxicity cue if it adds at least this much to the log odds of its document being toxic.
_CUE_WEIGHT = 1.0
_CUE_IMPORTANCE = 30


def label_tokens(examples: DataFrame, max_candidates: int = 20_000) -> DataFrame:
    """Split a bounded DataFrame of `text` and `toxic` into short sequences of `tokens` with `tags` and an `importance`.

    Fits a joint logistic regression on up to `max_candidates` words and stems that are frequent in toxic texts, so
    that benign words in a heavily duplicated toxic text aren't flagged. Words with a high weight are toxicity cues.
    Cues are tagged only in toxic texts; every token in a clean text is labelled clean.
    """
    feature_weights = _fit_feature_weights(
        examples, _select_candidate_features(examples, max_candidates)
    )

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, is_toxic in _iter_labelled_words(batches):
            is_cue = feature_weights.of(words) >= _CUE_WEIGHT
            position_in_text = np.arange(len(is_cue)) - np.repeat(
                words.bounds[:-1], words.counts
            )
            sequence_offsets = np.append(
                np.flatnonzero(position_in_text % SEQUENCE_WORDS == 0), len(is_cue)
            )
            columns = {
                "tokens": list_array(
                    words.vocabulary.cast(pa.string()).take(words.ids), sequence_offsets
                ),
                "tags": list_array(
                    is_cue & np.repeat(is_toxic, words.counts), sequence_offsets
                ),
                "importance": np.where(
                    np.logical_or.reduceat(is_cue, sequence_offsets[:-1]),
                    _CUE_IMPORTANCE,
                    1,
                ),
            }
            yield pa.record_batch(columns)

    return examples.mapInArrow(
        tag_batches, "tokens array<string>, tags array<boolean>, importance bigint"
    )


def _iter_labelled_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TokenizedTexts, np.ndarray]]:
    for batch in batches:
        for row_slice in slices(batch["text"]):
            yield TokenizedTexts(batch["text"][row_slice]), batch["toxic"][
                row_slice
            ].to_numpy(zero_copy_only=False)


def _distinct_text_feature_pairs(
    words: TokenizedTexts, vocab_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs, sorted by text.

    `vocab_features` holds the feature indices of each vocabulary word, with -1 for a missing feature.
    """
    positions = np.flatnonzero((vocab_features >= 0).any(axis=1)[words.ids])
    feature_indices = vocab_features[words.ids[positions]]
    pairs = np.sort(
        (words.text_of(positions)[:, None] << 32 | feature_indices)[
            feature_indices >= 0
        ]
    )
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, is_toxic in _iter_labelled_words(batches):
        features = word_features(words)
        keys, inverse = np.unique(features, return_inverse=True)
        text_indices, feature_indices = _distinct_text_feature_pairs(
            words, np.where(features == NO_FEATURE, -1, inverse.reshape(features.shape))
        )
        counts = [
            np.bincount(
                feature_indices[is_toxic[text_indices] == label], minlength=len(keys)
            )
            for label in (True, False)
        ]
        yield pa.record_batch([keys, *counts], ["key", "toxic", "clean"])


def _select_candidate_features(examples: DataFrame, max_candidates: int) -> np.ndarray:
    """Return the keys of the top features that occur mostly in toxic texts, ranked by log-likelihood ratio."""
    base_rate = examples.selectExpr("(count_if(toxic) + 1) / (count(*) + 2)").first()[0]
    counts = (
        examples.mapInArrow(_count_features, "key bigint, toxic bigint, clean bigint")
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(f"toxic > clean AND toxic > (toxic + clean) * {base_rate}")
    )
    log_likelihood_ratio = expr(
        f"toxic * ln(toxic / (toxic + clean) / {base_rate}) + zeroifnull(clean * ln(clean / (toxic + clean) / {1 - base_rate}))"
    )
    top_features = (
        counts.filter(log_likelihood_ratio >= _MIN_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), "key")
        .limit(max_candidates)
    )
    return top_features.select("key").toArrow()["key"].to_numpy()


def _fit_feature_weights(
    examples: DataFrame, candidate_keys: np.ndarray
) -> FeatureWeights:
    """Fit a logistic regression on each text's candidate features, deduplicating texts by feature set and label."""

    def extract_features(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        text_indices, feature_indices = _distinct_text_feature_pairs(
            words, find_feature_indices(candidate_keys, word_features(words))
        )
        return list_array(
            feature_indices.astype(np.int32),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )

    features = make_text_udf(extract_features, pa.list_(pa.int32()))(col("text"))
    feature_rows = examples.select(
        features.alias("held"), "toxic", xxhash64("text").alias("text_hash")
    )
    # Keep every distinct text that has no candidate features: these determine the toxic rate when no cue is present.
    sample = feature_rows.select(
        "held", "toxic", expr("if(size(held) = 0, text_hash, 0) AS text_hash")
    ).distinct()
    sample = sample.withColumn("place", xxhash64("*")).toArrow().sort_by("place")
    features = sample["held"].combine_chunks()
    text_indices = pc.list_parent_indices(features).to_numpy()
    feature_indices = features.flatten().to_numpy()
    weights, _ = fit_logistic(
        text_indices,
        feature_indices,
        1.0,
        sample["toxic"].to_numpy(),
        len(candidate_keys),
        penalty=0.3,
    )
    return FeatureWeights(candidate_keys, weights)
