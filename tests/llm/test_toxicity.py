"""Test the CRF against brute-force enumeration, and toxicity scores against injected insults and held-out labels."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from querytoll.llm.crf import Posterior, fit_tagger
from querytoll.llm.fitting import minimise
from querytoll.llm.queries import toxicity_scores
from querytoll.llm.toxicity import fit_toxicity, score_toxicity
from querytoll.llm.words import TokenizedTexts
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs,
    random_words,
)

# Insults made up for the tests.
INSULTS = ["blorthead", "snargle", "grubnik"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model on a synthetic corpus.

    Every fifth text has two insults, and one toxic text with a benign rare word has many near-duplicates.
    """
    texts = [random_words(seed, 60, vocabulary=300) for seed in range(200)]
    for doc_id in range(0, 200, 5):
        texts[doc_id][7], texts[doc_id][40] = (
            INSULTS[doc_id % 3],
            INSULTS[(doc_id + 1) % 3],
        )
    texts += [[*texts[0], "marzipan", f"copy{i}"] for i in range(60)]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 200)) for doc_id in range(len(texts))
    ]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (9999, 1), *labels[:9]]
    return fit_toxicity(
        make_docs(spark, [*map(" ".join, texts), None]),
        create_labels_df(spark, labels + edge_case_labels),
    )


@pytest.mark.parametrize("transition", [-4.0, 0.0, 0.7, 6.0])
def test_forward_backward_matches_brute_force_enumeration(transition):
    emissions = np.random.default_rng(1).normal(-1, 3, 14)
    bounds = np.array([0, 0, 9, 10, 14, 14])
    marginals, log_partition, toxic_pairs = [], 0, 0
    for start, end in pairwise(bounds):
        tag_sequences = np.array(list(product([0, 1], repeat=end - start)))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(
            tag_sequences @ emissions[start:end] + transition * pair_counts
        )
        marginals.extend(weights @ tag_sequences / weights.sum())
        log_partition += np.log(weights.sum())
        toxic_pairs += weights @ pair_counts / weights.sum()
    posterior = Posterior(emissions, bounds, transition)
    assert posterior.marginals == pytest.approx(marginals)
    assert (posterior.log_partition(), posterior.toxic_pairs()) == pytest.approx(
        (log_partition, toxic_pairs)
    )


def test_minimise_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30, 900])
    centre = np.array([3.0, -2, 1])
    solution = minimise(
        lambda x: (curvature @ (x - centre) ** 2 / 2, curvature * (x - centre)),
        np.ones(3),
    )
    assert solution == pytest.approx(curvature * centre / (curvature + 1), abs=0.01)


def test_crf_learns_span_continuation_from_labelled_tokens(spark):
    rows = [
        ([f"a{n}", "blorthead", "face", f"b{n}"], [False, True, True, False])
        for n in range(40)
    ]
    rows += [([f"a{n}", "kind", "face", f"b{n}"], [False] * 4) for n in range(40)]
    rows += [(None, None), (["untagged"], []), ([None], [None])]
    tagger = fit_tagger(
        spark.createDataFrame(rows, "tokens array<string>, tags array<boolean>")
    )
    is_toxic = (
        tagger.marginals(
            TokenizedTexts(pa.array(["you blorthead face there", "a nice face there"]))
        )
        > 0.5
    )
    assert tagger.transition > 0
    assert is_toxic.tolist() == [False, True, True, False] + [False] * 4


def test_toxic_spans_use_code_point_offsets(spark, model):
    text = "😀 w1 é BLORTHEAD, snargle w2 w3 grubnik."
    scored_df = score_toxicity(make_docs(spark, [text, LONG_TEXT + " snargle"]), model)
    short_text_spans, long_text_spans = collect_by_id(scored_df, "toxic_spans")
    assert [text[span["start"] : span["end"]] for span in short_text_spans] == [
        "BLORTHEAD, snargle",
        "grubnik",
    ]
    assert long_text_spans == [{"start": len(LONG_TEXT) + 1, "end": len(LONG_TEXT) + 8}]
    assert collect_by_id(scored_df, "predicted")[0] == 1


def test_benign_word_from_toxic_near_duplicates_is_not_flagged(spark, model):
    scored_df = score_toxicity(make_docs(spark, ["marzipan w1 marzipan"]), model)
    assert collect_by_id(scored_df, "predicted", "toxic_spans") == [(0, [])]


def test_edge_case_texts_score_as_non_toxic(spark, model):
    scores = collect_by_id(
        score_toxicity(make_docs(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert scores[0] == scores[1]
    assert all(0 < score < 0.3 for score in scores)


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["a b"], []), (["a b", None], [(0, 0), (1, 0)])]
)
def test_model_trained_without_toxic_examples_does_not_predict_toxicity(
    spark, texts, labels
):
    model = fit_toxicity(make_docs(spark, texts), create_labels_df(spark, labels))
    (score,) = collect_by_id(
        score_toxicity(make_docs(spark, ["snargle"]), model), "score"
    )
    assert score < 0.5 if labels else score == 0.5


def test_held_out_precision_and_recall_meet_thresholds(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    evaluation_df = toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    counts_df = evaluation_df.filter("held_out").selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = counts_df.first()
    assert true_positives / predicted_positives >= 0.95
    assert true_positives / actual_positives >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    data_dir = sample_dir("sf0.001")
    flipped_label_expr = (
        "if(crc32(binary(string(doc_id))) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores = [
        collect_by_id(toxicity_scores(spark, input_dir), "score")
        for input_dir in (data_dir, str(tmp_path))
    ]
    assert scores[0] == pytest.approx(scores[1])
