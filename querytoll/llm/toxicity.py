"""Compute toxicity scores and toxic spans from the marginals of a conditional random field (CRF)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by, xxhash64

from querytoll.llm.batches import list_array, make_text_udf
from querytoll.llm.columns import row_key, sanitize_text, with_struct_fields
from querytoll.llm.crf import Tagger, fit_tagger
from querytoll.llm.fitting import fit_logistic, sigmoid
from querytoll.llm.token_labels import label_tokens
from querytoll.llm.words import TokenizedTexts
from querytoll.operators.lineage import materialise, short_lived_intermediates

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_SCORE_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "toxic_spans": pa.list_(_SPAN_TYPE)}
)
_SUMMARY_WIDTH = 3


def _summarise_marginals(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return three log-scaled features per text: confidence that it has a toxic word, toxic word count, and density.

    Each word is weighted by its marginal so that low probabilities don't accumulate over a long text.
    """
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    confidence = np.bincount(
        text_indices, marginals * -np.log1p(-0.999 * marginals), len(words.counts)
    )
    weighted_count = np.bincount(text_indices, marginals**2, len(words.counts))
    return np.log1p(
        np.column_stack(
            [confidence, weighted_count, 100 * weighted_count / (words.counts + 100)]
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic calibration that maps a summary of its marginals to a per-text score."""

    tagger: Tagger
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's score and its spans of consecutive words with a toxic probability of at least 0.5."""
        words = TokenizedTexts(texts)
        marginals = self.tagger.marginals(words)
        scores = sigmoid(
            _summarise_marginals(words, marginals) @ self.weights + self.intercept
        )
        run_starts, run_ends = words.runs(marginals >= 0.5)
        spans = pa.StructArray.from_arrays(
            words.offsets(run_starts, run_ends), type=_SPAN_TYPE
        )
        spans_by_text = list_array(spans, np.searchsorted(run_starts, words.bounds))
        return pa.StructArray.from_arrays(
            [scores, spans_by_text], type=_SCORE_RESULT_TYPE
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 30_000
) -> ToxicityModel:
    """Train on a sample of at most `max_documents` of the `docs` listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. Texts are deduplicated
    to one per `doc_id`. If there are no labelled documents, every text scores 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    with short_lived_intermediates():
        deduplicated_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
            min_by(sanitize_text(), row_key()).alias("text")
        )
        examples = materialise(deduplicated_docs.drop("doc_id"))
        return calibrate(fit_tagger(label_tokens(examples)), examples)


def calibrate(tagger: Tagger, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic calibration from `tagger` marginals to scores, on a bounded DataFrame of `text` and `toxic`."""

    def summarise_texts(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        summary = _summarise_marginals(words, tagger.marginals(words))
        return list_array(summary.ravel(), np.arange(len(texts) + 1) * _SUMMARY_WIDTH)

    summary = make_text_udf(summarise_texts, pa.list_(pa.float64()))(sanitize_text())
    sample = examples.filter("toxic IS NOT NULL").select(
        summary.alias("summary"), "toxic"
    )
    # Sort by row hash so that the floating-point sums, and therefore the fit, are deterministic.
    sample = sample.withColumn("place", xxhash64("*")).toArrow().sort_by("place")
    values = pc.list_flatten(sample["summary"]).to_numpy()
    rows, columns = np.divmod(np.arange(len(values)), _SUMMARY_WIDTH)
    coefficients = fit_logistic(
        rows, columns, values, sample["toxic"].to_numpy(), _SUMMARY_WIDTH, penalty=0.1
    )
    return ToxicityModel(tagger, *coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score` >= `threshold`) and `toxic_spans`, using only the text.

    A null or empty text has no spans and scores the same as a text with no toxic words. No shuffle is required.
    """
    scored_docs = with_struct_fields(
        docs, make_text_udf(model.score, _SCORE_RESULT_TYPE)(sanitize_text())
    )
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))
