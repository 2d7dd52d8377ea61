"""A linear-chain conditional random field (CRF) that tags each word as clean or toxic.

The score of a tag sequence is the sum of its toxic words' feature weights, plus a transition weight for each adjacent
toxic pair. With two tags and clean start and end states, this single weight can represent any transition matrix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, xxhash64

from querytoll.llm.batches import concat_bytes, sizes_to_offsets
from querytoll.llm.fitting import minimise
from querytoll.llm.words import TokenizedTexts

# A word's features are the word itself and its prefixes of these byte lengths, which inflected forms share.
_STEM_BYTES = (4, 5, 6, 7, 8)
NO_FEATURE = 0


def word_features(words: TokenizedTexts) -> np.ndarray:
    """Return a row of 64-bit feature keys per distinct word, with `NO_FEATURE` for stems longer than the word."""
    data, offsets = concat_bytes(words.vocabulary)
    byte_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    prefixes = byte_windows[offsets[:-1]]
    sizes = np.diff(offsets)
    stems = [
        np.where(sizes >= size, prefixes & np.uint64(256**size - 1), NO_FEATURE)
        for size in _STEM_BYTES
    ]
    return np.column_stack([words.vocabulary_hashes(), *stems]).view(np.int64)


def find_feature_indices(keys: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the index of each feature in `keys`, or -1 if it is missing."""
    return (
        pc.index_in(features.ravel(), pa.array(keys))
        .fill_null(-1)
        .to_numpy()
        .reshape(features.shape)
    )


@dataclass(frozen=True)
class FeatureWeights:
    """A sparse mapping from feature `keys` to `weights`; unknown features have zero weight."""

    keys: np.ndarray
    weights: np.ndarray

    def of(self, words: TokenizedTexts) -> np.ndarray:
        """Return the sum of the feature weights for each word."""
        return np.append(self.weights, 0)[
            find_feature_indices(self.keys, word_features(words))
        ].sum(axis=1)[words.ids]


def _forward_messages(
    odds: np.ndarray, is_start: np.ndarray, transition: float
) -> np.ndarray:
    """Compute the forward messages: the factor by which the preceding words scale each word's odds of being toxic.

    The update is vectorised over all words and repeated wherever its input has changed. This converges to the
    sequential result in a few passes, because the influence of earlier words decays quickly.
    """
    coupling = np.expm1(transition)
    messages = np.ones(len(odds))
    pending = np.flatnonzero(~is_start[:-1])
    while len(pending):
        prev_odds = odds[pending - 1] * messages[pending - 1]
        updated = 1 + coupling * prev_odds / (1 + prev_odds)
        has_changed = np.abs(updated - messages[pending]) > 1e-10 * updated
        messages[pending] = updated
        pending = pending[has_changed] + 1
        pending = pending[~is_start[pending]]
    return messages


class Posterior:
    """Forward-backward inference over concatenated sequences delimited by `bounds`, given per-word log odds."""

    def __init__(
        self, emissions: np.ndarray, bounds: np.ndarray, transition: float
    ) -> None:
        odds = np.exp(np.clip(emissions, -100, 100))
        self._transition = np.clip(transition, -20, 20)
        self._is_bound = np.zeros(len(odds) + 1, bool)
        self._is_bound[bounds] = True
        backward_messages = _forward_messages(
            odds[::-1], self._is_bound[::-1], self._transition
        )[::-1]
        self._forward = odds * _forward_messages(odds, self._is_bound, self._transition)
        self._backward = odds * backward_messages
        posterior_odds = self._forward * backward_messages
        self.marginals: np.ndarray = posterior_odds / (1 + posterior_odds)

    def log_partition(self) -> float:
        """Return the log partition function: the log of the total weight of all tag sequences."""
        return np.log1p(self._forward).sum()

    def toxic_pairs(self) -> float:
        """Return the expected number of toxic-to-toxic transitions."""
        left = self._forward[:-1]
        right = self._backward[1:]
        pair_weight = left * right * np.exp(self._transition)
        return np.sum(
            pair_weight / (1 + left + right + pair_weight), where=~self._is_bound[1:-1]
        )


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF model."""

    features: FeatureWeights
    bias: float
    transition: float

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability that each word is toxic, given its whole text."""
        return Posterior(
            self.features.of(words) + self.bias, words.bounds, self.transition
        ).marginals


def fit_tagger(
    sequences: DataFrame, max_sequences: int = 30_000, penalty: float = 0.05
) -> Tagger:
    """Fit the CRF by maximum likelihood on rows of `tokens` and their `tags`, which are true for toxic tokens.

    Trains on a sample of at most `max_sequences` rows, each of which should be about a sentence long. Sampling is
    weighted by the `importance` column, if present. Rows whose token and tag counts differ are skipped.
    If the sample has no toxic tokens, the model tags every word as clean.
    """
    importance = col("importance") if "importance" in sequences.columns else lit(1)
    sample_key = try_divide(
        F.abs(xxhash64("tokens", "tags").cast("double")), importance
    )
    valid_rows = sequences.filter("size(tokens) = size(tags)")
    sample = (
        valid_rows.orderBy(sample_key.asc_nulls_last())
        .limit(max_sequences)
        .select("tokens", "tags")
        .toArrow()
    )

    tokens = sample["tokens"].combine_chunks()
    words = TokenizedTexts(tokens.flatten().fill_null(""))
    tags = np.repeat(
        pc.list_flatten(sample["tags"]).fill_null(False).to_numpy(), words.counts
    )
    if not tags.any():
        return Tagger(
            FeatureWeights(np.zeros(0, np.int64), np.zeros(0)),
            bias=-100.0,
            transition=0.0,
        )
    bounds = words.bounds[sizes_to_offsets(tokens.value_lengths().to_numpy())]
    follows_toxic = np.append(False, tags)
    follows_toxic[bounds] = False
    toxic_pairs = np.sum(tags & follows_toxic[:-1])

    features = word_features(words)
    # Words that share no feature with a toxic token are scored by the bias alone.
    is_active = features != NO_FEATURE
    is_active &= (is_active & np.isin(features, features[words.ids[tags]])).any(
        axis=1, keepdims=True
    )
    word_ids, _ = np.nonzero(is_active)
    keys, feature_ids = np.unique(features[is_active], return_inverse=True)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        bias, transition = weights[-2:]
        emissions = (
            np.bincount(word_ids, weights[feature_ids], len(features))[words.ids] + bias
        )
        posterior = Posterior(emissions, bounds, transition)
        errors = np.bincount(words.ids, posterior.marginals - tags)
        loss = (
            posterior.log_partition() - emissions[tags].sum() - transition * toxic_pairs
        )
        feature_gradient = np.bincount(feature_ids, errors[word_ids])
        return loss, np.append(
            feature_gradient, [errors.sum(), posterior.toxic_pairs() - toxic_pairs]
        )

    weights = minimise(objective, np.append(np.full(len(keys), penalty), [0.01, 1.0]))
    return Tagger(FeatureWeights(keys, weights[:-2]), *weights[-2:])
