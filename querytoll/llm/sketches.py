"""Shingle sets, bottom-k sketches, and similarity clustering of a bounded number of sets within one task."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from querytoll.llm.batches import sizes_to_offsets
from querytoll.llm.words import WHITE_SPACE, TokenizedTexts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PADDING = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings: texts match if their shingle sets have a Jaccard similarity of at least `percent`.

    A shingle is `shingle_words` consecutive words, and a sketch is the `sketch_size` smallest hashes of a set. The
    sketch prefilter has a false negative probability below `miss_chance` for a pair exactly at the threshold, and a
    much lower one for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and self.least_shared > 0
        ):
            raise ValueError(
                "sketches of this size can't find links of this similarity with the chance asked for"
            )

    @cached_property
    def least_shared(self) -> int:
        """The minimum number of shared values required in a pair's union sketch, derived from the binomial tail."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size)
        )
        return min(
            sum(tail <= self.miss_chance for tail in accumulate(pmf)),
            size * self.percent // 100,
        )


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each window of `width` consecutive word hashes. All shingles use this hash function."""
    num_windows = max(len(hashes) - width + 1, 0)
    mixed = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        mixed ^= hashes[offset : offset + num_windows]
        mixed *= _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text of 1 to `width` - 1 words yields one shingle."""
    words = TokenizedTexts(texts, WHITE_SPACE)
    word_hashes = words.vocabulary_hashes()[words.ids]
    window_hashes = _window_hashes(word_hashes, width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            shingles = np.sort(window_hashes[start : end - width + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            sets.append(_window_hashes(word_hashes[start:end], max(end - start, 1)))
    return sets


def cluster_similar_sets(
    sets: Sequence[np.ndarray],
    blocking_keys: Sequence[list[int]],
    sides: Sequence[int],
    similarity: Similarity,
) -> np.ndarray:
    """Return, for each of the `sets`, the lowest index in its connected component of similar sets.

    Two sets are a candidate pair if they share a blocking key and are on opposite `sides` (1 and -1) or both on
    side 0. Pairs that aren't connected yet are prefiltered by their sketches, then verified with exact Jaccard.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    unique_hashes, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(ranks.astype(np.int32), np.cumsum(sizes[:-1]))
    sketches = np.full((len(sets), similarity.sketch_size), _PADDING, np.int32)
    is_member = np.zeros(len(unique_hashes), bool)
    roots = np.arange(len(sets))
    # Inverted index from (side, key) to a bitmap of set indices.
    postings: defaultdict[tuple[int, int], int] = defaultdict(int)
    for set_index, (shingles, side) in enumerate(zip(sets, sides)):
        sketches[set_index, : len(shingles)] = shingles[: similarity.sketch_size]
        candidate_bitmap = 0
        for key in blocking_keys[set_index]:
            candidate_bitmap |= postings[-side, key]
            postings[side, key] |= 1 << set_index
        packed_bits = np.frombuffer(
            candidate_bitmap.to_bytes(set_index // 8 + 1, "little"), np.uint8
        )
        candidates = np.flatnonzero(np.unpackbits(packed_bits, bitorder="little"))
        # Check the first candidate separately: if it matches, the rest of its cluster can be skipped.
        for batch in (candidates[:1], candidates[1:]):
            if len(batch := batch[roots[batch] != roots[set_index]]):
                batch = batch[
                    _may_link(sketches[set_index], sketches[batch], similarity)
                ]
            if len(batch):
                is_member[shingles] = True
                is_shared = is_member[
                    np.concatenate([sets[candidate] for candidate in batch])
                ]
                is_member[shingles] = False
                shared_counts = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[batch])[:-1], dtype=np.int64
                )
                matches = batch[
                    100 * shared_counts
                    >= similarity.percent
                    * (len(shingles) + sizes[batch] - shared_counts)
                ]
                roots_to_merge = roots[np.append(matches, set_index)]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


def _may_link(
    sketch: np.ndarray, candidate_sketches: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return a mask of the candidates that may match `sketch`, based on the shared values in each union sketch."""
    merged = np.sort(
        np.hstack(
            [candidate_sketches, np.broadcast_to(sketch, candidate_sketches.shape)]
        ),
        axis=1,
    )
    is_valid = merged[:, 1:] != _PADDING
    is_duplicate = merged[:, 1:] == merged[:, :-1]
    rank = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1)
    shared_counts = np.sum(
        is_valid & is_duplicate & (rank <= similarity.sketch_size), axis=1
    )
    is_whole_union = rank[:, -1] < similarity.sketch_size
    return np.where(
        is_whole_union,
        100 * shared_counts >= similarity.percent * rank[:, -1],
        shared_counts >= similarity.least_shared,
    )
