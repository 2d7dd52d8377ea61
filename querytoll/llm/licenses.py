"""Detect license texts and notices in documents by aligning them with templates."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, zeroifnull

from querytoll.llm.batches import make_text_udf
from querytoll.llm.columns import sanitize_text
from querytoll.llm.license_templates import TEMPLATES, Template
from querytoll.llm.patience import Pair, align
from querytoll.llm.words import TokenizedTexts

# Maximum match length as a multiple of the template length, to allow for names, dates and other insertions.
_MAX_SPAN_RATIO = 2
_MATCH = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_MATCHES = pa.list_(_MATCH)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add `licenses` (all matches, in text order) and the `license` and `coverage` of the highest-coverage match.

    Each match has a `license`, `start`, `end` and `coverage`: the fraction of template words aligned with the text,
    ignoring punctuation and ASCII case. Overlaps are resolved by score (aligned words minus missing and inserted
    words), with ties going to the earlier template. If several matches have the highest coverage, the first is used.
    Texts with no match, including null and empty texts, get a null license and a coverage of 0. Requires no shuffle.
    """
    scanner = LicenseScanner(templates, min_coverage)
    scanned_df = docs.withColumn(
        "licenses", make_text_udf(scanner.scan, _MATCHES)(sanitize_text())
    )
    best_match = expr(
        "get(licenses, int(array_position(licenses.coverage, array_max(licenses.coverage))) - 1)"
    )
    return scanned_df.withColumns(
        {"license": best_match.license, "coverage": zeroifnull(best_match.coverage)}
    )


class _Match(NamedTuple):
    fit: int
    first: int
    last: int
    license: str
    coverage: float


class _EncodedTemplate:
    """A template encoded as word ids, with the position ranges of its required `key_phrases`."""

    def __init__(
        self,
        license: str,
        ids: list[int],
        key_phrases: list[range],
        min_coverage: float,
    ) -> None:
        self.license = license
        self.ids = ids
        self.key_phrases = key_phrases
        self.key_ids = {ids[pos] for phrase in key_phrases for pos in phrase}
        self.needed = max(1, math.ceil(min_coverage * len(ids) - 1e-9))
        self.reach = _MAX_SPAN_RATIO * len(ids)

    def matches(
        self, ids: np.ndarray, positions: np.ndarray, tokenized: TokenizedTexts
    ) -> Iterator[_Match]:
        """Yield matches from windows that contain enough template words, given the `positions` of those words."""
        min_lasts = positions[self.needed - 1 :]
        starts = positions[: len(min_lasts)]
        in_window = min_lasts - starts < self.reach
        starts = starts[in_window]
        min_lasts = min_lasts[in_window]
        ends = np.minimum(
            starts + self.reach, tokenized.bounds[tokenized.text_of(starts) + 1]
        )
        resume_at = 0
        for start, end in zip(
            starts[min_lasts < ends].tolist(), ends[min_lasts < ends].tolist()
        ):
            if start < resume_at or not self.key_ids.issubset(
                window := ids[start:end].tolist()
            ):
                continue
            # Try a template-sized window first so that words from an adjacent notice can't become anchors.
            attempts = (
                self._judge(align(window[:size], self.ids), start)
                for size in (len(self.ids), self.reach)
            )
            for match in filter(None, attempts):
                yield match
                if match.fit == len(self.ids):
                    resume_at = match.last + 1
                    break

    def _judge(self, pairs: list[Pair], offset: int) -> _Match | None:
        alignment = {template_pos: text_pos for text_pos, template_pos in pairs}
        for phrase in self.key_phrases:
            if not alignment.keys() >= set(phrase) or alignment[phrase[-1]] - alignment[
                phrase[0]
            ] >= len(phrase):
                return None
        if len(pairs) < self.needed:
            return None
        first, last = pairs[0][0], pairs[-1][0]
        n_missing = len(self.ids) - len(pairs)
        n_inserted = last + 1 - first - len(pairs)
        coverage = len(pairs) / len(self.ids)
        return _Match(
            len(pairs) - n_missing - n_inserted,
            offset + first,
            offset + last,
            self.license,
            coverage,
        )


class LicenseScanner:
    """Scans batches of texts against pre-encoded license templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        self._vocabulary = TokenizedTexts(
            pa.array([template.text for template in templates], pa.string())
        ).vocabulary
        self._wordings = []
        for license, text in templates:
            segments = TokenizedTexts(pa.array(re.split("[{}]", text)))
            key_phrases = [
                range(start, end) for start, end in pairwise(segments.bounds.tolist())
            ][1::2]
            ids = segments.ids_in(self._vocabulary).tolist()
            self._wordings.append(
                _EncodedTemplate(
                    license, ids, list(filter(None, key_phrases)), min_coverage
                )
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches in each text."""
        tokenized = TokenizedTexts(texts)
        ids = tokenized.ids_in(self._vocabulary)
        positions = np.flatnonzero(ids >= 0)
        known_ids = ids[positions]
        distinct_ids = set(np.flatnonzero(np.bincount(known_ids)).tolist())
        matches_by_text = defaultdict(list)
        for template in self._wordings:
            if template.key_ids <= distinct_ids:
                for match in template.matches(
                    ids, positions[np.isin(known_ids, template.ids)], tokenized
                ):
                    matches_by_text[int(tokenized.text_of(match.first))].append(match)
        rows = [[] for _ in range(len(texts))]
        for text_index, matches in matches_by_text.items():
            for match in _remove_overlaps(matches):
                rows[text_index].append(
                    (
                        match.license,
                        match.coverage,
                        *tokenized.offsets(match.first, match.last),
                    )
                )
        return pa.array(rows, _MATCHES)


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda match: -match.fit):
        if covered_positions.isdisjoint(span := range(match.first, match.last + 1)):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: match.first)
