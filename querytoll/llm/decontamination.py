"""Detect and remove benchmark contamination in training texts."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from querytoll.llm.batches import broadcast_per_worker, slices
from querytoll.llm.columns import unique_column_name, sanitize_text
from querytoll.llm.suffix_automaton import ItemAutomaton
from querytoll.llm.words import TokenizedTexts
from querytoll.operators.lineage import materialise

_SPAN = pa.struct(dict.fromkeys(("first_word", "n_words", "start", "end"), pa.int64()))
_FINDINGS = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(_SPAN),
        "clean_text": pa.string(),
    }
)
_NO_FINDINGS = {"n_hit": 0, "longest_match": 0, "item_ids": [], "hit_spans": []}


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    coverage_percent: int = 5,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Match each text against a suffix automaton of the benchmark `items` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is a hit if it is in
    a match of at least `window` words, or in a full match of a shorter item. Adds `n_words`, `n_hit`, `longest_match`
    among the hits, `item_ids` as sorted strings, `hit_spans`, `clean_text` with those spans removed, and
    `contaminated`, which is true if there are hits and they cover at least `coverage_percent` of the words.

    If there are no hits, `clean_text` equals `text`, even when null. Items without words never match. Item ids are
    deduplicated and null ids omitted. Documents are never shuffled. Items are hash-partitioned into shards of about
    `shard_bytes` of text; each shard's automaton needs about 100 times that in memory and one pass over the documents.
    """
    items = items.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    name = unique_column_name(docs, "findings")
    findings = col(name)
    docs = docs.withColumn(name, lit(None).cast(from_arrow_type(_FINDINGS)))
    for shard in range(n_shards):
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        docs = (materialise(docs) if shard else docs).withColumn(
            name, _add_findings(findings, shard_items, window)
        )

    columns = {column: findings[column] for column in _FINDINGS.names}
    columns["clean_text"] = coalesce(findings.clean_text, "text")
    columns["contaminated"] = (findings.n_hit > 0) & (
        100 * findings.n_hit >= coverage_percent * findings.n_words
    )
    return docs.withColumns(columns).drop(name)


@dataclass
class _TextHits:
    """The matches in one text; `ranges` are half-open word index ranges and may overlap."""

    ranges: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)
    longest_match: int = 0

    def merged_ranges(self) -> list[list[int]]:
        merged: list[list[int]] = []
        for start, end in sorted(self.ranges):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return merged


class _Matcher:
    """The suffix automaton for one shard of benchmark items, with the vocabulary for its word ids."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedTexts(items["text"].combine_chunks())
        sequences = [
            words.ids[start:end].tolist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self.vocabulary = words.vocabulary
        self.automaton = ItemAutomaton(
            list(zip(items["item_id"].to_pylist(), sequences)), window
        )

    def add_hits(
        self, words: TokenizedTexts, hits: defaultdict[int, _TextHits]
    ) -> None:
        # An out-of-vocabulary word resets the automaton, so only long enough runs of known words can match.
        ids = words.ids_in(self.vocabulary)
        first_idx, last_idx = words.runs(ids >= 0)
        is_candidate = last_idx - first_idx + 1 >= self.automaton.shortest_window
        first_idx = first_idx[is_candidate]
        last_idx = last_idx[is_candidate]
        for text_idx, first, last in zip(
            words.text_of(first_idx).tolist(), first_idx.tolist(), last_idx.tolist()
        ):
            matches = list(
                self.automaton.scan(
                    ids[first : last + 1].tolist(), first - int(words.bounds[text_idx])
                )
            )
            for position, window, match_length in matches:
                hits[text_idx].ranges.append(
                    (position + 1 - self.automaton.window_size[window], position + 1)
                )
                hits[text_idx].longest_match = max(
                    hits[text_idx].longest_match, match_length
                )
            for window in {window for _, window, _ in matches}:
                hits[text_idx].item_ids |= self.automaton.window_items[window]


def _add_findings(prev_findings: Column, items: DataFrame, window: int) -> Column:
    """Match each text against `items` and merge the hits into `prev_findings`."""
    get_matcher = broadcast_per_worker(
        items.sparkSession, _Matcher(items.toArrow(), window)
    )

    def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, findings in batches:
            for batch_slice in slices(texts):
                words, hits = TokenizedTexts(texts[batch_slice]), _findings_to_hits(
                    findings[batch_slice]
                )
                get_matcher().add_hits(words, hits)
                rows = [
                    {"n_words": count, **_NO_FINDINGS}
                    for count in words.counts.tolist()
                ]
                for i, text_hits in hits.items():
                    rows[i] |= _hits_to_findings(
                        text_hits,
                        texts[batch_slice.start + i].as_py(),
                        words,
                        words.bounds[i],
                    )
                yield pa.array(rows, _FINDINGS)

    return arrow_udf(match, from_arrow_type(_FINDINGS)).asNondeterministic()(
        sanitize_text(), prev_findings
    )


def _findings_to_hits(findings: pa.Array) -> defaultdict[int, _TextHits]:
    hits = defaultdict(_TextHits)
    for text_idx in pc.indices_nonzero(pc.struct_field(findings, "n_hit")).to_pylist():
        row = findings[text_idx].as_py()
        ranges = [
            (span["first_word"], span["first_word"] + span["n_words"])
            for span in row["hit_spans"]
        ]
        hits[text_idx] = _TextHits(ranges, set(row["item_ids"]), row["longest_match"])
    return hits


def _hits_to_findings(
    hits: _TextHits, text: str, words: TokenizedTexts, word_offset: int
) -> dict:
    """Build the findings record for `text`, whose first word is at index `word_offset` in `words`."""
    spans, clean_segments, position = [], [], 0
    for first, end in hits.merged_ranges():
        start, stop = words.offsets(word_offset + first, word_offset + end - 1)
        spans.append(
            {"first_word": first, "n_words": end - first, "start": start, "end": stop}
        )
        clean_segments.append(text[position:start])
        position = stop
    return {
        "n_hit": sum(span["n_words"] for span in spans),
        "longest_match": hits.longest_match,
        "item_ids": sorted(hits.item_ids - {None}),
        "hit_spans": spans,
        "clean_text": "".join(clean_segments) + text[position:],
    }
