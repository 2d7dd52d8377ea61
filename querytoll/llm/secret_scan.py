"""Finding and masking credentials, with built-in functions only.

A trigram index narrows each rule down to the texts that could match it, and only those are searched with its
expression. A rule that implies no trigram is run on every text.
"""

import codecs
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    col,
    concat,
    decode,
    element_at,
    encode,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from querytoll.llm.columns import let, row_key, unique_column_name, sanitize_text
from querytoll.llm.trigrams import (
    MATCH_ALL,
    build_postings,
    search_index,
    trigram_query,
)
from querytoll.operators.lineage import materialise
from querytoll.operators.sizing import broadcast_if_small


class SecretRule(NamedTuple):
    """A `kind` of secret and a Java regular expression for it, which must not match the empty text.

    The secret itself is `group`, with which the match must end. A match is dropped if that is under `min_length`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"Bearer ([A-Za-z0-9._~+/=-]+)", 1, 20),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

_SPANS_SCHEMA = "array<struct<start: bigint, rule: int, end: bigint, secret_start: bigint, kind: string>>"
_SUMS_PER_BLOCK = 256
_UTF32_BYTES = 4


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add `secrets`: the leftmost matches of each rule that don't overlap one another, by start and then by rule.

    Each has its `kind`, the number of its `rule`, `start`, `end`, and the `secret_start` of the credential in it.
    Matches of different rules may overlap. A null or empty text has none.

    `index` is a stored `build_index(docs)`, which serves any rules. Without it, postings are built for just the
    trigrams that the rules ask about. Texts are shuffled only if the candidates are too many to broadcast.
    """
    queries = {
        str(number): trigram_query(rule.pattern) for number, rule in enumerate(rules)
    }
    queries = {name: query for name, query in queries.items() if query != MATCH_ALL}
    key = unique_column_name(docs, "row_key")
    candidate_for = unique_column_name(docs, "candidate_for")
    if queries:
        candidates = materialise(
            search_index(build_postings(docs) if index is None else index, queries)
        )
        docs = docs.join(
            broadcast_if_small(candidates).toDF(key, candidate_for),
            row_key() == col(key),
            "left",
        )

    def verified(text: Column) -> Column:
        found = [none := array().cast(_SPANS_SCHEMA)]
        for number, rule in enumerate(rules):
            is_candidate = (
                array_contains(candidate_for, str(number))
                if str(number) in queries
                else lit(True)
            )
            found.append(
                when(
                    is_candidate & text.rlike(rule.pattern),
                    _match_spans(text, rule, number),
                ).otherwise(none)
            )
        return sort_array(concat(*found))

    # As a generator of one row, the search isn't repeated for each later use of its result.
    return docs.withColumn(
        "secrets", explode(transform(array(sanitize_text()), verified))
    ).drop(key, candidate_for)


def mask_secrets(scanned: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace the credentials that `find_secrets` found in `text` by `mask`, once for those that overlap.

    A text without secrets, null included, stays as it is. A text is read once, however many secrets it has.
    """

    def masked(code_points: Column) -> Column:
        def spelling(gap: Column) -> Column:
            part = substring(
                code_points,
                _UTF32_BYTES * gap.start + 1,
                _UTF32_BYTES * (gap.end - gap.start),
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        return array_join(
            transform(_gaps(col("secrets"), F.length(sanitize_text())), spelling), mask
        )

    # In UTF-8, every cut would have to count the characters from the start of the text.
    fixed_width = encode(sanitize_text(), "UTF-32")
    return scanned.withColumn(
        "text",
        when(size("secrets") > 0, let(fixed_width, masked)).otherwise(col("text")),
    )


def _gaps(secrets: Column, length: Column) -> Column:
    """The `start` and `end` of what lies before, between and after the credentials in a text of this `length`.

    With their starts and ends sorted apart, a gap follows the n-th end unless the next start comes before it.
    """

    def gap(start: Column, end: Column) -> Column:
        return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    starts = concat(array(lit(0)), sort_array(secrets.end))
    ends = concat(sort_array(secrets.secret_start), array(length))
    return F.filter(zip_with(starts, ends, gap), lambda own: own.start <= own.end)


def _match_spans(text: Column, rule: SecretRule, number: int) -> Column:
    """The spans of a rule that matches `text`. A match ends where it and all gaps and matches before it add up to."""
    pattern = lit(rule.pattern)
    parts = struct(
        split(text, pattern).alias("gaps"),
        regexp_extract_all(text, pattern, 0).alias("matches"),
        regexp_extract_all(text, pattern, rule.group).alias("secrets"),
    )

    def spans(own: Column) -> Column:
        def span(end: Column, place: Column) -> Column:
            start = end - F.length(own.matches[place])
            secret_start = end - F.length(own.secrets[place])
            return struct(start, lit(number), end, secret_start, lit(rule.kind))

        steps = transform(
            own.matches,
            lambda match, place: F.length(own.gaps[place]) + F.length(match),
        )
        return transform(let(steps, _running_sums), span).cast(_SPANS_SCHEMA)

    return F.filter(
        let(parts, spans), lambda span: span.end - span.secret_start >= rule.min_length
    )


def _running_sums(values: Column) -> Column:
    """The running sums of a non-empty array. Appending copies an array, so they are gathered in blocks."""

    def append_sum(sums: Column, value: Column) -> Column:
        return concat(sums, array(element_at(sums, -1) + value))

    def append_block(blocks: Column, first: Column) -> Column:
        carried = F.slice(element_at(blocks, -1), -1, 1)
        sums = aggregate(F.slice(values, first, _SUMS_PER_BLOCK), carried, append_sum)
        return concat(blocks, array(F.slice(sums, 2, _SUMS_PER_BLOCK)))

    firsts = sequence(lit(1), size(values), lit(_SUMS_PER_BLOCK))
    return F.slice(
        flatten(aggregate(firsts, array(array(lit(0))), append_block)), 2, size(values)
    )
