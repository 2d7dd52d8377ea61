"""A trigram inverted index, and the Boolean index queries derived from regular expressions.

A trigram is three consecutive bytes of lowercased text. A query is only a prefilter: it may return false positives,
but never misses a text that the regex matches.
"""

import re
import warnings
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    sequence,
    substring,
    transform,
    when,
)

from querytoll.llm.columns import row_key, sanitize_text

_MAX_EXPANSIONS = 16
_SEGMENT_BYTES = 512

# Syntax that Python parses differently from Java, which evaluates the regexes: nested and intersected character
# classes, vertical whitespace, and the Unicode case and comments flags.
_AMBIGUOUS_SYNTAX = re.compile(r"\[(?:\\.|[^]\\])*\[|&&|\\v|\(\?[a-z-]*[ux]")


class Query(NamedTuple):
    """An AND (if `needs_all`) or OR of `terms`, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams that the query references."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, trigrams: Column) -> Column:
        """Evaluate the query against the array of `trigrams` found in a text."""
        terms = (
            array_contains(trigrams, t) if isinstance(t, str) else t.holds(trigrams)
            for t in self.terms
        )
        return reduce(and_ if self.needs_all else or_, terms, lit(self.needs_all))


MATCH_ALL = Query(True, ())


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(term for term in dict.fromkeys(terms) if term != MATCH_ALL)
    )


def _any_of(terms: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _literals_query(literals: set[str]) -> Query:
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in sorted(literals)
    )


def trigram_query(pattern: str) -> Query:
    """Build a query that every text matching `pattern` satisfies, or `MATCH_ALL` if no required trigram is found."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _sequence_query(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _sequence_query(items: Iterable[tuple]) -> Query:
    """Build a sequence's query, expanding runs that match only a few literals and recursing into the other items."""
    clauses, prefixes = [], {""}
    for item in items:
        literals = _expand_literals([item])
        if literals is not None and len(prefixes) * len(literals) <= _MAX_EXPANSIONS:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in literals}
        else:
            clauses += [
                _literals_query(prefixes),
                _item_query(*item) if literals is None else MATCH_ALL,
            ]
            prefixes = literals or {""}
    return _all_of([*clauses, _literals_query(prefixes)])


def _item_query(opcode: object, value: tuple) -> Query:
    match opcode:
        case syntax.SUBPATTERN:
            return _sequence_query(value[-1])
        case syntax.BRANCH:
            return _any_of(map(_sequence_query, value[-1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT if (
            value[0] > 0
        ):
            return _sequence_query(list(value[-1]) * min(value[0], 3))
    return MATCH_ALL


def _expand_literals(items: Iterable[tuple]) -> set[str] | None:
    """Return all strings that a sequence matches, lowercased, or None if they are too many, unknown or non-ASCII."""
    literals = {""}
    for opcode, value in items:
        match opcode:
            case syntax.LITERAL if value < 128:
                choices = [{chr(value).lower()}]
            case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
                choices = [{""}]
            case syntax.IN:
                choices = [_expand_literals([member]) for member in value]
            case syntax.SUBPATTERN:
                choices = [_expand_literals(value[-1])]
            case syntax.BRANCH:
                choices = [_expand_literals(branch) for branch in value[-1]]
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT if (
                value[1] <= 5
            ):
                choices = [
                    _expand_literals(list(value[-1]) * repeats)
                    for repeats in range(value[0], value[1] + 1)
                ]
            case _:
                return None
        if None in choices:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for choice in choices
            for suffix in choice
        }
        if len(literals) > _MAX_EXPANSIONS:
            return None
    return literals


def build_index(docs: DataFrame) -> DataFrame:
    """Build the index to store: deduplicated postings, sorted so that a search can skip most files."""
    return build_postings(docs).distinct().orderBy("trigram", "row_key")


def build_postings(docs: DataFrame) -> DataFrame:
    """Return a (`trigram`, `row_key`) posting for every position in every text. A search filters them on the fly."""
    data = col("data")
    starts = sequence(lit(1), length(data) - 2, lit(_SEGMENT_BYTES))
    # Short, overlapping segments limit the size of the value that each posting is extracted from.
    segments = transform(
        starts, lambda start: substring(data, start, _SEGMENT_BYTES + 2)
    )
    # Wrap in a generator so that the text is lowercased once rather than once per segment.
    lowercased = explode(array(lower(sanitize_text()).cast("binary")))
    return (
        docs.select(row_key().alias("row_key"), "text")
        .select("row_key", lowercased.alias("data"))
        .filter("length(data) >= 3")
        .select("row_key", explode(segments).alias("segment"))
        .selectExpr(
            "row_key", "segment", "explode(sequence(1, length(segment) - 2)) AS start"
        )
        .selectExpr("string(substring(segment, start, 3)) AS trigram", "row_key")
    )


def search_index(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return each `row_key` that satisfies at least one of the `queries`, with the names of those it satisfies."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = index.filter(col("trigram").isin(query_trigrams))
    doc_trigrams = postings.groupBy("row_key").agg(
        collect_set("trigram").alias("present")
    )
    matched_names = array(
        *(when(query.holds(col("present")), name) for name, query in queries.items())
    )
    return doc_trigrams.select(
        "row_key", array_compact(matched_names).alias("queries")
    ).filter("size(queries) > 0")
