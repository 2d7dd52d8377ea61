"""LIKE-style filter patterns: % matches any sequence of characters, _ matches one, and there is no escape character."""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column

MATCH_ALL = "%"


def matches(column: Column, pattern: str) -> Column:
    """True where `column` fully matches `pattern`; null for null input.

    Simple string predicates come first: they are pushed down to the Parquet scan, so most or all rows skip the regex.
    """
    prefix, *segments = re.split("[%_]", pattern)
    if not segments:
        return column == pattern
    longest_segment = max(segments, key=len)
    predicates = [column.startswith(prefix)] if prefix or not longest_segment else []
    if longest_segment:
        predicates.append(column.contains(longest_segment))
    if pattern not in (f"{prefix}%", f"%{longest_segment}%"):
        predicates.append(column.rlike(_like_to_regex(pattern)))
    return reduce(and_, predicates)


def _like_to_regex(pattern: str) -> str:
    """Convert a LIKE pattern to a regex, using an atomic group for each segment between two % wildcards.

    LIKE would backtrack over every combination of match positions, which takes milliseconds on a long statement.
    """
    prefix, *segments = (
        re.escape(segment).replace("_", ".") for segment in pattern.split("%")
    )
    atomic_groups = "".join(f"(?>.*?{segment})" for segment in segments[:-1])
    suffix = f".*{segments[-1]}" if segments else ""
    return rf"(?s)\A{prefix}{atomic_groups}{suffix}\z"
