"""Normalization and table name extraction for the full SQL text of logged statements."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# Possessive quantifiers keep the regex engine from recursing on lists of thousands of items.
_ADJACENT_LITERALS = r"(?:'[^']*+')++"
_NUMBER = r"(?<!\w)\d++(?:\.\d++)?"
_PLACEHOLDER_LIST = r"\?(?: ?, ?\?)++"
_LITERAL_OR_COMMENT = r"(?s)'[^']*+'|/\*.*?\*/|--[^\n]*+"
_TABLE = r"(?<!\w)(?:FROM|JOIN|INTO|UPDATE)\s++([\w.]++)"


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s++", " "))


def literal_family(text: Column | str) -> Column:
    """Normalize SQL text so that statements differing only in literals, list lengths, whitespace or case are equal."""
    text = regexp_replace(text, _ADJACENT_LITERALS, "?")
    text = regexp_replace(text, _NUMBER, "?")
    return ascii_upper(
        regexp_replace(normalize_whitespace(text), _PLACEHOLDER_LIST, "?")
    )


def strip_literals_and_comments(text: Column | str) -> Column:
    """Uppercase a statement and strip its string literals, comments and double quotes."""
    return translate(
        regexp_replace(text, _LITERAL_OR_COMMENT, " "),
        ascii_lowercase + '"',
        ascii_uppercase,
    )


def written_table(text: Column | str) -> Column:
    """Return a write's target table: the first of the `table_names` that follows INTO or UPDATE, or null."""
    table_refs = regexp_extract_all(strip_literals_and_comments(text), lit(_TABLE), 0)
    return regexp_extract(
        get(F.filter(table_refs, lambda ref: ref.rlike("^(INTO|UPDATE)")), 0), _TABLE, 1
    )


def table_names(text: Column | str) -> Column:
    """Return the distinct table names that follow FROM, JOIN, INTO or UPDATE anywhere in a statement."""
    return array_distinct(
        regexp_extract_all(strip_literals_and_comments(text), lit(_TABLE), 1)
    )
