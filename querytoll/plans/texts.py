"""Build the statement text displayed for each report group.

Statement text makes up most of the log's size, so it is truncated at scan time, before joins and
aggregations. Rows within a group are compared by a hash of the text instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, ltrim, xxhash64

# Length of the statement prefix that reports compare, search and display unless `whole_texts` is set.
COMPARED_CHARACTERS = 5000
# If the first FROM starts within this many characters, the column list is too short to be worth abbreviating.
EARLY_FROM_THRESHOLD = 15
# Placeholder for a value that differs between the rows of a group.
VARIOUS = "various"

_UNLIMITED_LENGTH = 2**31 - 1
# regexp_instr is fast but counts an emoji as two characters, so it is used only for ASCII text.
_BEFORE_FROM = r"""
    if(length(_trimmed) = octet_length(_trimmed),
       regexp_instr(_trimmed, '(?i)from') - 1,
       length(regexp_extract(_trimmed, r'(?is)\A(.*?)from')))"""


def compared_text(whole_texts: bool = False) -> Column:
    """Return `statement_string`, truncated for comparison unless `whole_texts` is set. Short strings are not copied."""
    if whole_texts:
        return col("statement_string")
    return expr(
        f"if(octet_length(statement_string) <= {COMPARED_CHARACTERS}, statement_string,"
        f" left(statement_string, {COMPARED_CHARACTERS}))"
    )


def with_short_text(
    df: DataFrame, text: Column | str, max_len: int = _UNLIMITED_LENGTH
) -> DataFrame:
    """Add `sql_text`: trim leading spaces, abbreviate a long column list and truncate to `max_len` characters.

    `SELECT a, b, c, d FROM t` becomes `SELECT ... FROM t`.
    """
    shortened = f"concat(left(_trimmed, instr(_trimmed, ' ')), '...', substr(_trimmed, _before_from, {max_len}))"
    return (
        df.withColumn("_trimmed", ltrim(text))
        .withColumn("_before_from", expr(_BEFORE_FROM))
        .withColumn(
            "sql_text",
            expr(
                f"left(if(_before_from < {EARLY_FROM_THRESHOLD}, _trimmed, {shortened}), {max_len})"
            ),
        )
        .drop("_trimmed", "_before_from")
    )


def with_display_text(df: DataFrame, max_len: int, whole_texts: bool) -> DataFrame:
    """Add `sql_text` for display and `text_hash` for comparing statements."""
    display_df = with_short_text(
        df.withColumn("_compared", compared_text(whole_texts)), "_compared", max_len
    )
    return display_df.withColumn("text_hash", xxhash64("_compared")).drop("_compared")


def merge_texts(max_len: int) -> list[Column]:
    """Return aggregate expressions for a group's `sql_text` and `text_hash`. The results can be re-aggregated."""
    hashes_match = "min(text_hash) = max(text_hash)"
    return [
        expr(f"if({hashes_match}, min(sql_text), '{VARIOUS[:max_len]}') AS sql_text"),
        expr(f"if({hashes_match}, min(text_hash), 0) AS text_hash"),
    ]
