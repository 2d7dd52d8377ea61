"""Predicates that classify log rows: execution totals, execution steps, writes and reportable rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Operations whose row contains the totals of an execution; all other operations are execution steps.
TOTAL_OPERATIONS = (
    "AGGREGATED_EXECUTION",
    "CALL",
    "EXECUTE",
    "EXECUTE_DDL",
    "INSERT",
    "UPDATE",
    "DELETE",
)
WRITE_OPERATIONS = ("INSERT", "UPDATE", "DELETE")

# Null matches no filter pattern, not even %, so a null in any of these columns excludes the row from all reports.
REPORTED_FIELDS = ("host", "statement_hash", "app_user", "db_user", "statement_string")


def is_total() -> Column:
    """True for an execution's totals row, false for a step such as COMPILE or FETCH."""
    return expr(f"operation IN {TOTAL_OPERATIONS}")


def is_timed() -> Column:
    """True for an execution's totals row with a valid (positive) duration."""
    return expr(f"operation IN {TOTAL_OPERATIONS} AND duration_microsec > 0")


def is_write() -> Column:
    """True for an execution that modifies rows and therefore holds locks."""
    return expr(f"operation IN {WRITE_OPERATIONS}")


def all_not_null(columns: Sequence[str]) -> Column:
    """True where none of `columns` is null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def is_reportable() -> Column:
    """True for a row that can appear in reports, meaning all `REPORTED_FIELDS` are non-null."""
    return all_not_null(REPORTED_FIELDS)
