"""Format a report as string columns with right-aligned numbers."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from querytoll.operators.ordering import number_rows
from querytoll.plans.measures import MEASURES, Measure
from querytoll.plans.parameters import ORDER_COLUMNS, ReportParameters
from querytoll.plans.report import REPORT_COLUMNS, group_log, report_order
from querytoll.sources.tables import Feeds

# Output width of each numeric column. Longer values are truncated on the right.
COLUMN_WIDTHS = {
    "conn_id": 10,
    "executions": 10,
    "elapsed_ms": 14,
    "cpu_ms": 10,
    "ela_per_exec_ms": 15,
    "srv_per_exec_ms": 15,
    "rec_per_exec": 13,
    "lock_per_exec_ms": 16,
    "cpu_per_exec_ms": 15,
    "mem_used_gb": 11,
    "mem_per_exec_gb": 15,
    "sql_len": 7,
}
# Per-column overrides. By default, measures have two decimal places and nulls become empty strings.
DECIMALS = {"sql_len": 0}
NULL_TEXTS = {"srv_per_exec_ms": "n/a"}


def printable_groups(
    feeds: Feeds, parameters: ReportParameters, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `feeds.log` without a time window, keeping the exact totals that `format_groups` needs."""
    groups_df = group_log(feeds, parameters, REPORT_COLUMNS, per, exact=True)
    return groups_df.drop(
        *(name for name in MEASURES if name != ORDER_COLUMNS[parameters.order_by])
    )


def format_groups(
    df: DataFrame,
    parameters: ReportParameters,
    per: Sequence[str] = (),
    half_up: bool = False,
) -> DataFrame:
    """Format the output of `printable_groups` as string columns in report order, ready for a `PrintedTable`.

    Extra decimal places are truncated toward zero, or rounded half away from zero if `half_up` is set.
    """
    sort_keys = report_order(parameters)
    if parameters.row_limit is not None:
        df = number_rows(df, sort_keys, per, parameters.row_limit)
    measures = {
        name: _exact_value(measure, DECIMALS.get(name, 2), half_up)
        for name, measure in MEASURES.items()
    }
    return (
        df.orderBy(*per, *sort_keys)
        .withColumns(measures)
        .selectExpr(*per, *map(_format_field_sql, REPORT_COLUMNS))
    )


def _format_field_sql(column: str) -> str:
    field_sql = (
        f"lpad(string({column}), {COLUMN_WIDTHS[column]})"
        if column in COLUMN_WIDTHS
        else column
    )
    return f"coalesce({field_sql}, '{NULL_TEXTS.get(column, '')}') AS {column}"


def _exact_value(measure: Measure, decimals: int, half_up: bool) -> Column:
    """Compute a measure as a decimal from its exact total. As a double, 0.29 is 0.2899... and truncates to 0.28."""
    # Rounding requires only one extra decimal place.
    scale = 10 ** (decimals + 1 if half_up else decimals)
    # Nearly every total is small enough for bigint division, which is much faster than decimal division.
    scaled_bigint = f"bigint(try_cast({measure.total} AS DECIMAL(15, 0))) * {scale}"
    fast_path_sql = f"{scaled_bigint} div {measure.unit} div {measure.shared_by()}"
    scaled = f"{measure.total} * {scale}"
    divisor = f"(CAST({measure.shared_by()} AS DECIMAL(19, 0)) * {measure.unit})"
    fallback_sql = (
        f"CAST(({scaled} - {scaled} % {divisor}) / {divisor} AS DECIMAL(32, 0))"
    )
    value = expr(f"coalesce({fast_path_sql}, {fallback_sql}) * {Decimal(1) / scale}")
    return F.round(value, decimals) if half_up else value
