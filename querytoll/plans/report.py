"""Build a single report from its parameters: apply the time window, filter, join, aggregate and rank."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    convert_timezone,
    desc_nulls_last,
    expr,
    lit,
)

from querytoll.functions.clock import DAY_S, moment, plus_seconds, slice_start
from querytoll.functions.time_labels import pattern_fields, time_code
from querytoll.operators.ordering import number_rows
from querytoll.plans.dimensions import DIMENSIONS, TIME
from querytoll.plans.locations import location_lists
from querytoll.plans.measures import CostPlan, hot_join_keys
from querytoll.plans.parameters import ORDER_COLUMNS, Clock, ReportParameters
from querytoll.plans.selection import UNSET
from querytoll.plans.windows import ALL_TIME, resolve_window
from querytoll.sources.tables import FEED_TIMES, Feeds

# The columns of a full report, in output order.
REPORT_COLUMNS = (
    "start_time",
    "host",
    "conn_id",
    "statement_hash",
    "executions",
    "elapsed_ms",
    "cpu_ms",
    "ela_per_exec_ms",
    "srv_per_exec_ms",
    "rec_per_exec",
    "lock_per_exec_ms",
    "cpu_per_exec_ms",
    "mem_used_gb",
    "mem_per_exec_gb",
    "operation",
    "app_source",
    "app_user",
    "db_user",
    "error",
    "sql_len",
    "sql_text",
    "bind_values",
    "location_statistics",
)
NUMBERED_COLUMNS = (*REPORT_COLUMNS, "row_num")


def build_report(
    feeds: Feeds,
    parameters: ReportParameters,
    clock: Clock,
    columns: Sequence[str] = NUMBERED_COLUMNS,
) -> DataFrame:
    """Build the report with the requested `columns`. `row_num` defines the row order.

    Raises:
        ValueError: if the window is invalid or a column is unknown.
    """
    return build_unwindowed_report(
        filter_to_window(feeds, parameters, clock), parameters, columns
    )


def filter_to_window(feeds: Feeds, parameters: ReportParameters, clock: Clock) -> Feeds:
    """Filter the feeds to the report's time window and convert `start_time` to the report's time zone.

    The window bounds are converted to the log's time zone to allow predicate pushdown. If the log
    is partitioned by `log_date`, partitions outside the window are pruned.
    """
    window = resolve_window(parameters.begin_time, parameters.end_time, clock.now)
    begin, end = map(moment, window)
    start_time = col("start_time")
    if parameters.timezone != "UTC":
        df = _filter_between(feeds.log, begin, end)
    elif clock.zone_name is None:
        df = _filter_between(
            feeds.log,
            plus_seconds(begin, clock.utc_offset_s),
            plus_seconds(end, clock.utc_offset_s),
        )
        df = df.withColumn("start_time", plus_seconds(start_time, -clock.utc_offset_s))
    else:
        df = _filter_between(
            feeds.log, plus_seconds(begin, -DAY_S), plus_seconds(end, DAY_S)
        )
        df = df.withColumn(
            "start_time", convert_timezone(lit(clock.zone_name), lit("UTC"), start_time)
        )
        df = df.filter(start_time.between(begin, end))
    return replace(feeds, log=df) if window == ALL_TIME else feeds.with_log(df)


def _filter_between(
    df: DataFrame, begin: Column, end: Column, time_column: str = "start_time"
) -> DataFrame:
    if "log_date" in df.columns:
        df = df.filter(col("log_date").between(begin.cast("date"), end.cast("date")))
    return df.filter(col(time_column).between(begin, end))


def find_empty_feeds(feeds: Feeds, begin: datetime, end: datetime) -> list[str]:
    """Return the names of the feeds with no rows between `begin` and `end`, inclusive."""
    bounds = moment(begin), moment(end)
    return [
        name
        for name, df in feeds.by_name().items()
        if _filter_between(df, *bounds, FEED_TIMES[name]).isEmpty()
    ]


def build_unwindowed_report(
    feeds: Feeds,
    parameters: ReportParameters,
    columns: Sequence[str] = NUMBERED_COLUMNS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build the report over all of `feeds.log`, ignoring the time window in `parameters`.

    If `per` is given, build a separate report for each distinct value of those log columns in a single job.
    """
    if unknown_columns := [
        column for column in columns if column not in NUMBERED_COLUMNS
    ]:
        raise ValueError(f"a report has no column {', '.join(unknown_columns)}")
    if parameters.row_limit is None and "row_num" not in columns:
        return group_log(feeds, parameters, columns, per).selectExpr(*per, *columns)
    groups_df = group_log(
        feeds, parameters, [*columns, ORDER_COLUMNS[parameters.order_by]], per
    )
    report_df = groups_df.selectExpr(
        *per, *(column for column in REPORT_COLUMNS if column in groups_df.columns)
    )
    return number_rows(
        report_df, report_order(parameters), per, parameters.row_limit
    ).selectExpr(*per, *columns)


def report_order(parameters: ReportParameters) -> list[Column]:
    """Return the sort keys: the `order_by` column descending, then the dimensions as deterministic tie-breakers."""
    tie_breakers = [
        asc_nulls_last(dimension.column) for dimension in parameters.dimensions
    ]
    return [desc_nulls_last(ORDER_COLUMNS[parameters.order_by]), *tie_breakers]


def group_log(
    feeds: Feeds,
    parameters: ReportParameters,
    columns: Sequence[str],
    per: Sequence[str] = (),
    exact: bool = False,
) -> DataFrame:
    """Filter and aggregate the log. The result is unordered and contains `columns` and their underlying totals."""
    has_min_length = parameters.min_sql_text_length != UNSET
    required_columns = [*columns, "sql_len"] if has_min_length else columns
    plan = CostPlan(
        required_columns, parameters.text_length, parameters.whole_texts, exact
    )
    dims = parameters.dimensions

    keyed_df = _with_keys(parameters.select(feeds.log), parameters)
    locations_df = None if feeds.locations is None else location_lists(feeds.locations)
    partials_df = plan.per_row(
        keyed_df, feeds.network, hot_join_keys(feeds.log), locations_df
    )
    groups_df = plan.finish(
        plan.merge(
            partials_df,
            [*(dim.key for dim in dims), *per],
            few_groups=dims != DIMENSIONS,
        )
    )
    if has_min_length:
        groups_df = groups_df.filter(col("sql_len") >= parameters.min_sql_text_length)

    labels = {dim.column: dim.kept_label() for dim in dims}
    for dim in DIMENSIONS:
        if dim not in dims and dim.column in columns:
            labels[dim.column] = dim.collapsed_label(
                lambda name: lit(getattr(parameters, name))
            )
    labelled_df = groups_df.withColumn(
        "time_pattern", lit(parameters.time_pattern)
    ).withColumns(labels)
    return labelled_df.drop("time_pattern", "text_hash", *(dim.key for dim in dims))


def _with_keys(df: DataFrame, parameters: ReportParameters) -> DataFrame:
    if TIME in parameters.dimensions:
        time = (
            slice_start("start_time", parameters.slice_seconds)
            if parameters.slice_seconds
            else col("start_time")
        )
        df = df.withColumns(
            {"shown_time": time, "time_pattern": lit(parameters.time_pattern)}
        )
        df = df.withColumn("time_fields", pattern_fields("time_pattern"))
        df = df.withColumn("time_code", time_code("shown_time", "time_fields"))
    return df.withColumns({dim.key: expr(dim.value) for dim in parameters.dimensions})
