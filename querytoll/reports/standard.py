"""Standard workload reports, each defined by a set of report parameters and output columns.

For a custom report, call `querytoll.plans.report.build_report`.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from querytoll.catalog import query
from querytoll.plans.locations import (
    location_lists,
    merge_locations,
    with_location_list,
)
from querytoll.plans.measures import hot_join_keys
from querytoll.plans.parameters import (
    DEFAULT_CLOCK,
    DEFAULT_PARAMETERS,
    Clock,
    ReportParameters,
)
from querytoll.plans.report import filter_to_window, build_unwindowed_report
from querytoll.plans.selection import UNSET
from querytoll.sources.tables import Feeds, read_log, read_table


def _build_standard_report(
    spark: SparkSession,
    data_dir: str,
    columns: str,
    clock: Clock | None = None,
    **overrides: Any,
) -> DataFrame:
    """Build a report from parameter `overrides`, resolving its time window against `clock` (whole log if no clock)."""
    feeds = Feeds.read(spark, data_dir, with_locations=False)
    parameters = ReportParameters(**overrides)
    return build_unwindowed_report(
        filter_to_window(feeds, parameters, clock) if clock else feeds,
        parameters,
        columns.split(),
    )


@query
def top_statements_report(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK, rows: int = 20
) -> DataFrame:
    """Return the top statements by elapsed time for the two days before today."""
    return _build_standard_report(
        spark,
        data_dir,
        "row_num statement_hash executions elapsed_ms ela_per_exec_ms cpu_ms sql_len sql_text",
        clock,
        aggregate_by="HASH",
        order_by="DURATION",
        result_rows=rows,
    )


@query
def statement_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and per-execution time, CPU, lock, record and memory metrics for each statement."""
    return _build_standard_report(
        spark,
        data_dir,
        "statement_hash executions elapsed_ms cpu_ms ela_per_exec_ms srv_per_exec_ms rec_per_exec"
        " lock_per_exec_ms cpu_per_exec_ms mem_used_gb mem_per_exec_gb",
        aggregate_by="HASH",
    )


@query
def statement_text_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated SQL text and mean text length for each statement hash."""
    return _build_standard_report(
        spark, data_dir, "statement_hash sql_len sql_text", aggregate_by="HASH"
    )


@query
def execution_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each execution's peak memory per location, largest first."""
    return location_lists(read_table(spark, data_dir, "location_stats"))


@query
def statement_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's memory usage by location, or `various` if its executions differ."""
    log = read_log(spark, data_dir, indexed=True)
    joined_df = with_location_list(
        DEFAULT_PARAMETERS.select(log),
        execution_locations(spark, data_dir),
        hot_join_keys(log),
    )
    # Deduplicate to shrink the input of the sort-based string aggregation. A plain `distinct` would be optimised away.
    deduplicated_df = (
        joined_df.groupBy("statement_hash", "location_statistics")
        .count()
        .filter("count > 0")
    )
    return deduplicated_df.groupBy("statement_hash").agg(merge_locations()).fillna("")


@query
def utc_window_report(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the hourly load for the last week in UTC, latest hour first."""
    return _build_standard_report(
        spark,
        data_dir,
        "start_time executions elapsed_ms cpu_ms row_num",
        clock,
        begin_time="C-W1",
        end_time="C",
        timezone="UTC",
        aggregate_by="TIME",
        time_aggregate_by="HOUR",
        order_by="TIME",
    )


@query
def pattern_drilldown(
    spark: SparkSession,
    data_dir: str,
    host: str = "kv1%",
    db_user: str = "ETL_%",
    app_source: str = "APP:%",
) -> DataFrame:
    """Filter statements by host, user and application patterns; each pattern is shown in place of its matches."""
    return _build_standard_report(
        spark,
        data_dir,
        "statement_hash host db_user app_source app_user operation executions elapsed_ms row_num",
        host=host,
        db_user=db_user,
        app_source=app_source,
        aggregate_by="HASH",
        order_by="DURATION",
    )


@query
def connection_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each connection referenced in a report definition by second and operation, latest first."""
    columns = "conn_id host start_time statement_hash operation executions elapsed_ms srv_per_exec_ms row_num".split()
    parameters = ReportParameters(
        operations="%", aggregate_by="TIME,HOST,CONN_ID,HASH,OPERATION", order_by="TIME"
    )
    feeds = Feeds.read(spark, data_dir, with_locations=False)
    definitions = read_table(spark, data_dir, "report_definitions")
    traced_connections = definitions.filter(f"conn_id != {UNSET}").selectExpr(
        "conn_id AS connection_id"
    )
    log = feeds.log.join(traced_connections, "connection_id", "left_semi")
    return build_unwindowed_report(
        feeds.with_log(log), parameters, columns, per=["connection_id"]
    ).drop("connection_id")


@query
def operation_list_report(
    spark: SparkSession, data_dir: str, operations: str = "COMPILE,FETCH,EXECUTE_DDL"
) -> DataFrame:
    """Return the per-statement cost of the given operations, such as compile and fetch."""
    return _build_standard_report(
        spark,
        data_dir,
        "statement_hash operation executions elapsed_ms rec_per_exec row_num",
        operations=operations,
        aggregate_by="HASH,OPERATION",
        order_by="DURATION",
    )


@query
def memory_band_report(
    spark: SparkSession, data_dir: str, min_gb: float = 1, max_gb: float = 16
) -> DataFrame:
    """Rank statements by memory usage, counting only executions that used between `min_gb` and `max_gb`."""
    return _build_standard_report(
        spark,
        data_dir,
        "statement_hash executions mem_used_gb mem_per_exec_gb row_num",
        min_mem_gb=min_gb,
        max_mem_gb=max_gb,
        aggregate_by="HASH",
        order_by="MEMORY",
    )


@query
def long_running_executions(
    spark: SparkSession, data_dir: str, min_seconds: float = 60
) -> DataFrame:
    """Return all long-running executions with their lock and CPU time, slowest first."""
    return _build_standard_report(
        spark,
        data_dir,
        "start_time host conn_id statement_hash executions elapsed_ms lock_per_exec_ms cpu_per_exec_ms row_num",
        min_duration_s=min_seconds,
        aggregate_by="TIME,HOST,CONN_ID,HASH",
        order_by="DURATION",
    )


@query
def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed executions and their elapsed time by statement and error, most frequent first."""
    return _build_standard_report(
        spark,
        data_dir,
        "statement_hash error executions elapsed_ms row_num",
        only_errors=True,
        aggregate_by="HASH,ERROR",
        order_by="EXECUTIONS",
    )


@query
def lock_error_victims(
    spark: SparkSession, data_dir: str, code: int = 4101, text: str = "%lock%"
) -> DataFrame:
    """Return the users affected by the given error on each host, with their lock wait time."""
    return _build_standard_report(
        spark,
        data_dir,
        "host app_user executions elapsed_ms lock_per_exec_ms",
        error_code=code,
        error_text=text,
        aggregate_by="HOST,APP_USER",
    )


@query
def statement_text_search(
    spark: SparkSession, data_dir: str, pattern: str = "%from%ledger_%"
) -> DataFrame:
    """Return the cost of statements whose SQL text matches a case-insensitive pattern."""
    columns = "statement_hash executions elapsed_ms sql_len"
    return _build_standard_report(
        spark, data_dir, columns, sql_pattern=pattern, aggregate_by="HASH"
    )


@query
def oversized_statements(
    spark: SparkSession, data_dir: str, min_length: int = 5000
) -> DataFrame:
    """Return statements with very long SQL text, which are expensive to compile, longest first."""
    return _build_standard_report(
        spark,
        data_dir,
        "statement_hash executions elapsed_ms sql_len sql_text row_num",
        min_sql_text_length=min_length,
        sql_text_output_length=UNSET,
        aggregate_by="HASH",
        order_by="LENGTH",
    )


@query
def cost_by_host_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the whole log, including execution steps, by host and operation, highest memory usage first."""
    return _build_standard_report(
        spark,
        data_dir,
        "host operation executions elapsed_ms mem_used_gb row_num",
        operations="%",
        aggregate_by="HOST,OPERATION",
        order_by="MEMORY",
    )


@query
def cost_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate elapsed and CPU time by application user and database user, highest CPU time first."""
    columns = "app_user db_user executions elapsed_ms cpu_ms cpu_per_exec_ms row_num"
    return _build_standard_report(
        spark, data_dir, columns, aggregate_by="APP_USER,DB_USER", order_by="CPU"
    )


@query
def busiest_connections(
    spark: SparkSession, data_dir: str, rows: int = 100
) -> DataFrame:
    """Return the top connections by execution count, with their client-observed server time."""
    columns = "host conn_id executions elapsed_ms srv_per_exec_ms row_num"
    return _build_standard_report(
        spark,
        data_dir,
        columns,
        aggregate_by="HOST,CONN_ID",
        order_by="EXECUTIONS",
        result_rows=rows,
    )


@query
def cost_by_bind_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each combination of statement and bind values by elapsed time."""
    columns = "statement_hash bind_values executions elapsed_ms rec_per_exec row_num"
    return _build_standard_report(
        spark, data_dir, columns, aggregate_by="HASH,BINDS", order_by="DURATION"
    )


@query
def daily_cost_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cost of each application source."""
    columns = "start_time app_source executions elapsed_ms cpu_ms"
    return _build_standard_report(
        spark, data_dir, columns, aggregate_by="TIME,SOURCE", time_aggregate_by="DAY"
    )


@query
def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each host's load by hour of day across all days."""
    columns = "start_time host executions elapsed_ms ela_per_exec_ms lock_per_exec_ms"
    return _build_standard_report(
        spark,
        data_dir,
        columns,
        aggregate_by="TIME,HOST",
        time_aggregate_by="HOUR_OF_DAY",
    )


@query
def weekday_hour_profile(
    spark: SparkSession, data_dir: str, time_pattern: str = "DY HH24"
) -> DataFrame:
    """Aggregate each database user's load by weekday and hour, or any pattern of YYYY, MM, DD, HH24, MI, SS and DY."""
    columns = "start_time db_user executions elapsed_ms cpu_ms"
    return _build_standard_report(
        spark,
        data_dir,
        columns,
        aggregate_by="TIME,DB_USER",
        time_aggregate_by=time_pattern,
    )


@query
def time_slice_load(
    spark: SparkSession, data_dir: str, seconds: int = 7000
) -> DataFrame:
    """Aggregate the load into fixed-length time buckets, latest first."""
    columns = "start_time executions elapsed_ms mem_used_gb row_num"
    return _build_standard_report(
        spark,
        data_dir,
        columns,
        aggregate_by="TIME",
        time_aggregate_by=f"TS{seconds}",
        order_by="TIME",
    )
