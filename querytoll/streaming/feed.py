"""Streaming feed of the log rows that match a report's filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from querytoll.catalog import query
from querytoll.operators.lineage import new_folder
from querytoll.plans.parameters import ReportParameters
from querytoll.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_files,
    read_stream,
    await_termination,
)

SLOW_EXECUTIONS = ReportParameters(min_duration_s=10)

_PASSTHROUGH_COLUMNS = (
    "start_time",
    "host",
    "connection_id",
    "statement_hash",
    "operation",
    "app_user",
    "db_user",
    "error_code",
)


def start_feed(
    log: DataFrame,
    output_dir: str,
    parameters: ReportParameters = SLOW_EXECUTIONS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append every row that matches the filters in `parameters` to `feed/`, including late and duplicate rows."""
    feed = parameters.select(log).selectExpr(
        *_PASSTHROUGH_COLUMNS,
        "duration_microsec / 1000 AS elapsed_ms",
        "bigint(length(statement_string)) AS sql_len",
    )
    return append_files(feed, f"{output_dir}/feed", pace)


@query
def stream_expensive_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: ReportParameters = SLOW_EXECUTIONS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Return the executions that match a report's filters; by default, those that took ten seconds or more."""
    output_dir = output_dir or new_folder(spark, "feed")
    await_termination(
        start_feed(
            read_stream(spark, data_dir, "statement_log", pace),
            output_dir,
            parameters,
            pace,
        )
    )
    return spark.read.parquet(f"{output_dir}/feed")
