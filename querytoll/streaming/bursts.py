"""Detect error bursts: one-hour sliding windows in which a host has a high failure rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date, window
from pyspark.sql.streaming import StreamingQuery

from querytoll.catalog import query
from querytoll.functions.counters import executions, failures
from querytoll.functions.operations import is_total
from querytoll.operators.lineage import materialise, new_folder
from querytoll.sources.stored import StoredTable, distinct_values
from querytoll.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    update_table,
    await_termination,
)

MIN_FAILURES = 3
# A window is flagged only if its failure rate is at least 1 / ONE_IN.
ONE_IN = 5


def failures_per_window(log: DataFrame) -> DataFrame:
    """Count each host's executions and failures in one-hour windows that slide every 15 minutes.

    There is no watermark, because arbitrarily late rows must be counted. This is affordable because the state is
    only two counts per host and window, regardless of log volume.
    """
    return (
        log.filter(is_total())
        .filter("host IS NOT NULL")
        .groupBy("host", window("start_time", "1 hour", "15 minutes"))
        .agg(executions(), failures())
        .selectExpr("host", "window.start AS window_start", "executions", "failures")
        .withColumn("failure_share", expr("failures / executions"))
    )


def flagged_windows_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of currently flagged windows."""
    return StoredTable(spark, f"{output_dir}/bursts", "window_date")


def start_error_bursts(
    log: DataFrame, output_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that maintains `bursts/`. A window is removed if late successes bring it below the threshold."""
    table = flagged_windows_table(log.sparkSession, output_dir)

    def merge_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = materialise(
            updates_df.withColumn("window_date", to_date("window_start"))
        )
        dates = distinct_values(updates_df, "window_date")
        flagged_df = updates_df.filter(
            f"failures >= {MIN_FAILURES} AND failures * {ONE_IN} >= executions"
        )
        if table.paths(dates):
            flagged_df = flagged_df.unionByName(
                table.read(dates).join(
                    updates_df, ["host", "window_start"], "left_anti"
                )
            )
        table.replace_partitions(flagged_df, dates, batch=batch_id)

    return update_table(
        failures_per_window(log), table, merge_batch, pace, mode="update"
    )


@query
def stream_error_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Return each host's one-hour sliding windows with at least three failures and a failure rate of 0.2 or more."""
    output_dir = output_dir or new_folder(spark, "error-bursts")
    await_termination(
        start_error_bursts(
            read_stream(spark, data_dir, "statement_log", pace), output_dir, pace
        )
    )
    return flagged_windows_table(spark, output_dir).read().drop("window_date")
