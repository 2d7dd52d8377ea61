"""Hourly cost per statement, emitted once when the hour closes and never updated.

Rows must arrive in `collected_at` order across batches; order within a batch does not matter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from querytoll.catalog import query
from querytoll.functions.clock import (
    DAY_S,
    HOUR_S,
    SECOND_US,
    as_instant,
    as_wall_time,
    microseconds,
    plus_seconds,
    slice_start,
)
from querytoll.functions.counters import elapsed_ms, executions
from querytoll.functions.operations import is_total
from querytoll.operators.lineage import new_folder
from querytoll.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_files,
    read_stream,
    await_termination,
)

# An hour is closed by collection time but keyed by a deadline derived from start time, and Spark uses a single
# event-time column for both. Collection times are shifted forward by this offset and the watermark delay matches it,
# so only they advance the watermark. A deadline never does, even one from a host with clock skew.
_LEAD_DAYS = 10_000 * 366


def _with_deadline(log: DataFrame, grace_s: int) -> DataFrame:
    deadline = plus_seconds(slice_start("start_time", HOUR_S), HOUR_S + grace_s)
    return log.filter(is_total()).withColumn("deadline", deadline)


def closed_hours(log: DataFrame, grace_s: int = HOUR_S) -> DataFrame:
    """Emit an hour's totals once any row is collected more than `grace_s` after its end. Late rows are excluded."""
    on_time_rows = _with_deadline(log, grace_s).filter("collected_at <= deadline")
    events = on_time_rows.select(
        as_instant("deadline").alias("due"),
        "deadline",
        "statement_hash",
        "duration_microsec",
    )
    # Subtract one microsecond so that a row collected exactly at the deadline does not close the hour.
    lead_us = _LEAD_DAYS * DAY_S * SECOND_US - 1
    heartbeats = log.select(
        timestamp_micros(microseconds("collected_at") + lead_us).alias("due")
    )
    return (
        events.unionByName(heartbeats, allowMissingColumns=True)
        .withWatermark("due", f"{_LEAD_DAYS} days")
        # Drop the heartbeats. The predicate must reference `due`, or Spark would push it below the watermark.
        .filter(col("due").eqNullSafe(as_instant("deadline")))
        .groupBy("due", "statement_hash")
        .agg(executions(), elapsed_ms())
        .withColumn("hour_start", plus_seconds(as_wall_time("due"), -HOUR_S - grace_s))
        .select("hour_start", "statement_hash", "executions", "elapsed_ms")
    )


def start_closed_hours(
    log: DataFrame,
    output_dir: str,
    grace_s: int = HOUR_S,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append the closed hours to `hours/`, and the rows that missed their hour's deadline to `late/`."""
    late_rows = _with_deadline(log, grace_s).filter("collected_at > deadline")
    return [
        append_files(closed_hours(log, grace_s), f"{output_dir}/hours", pace),
        append_files(late_rows, f"{output_dir}/late", pace),
    ]


@query
def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_s: int = HOUR_S,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Return hourly cost per statement, finalised after a grace period; late rows are written separately."""
    output_dir = output_dir or new_folder(spark, "closed-hours")
    await_termination(
        *start_closed_hours(
            read_stream(spark, data_dir, "statement_log", pace),
            output_dir,
            grace_s,
            pace,
        )
    )
    return spark.read.parquet(f"{output_dir}/hours")
