"""Concurrency and lock contention analysis, treating executions as time intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, zeroifnull

from querytoll.catalog import query
from querytoll.functions.clock import (
    LONGEST_SPAN_S,
    QUARTER_HOUR_S,
    SECOND_US,
    from_microseconds,
    microseconds,
    slice_start,
)
from querytoll.functions.counters import GIB, MEMORY_BYTES, sum_columns, total
from querytoll.functions.operations import is_timed, is_write
from querytoll.operators.graphs import find_roots
from querytoll.operators.intervals import join_open_intervals
from querytoll.operators.timeline import TimeBlocks
from querytoll.sources.tables import read_log

_SLICES_PER_CHUNK = 100_000


def execution_spans(log: DataFrame) -> DataFrame:
    """Return one row per execution with its half-open interval [`begin`, `end`) in microseconds."""
    return (
        log.filter(is_timed())
        .filter("host IS NOT NULL")
        .groupBy(microseconds("start_time").alias("begin"), "connection_id", "host")
        .agg(
            expr("max(duration_microsec) AS duration_us"),
            expr("max(lock_wait_duration) AS lock_wait_us"),
            expr(f"greatest(max({MEMORY_BYTES}), 0) AS memory_bytes"),
            bool_or(is_write()).alias("is_writer"),
        )
        .withColumn(
            "end", expr(f"begin + least(duration_us, {LONGEST_SPAN_S * SECOND_US})")
        )
    )


def daily_peaks(log: DataFrame, load: str = "1L") -> DataFrame:
    """Return the peak concurrent `load` per host and day, measured at execution starts, and when it first occurred.

    `load` is a SQL expression over `execution_spans` for one execution's contribution. A running sum over start and
    end events finds the peak within each time block, so adding the carry-over from earlier blocks needs only one row
    per block.
    """
    events_sql = (
        f"stack(2, begin, {load}, true, end, -{load}, false) AS (at, step, is_start)"
    )
    events = execution_spans(log).selectExpr("host", events_sql)
    block_window = Window.partitionBy("block", "host").orderBy("at")
    preceding_blocks = (
        Window.partitionBy("host")
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    block_peaks = (
        TimeBlocks.of(log, microseconds("start_time"))
        .assign(events, "at")
        .withColumn("running", F.sum("step").over(block_window))
        .groupBy(
            "block",
            "host",
            from_microseconds("at").cast("date").alias("log_date"),
            "running",
        )
        .agg(
            *sum_columns("step"),
            expr("count_if(is_start) AS executions"),
            expr("min(if(is_start, at, NULL)) AS at"),
        )
        .groupBy("block", "host", "log_date")
        .agg(
            *sum_columns("step", "executions"),
            expr("max(if(executions > 0, struct(running, -at, at), NULL)) AS peak"),
        )
    )
    return (
        block_peaks.withColumn(
            "running",
            col("peak.running") + zeroifnull(F.sum("step").over(preceding_blocks)),
        )
        .filter("executions > 0")
        .groupBy("host", "log_date")
        .agg(
            *sum_columns("executions"),
            expr("max(running) AS peak_running"),
            from_microseconds(expr("max_by(peak.at, struct(running, -peak.at))")).alias(
                "peak_at"
            ),
        )
    )


@query
def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent executions per host and day."""
    return daily_peaks(read_log(spark, data_dir))


@query
def peak_memory_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worst-case memory demand per host and day by summing the peak memory of concurrent executions."""
    peaks = daily_peaks(read_log(spark, data_dir), load="double(memory_bytes)")
    return peaks.selectExpr(
        "host", "log_date", "executions", f"peak_running / {GIB} AS peak_gb", "peak_at"
    )


def allocate_time_to_slices(log: DataFrame, seconds: int = QUARTER_HOUR_S) -> DataFrame:
    """Allocate each execution's duration to the time slices it overlaps, each `seconds` long.

    Slices are generated in chunks so that a corrupt, centuries-long duration can't produce an oversized array.
    """
    slice_us = seconds * SECOND_US
    chunk_us = slice_us * min(_SLICES_PER_CHUNK, LONGEST_SPAN_S // seconds + 1)
    return (
        execution_spans(log)
        .withColumn(
            "first_slice",
            microseconds(slice_start(from_microseconds("begin"), seconds)),
        )
        .selectExpr(
            "*", f"explode(sequence(first_slice, end - 1, {chunk_us}L)) AS stretch"
        )
        .selectExpr(
            "*",
            f"explode(sequence(stretch, least(end, stretch + {chunk_us}) - 1, {slice_us}L)) AS slice",
        )
        .groupBy("host", from_microseconds("slice").alias("slice_start"))
        .agg(
            expr("count(*) AS running_executions"),
            (
                total(f"least(end, slice + {slice_us}) - greatest(begin, slice)") / 1000
            ).alias("busy_ms"),
        )
        .withColumn("mean_running", col("busy_ms") / (seconds * 1000))
    )


@query
def busy_time_slices(
    spark: SparkSession, data_dir: str, seconds: int = QUARTER_HOUR_S
) -> DataFrame:
    """Return each host's load per time slice (15 minutes by default), splitting executions that span several."""
    return allocate_time_to_slices(read_log(spark, data_dir), seconds)


def find_blockers(log: DataFrame) -> DataFrame:
    """For each lock wait, count the writes running on other connections at its start and identify the latest one."""
    intervals = execution_spans(log).selectExpr(
        "host",
        "connection_id AS owner",
        "begin",
        "end",
        "coalesce(lock_wait_us > 0, false) AS waits",
        "is_writer AS holds",
        "lock_wait_us",
    )
    return join_open_intervals(
        intervals, "host", TimeBlocks.of(log, microseconds("start_time"))
    ).select(
        "host",
        col("owner").alias("connection_id"),
        from_microseconds("begin").alias("start_time"),
        "lock_wait_us",
        col("open_count").alias("candidates"),
        col("open_owner").alias("blocker_connection_id"),
        from_microseconds("open_begin").alias("blocker_start"),
    )


@query
def lock_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concurrent write count and most likely blocker for each execution that waited for a lock."""
    return find_blockers(read_log(spark, data_dir))


def trace_blocking_chains(blockers: DataFrame) -> DataFrame:
    """Trace the output of `find_blockers` to each root blocker. Blockers start earlier, so there are no cycles."""
    edges = blockers.filter("candidates > 0").selectExpr(
        "struct(host, connection_id, start_time) AS node",
        "struct(host, blocker_connection_id AS connection_id, blocker_start AS start_time) AS parent",
    )
    return find_roots(edges).selectExpr(
        "node.*",
        "root.connection_id AS root_connection_id",
        "root.start_time AS root_start",
        "depth AS chain_depth",
    )


@query
def lock_wait_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root blocker and blocking chain depth for each blocked execution."""
    return trace_blocking_chains(lock_blockers(spark, data_dir))
