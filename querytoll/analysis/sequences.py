"""Statement sequences per connection. Pooled connections can be heavily skewed, so each is split across tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from querytoll.catalog import query
from querytoll.functions.clock import SECOND_US, from_microseconds, microseconds
from querytoll.functions.counters import in_ms, sum_columns
from querytoll.functions.operations import all_not_null, is_total
from querytoll.operators.timeline import TimeBlocks, find_runs, with_next
from querytoll.sources.tables import read_log

_CONNECTION_KEY = ("connection_id", "host")


def _aggregate_attempts(log: DataFrame, agg_sql: str) -> DataFrame:
    """Aggregate to one row per statement, connection and start time (`at`), and assign each to a time block."""
    execution_rows = log.filter(is_total() & all_not_null(["host", "statement_hash"]))
    start_us = microseconds("start_time")
    attempts = execution_rows.groupBy(
        start_us.alias("at"), *_CONNECTION_KEY, "statement_hash"
    ).agg(expr(agg_sql))
    return TimeBlocks.of(log, start_us).assign(attempts, "at")


def classify_retries(log: DataFrame, within_seconds: int) -> DataFrame:
    """Count each statement's failures by the outcome of any retry on the same connection within `within_seconds`."""
    attempts = _aggregate_attempts(log, "any(error_code != 0) AS failed")
    return (
        with_next(
            attempts,
            [*_CONNECTION_KEY, "statement_hash"],
            "at",
            struct("at", "failed"),
            needed=col("failed"),
        )
        .withColumn(
            "retry_failed",
            expr(
                f"if(next.at - at <= {within_seconds * SECOND_US}, next.failed, NULL)"
            ),
        )
        .groupBy("statement_hash")
        .agg(
            expr("count(*) AS failures"),
            expr("count_if(NOT retry_failed) AS recovered"),
            expr("count_if(retry_failed) AS failed_again"),
            expr("count_if(retry_failed IS NULL) AS not_retried"),
        )
    )


@query
def error_retries(
    spark: SparkSession, data_dir: str, within_seconds: int = 600
) -> DataFrame:
    """Report whether each statement's failed executions were retried and whether the retries succeeded."""
    return classify_retries(read_log(spark, data_dir), within_seconds)


def find_consecutive_repeats(log: DataFrame, min_executions: int) -> DataFrame:
    """Return runs of at least `min_executions` consecutive executions of the same statement on a connection."""
    attempts = _aggregate_attempts(
        log, "double(max(duration_microsec)) AS elapsed_us"
    ).withColumn("executions", lit(1))
    is_loop = col("executions") >= min_executions
    return find_runs(
        attempts,
        _CONNECTION_KEY,
        "at",
        "statement_hash",
        sum_columns("executions", "elapsed_us"),
        is_loop,
    ).select(
        "host",
        "connection_id",
        "statement_hash",
        from_microseconds("first").alias("first_start"),
        from_microseconds("last").alias("last_start"),
        "executions",
        in_ms("elapsed_us"),
    )


@query
def repeat_runs(
    spark: SparkSession, data_dir: str, min_executions: int = 5
) -> DataFrame:
    """Detect clients that execute the same statement in a loop on one connection."""
    return find_consecutive_repeats(read_log(spark, data_dir), min_executions)
