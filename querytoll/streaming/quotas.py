"""Daily quota alerts: one per user and day, raised by the poll in which the user's elapsed time reaches the quota.

Rows should arrive in `collected_at` order across batches; order within a batch does not matter. A poll
may span several batches, so the latest one is buffered until a later poll shows that it is complete.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit
from pyspark.sql.streaming import StreamingQuery

from querytoll.catalog import query
from querytoll.functions.clock import SECOND_US, log_date, microseconds
from querytoll.functions.counters import elapsed_us, executions, in_ms, sum_columns
from querytoll.functions.operations import is_timed
from querytoll.operators.lineage import materialise, new_folder
from querytoll.sources.stored import StoredTable
from querytoll.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    has_batch,
    read_stream,
    update_table,
    await_termination,
    union_with_stored_dates,
)

DAILY_QUOTA_S = 300

_ACCOUNT_KEY = ("app_user", "log_date")
_POLL_KEY = (*_ACCOUNT_KEY, "collected_at")


def _accumulate_usage(increments: DataFrame, quota_us: int) -> DataFrame:
    """Compute running totals per user and day, and keep the first that reaches the quota, or else the latest.

    Usage therefore stops accumulating once its alert is raised. Increments are pre-aggregated per poll, which
    limits even the most active user to one row per poll.
    """
    window = Window.partitionBy(*_ACCOUNT_KEY).orderBy("batch", "collected_at")
    window_columns = {
        "used_before_us": F.sum("elapsed_us").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "is_last": lead("collected_at").over(window).isNull(),
        "executions": F.sum("executions").over(window),
        "elapsed_us": F.sum("elapsed_us").over(window),
    }
    keep_condition = f"coalesce(used_before_us < {quota_us}, true) AND (elapsed_us >= {quota_us} OR is_last)"
    return (
        increments.withColumns(window_columns)
        .filter(keep_condition)
        .select(increments.columns)
    )


def _build_alerts(usage: DataFrame, quota_us: int) -> DataFrame:
    breaches = usage.filter(col("elapsed_us") >= quota_us)
    return breaches.select(
        *_ACCOUNT_KEY,
        col("collected_at").alias("alert_at"),
        "executions",
        in_ms("elapsed_us"),
    )


class _QuotaTables(NamedTuple):
    """The stream's state and output tables, in the order each batch writes them."""

    usage: StoredTable
    alerts: StoredTable
    open_poll: StoredTable

    @classmethod
    def of(cls, spark: SparkSession, output_dir: str) -> Self:
        partitioned_tables = (
            StoredTable(spark, f"{output_dir}/{name}", "log_date")
            for name in ("usage", "alerts")
        )
        return cls(*partitioned_tables, StoredTable(spark, f"{output_dir}/open_poll"))

    def charged(self, polls: DataFrame, batch_id: int, quota_us: int) -> DataFrame:
        """Return `polls` merged with the stored usage for their dates. Updated rows are tagged with `batch_id`."""
        increments = polls.withColumn("batch", lit(batch_id).cast("bigint"))
        return _accumulate_usage(
            union_with_stored_dates(increments, self.usage), quota_us
        )


def start_quota_alerts(
    log: DataFrame,
    output_dir: str,
    quota_s: int = DAILY_QUOTA_S,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Track each user's daily total in `usage/`; append to `alerts/` when a complete poll brings it to `quota_s`."""
    tables = _QuotaTables.of(log.sparkSession, output_dir)
    quota_us = quota_s * SECOND_US
    usage, alerts, open_poll = tables

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_totals = batch.groupBy(*_POLL_KEY).agg(executions(), elapsed_us())
        polls = materialise(
            open_poll.plus(batch_totals)
            .groupBy(*_POLL_KEY)
            .agg(*sum_columns("executions", "elapsed_us"))
        )
        polled_at = microseconds("collected_at")
        is_open = polled_at == polls.agg(F.max(polled_at)).first()[0]
        if not has_batch(usage, batch_id):
            usage.replace_partitions(
                tables.charged(polls.filter(~is_open), batch_id, quota_us),
                batch=batch_id,
            )
        if not has_batch(alerts, batch_id):
            alerts.append(
                _build_alerts(
                    usage.read_last_write().filter(f"batch = {batch_id}"), quota_us
                ),
                batch=batch_id,
            )
        open_poll.replace(polls.filter(is_open), batch=batch_id)

    metered_log = log.filter(is_timed()).filter("app_user IS NOT NULL")
    usage_events = metered_log.select(
        "app_user", log_date(), "collected_at", "duration_microsec"
    )
    return update_table(usage_events, open_poll, process_batch, pace)


def read_alerts(
    spark: SparkSession, output_dir: str, quota_s: int = DAILY_QUOTA_S
) -> DataFrame:
    """Return the stored alerts plus provisional alerts from the latest poll, whose totals may still increase."""
    tables = _QuotaTables.of(spark, output_dir)
    quota_us = quota_s * SECOND_US
    next_batch_id = tables.usage.progress["batch"] + 1
    pending_usage = tables.charged(
        tables.open_poll.read(), next_batch_id, quota_us
    ).filter(f"batch = {next_batch_id}")
    return tables.alerts.read().unionByName(_build_alerts(pending_usage, quota_us))


@query
def stream_quota_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quota_s: int = DAILY_QUOTA_S,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Return one alert per user and day, marking when the user's elapsed time reached the daily quota."""
    output_dir = output_dir or new_folder(spark, "quota-alerts")
    await_termination(
        start_quota_alerts(
            read_stream(spark, data_dir, "statement_log", pace),
            output_dir,
            quota_s,
            pace,
        )
    )
    return read_alerts(spark, output_dir, quota_s)
