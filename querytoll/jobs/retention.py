"""Delete expired log rows from a store, along with the timings and samples that no retained row references.

Timings and samples expire with their log rows rather than by their own date, so reports on retained days don't change.
"""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, to_date

from querytoll.catalog import query
from querytoll.jobs.loads import FeedFiles, merge_loads
from querytoll.operators.joins import ROW_INDEX, salted_lookup
from querytoll.operators.lineage import (
    materialise,
    new_folder,
    short_lived_intermediates,
)
from querytoll.plans.parameters import DEFAULT_CLOCK, Clock
from querytoll.session import run_concurrently
from querytoll.sources.schemas import LOG_KEYS
from querytoll.sources.stored import StoredTable
from querytoll.sources.tables import FEED_TIMES, with_row_index

RETENTION_DAYS = 14

_LOG_FEED = "statement_log"
# For each of the other feeds, the predicate that selects the log rows that can join to it.
_JOINABLE_LOG_FILTERS = {
    "network_io": "host IS NOT NULL",
    "location_stats": "statement_execution_id != 0",
}


def open_store(spark: SparkSession, output_dir: str) -> dict[str, StoredTable]:
    """Open the three feed tables in `store/`, partitioned by `log_date`.

    Versions that this run writes and then replaces are deleted immediately.
    """
    return {
        name: StoredTable(
            spark, f"{output_dir}/store/{name}", "log_date", keep_versions=1
        )
        for name in FEED_TIMES
    }


def load_new_files(store: dict[str, StoredTable], data_dir: str) -> None:
    """Load all files in the data folder that the store hasn't ingested yet."""

    def load_feed(source: str) -> None:
        feed = FeedFiles(spark, data_dir, source, skip_copies=False)
        merge_loads(feed, store[source], loads_per_commit=366)

    spark = store[_LOG_FEED].spark
    run_concurrently(spark, *(partial(load_feed, source) for source in store))


def apply_retention(
    store: dict[str, StoredTable], cutoff: date, output_dir: str
) -> DataFrame:
    """Delete rows that expired before `cutoff`; return retained and cumulative expired row counts per feed and date.

    Each table records its counts in the commit that deletes the rows, and they are copied to `expired/`. The log is
    purged last because it determines retention for the other feeds, so retrying an interrupted run is deterministic.
    """
    log = store[_LOG_FEED]

    def expire_feed(source: str) -> None:
        with short_lived_intermediates():
            flagged_df = _with_retention_flag(
                source, store[source].read(), log.read(), cutoff
            )
            _remove_expired(store[source], materialise(flagged_df))

    run_concurrently(
        log.spark, *(partial(expire_feed, source) for source in _JOINABLE_LOG_FILTERS)
    )
    expired_dates = [day for day in log.partitions() if day < cutoff.isoformat()]
    _remove_expired(log, log.read(expired_dates).withColumn("stays", lit(False)))

    counts = [
        (name, *count)
        for name, table in store.items()
        for count in table.progress.get("expired", {}).items()
    ]
    expired_counts = log.spark.createDataFrame(
        counts, "source string, log_date string, expired_rows bigint"
    )
    audit_table = StoredTable(log.spark, f"{output_dir}/expired")
    audit_table.replace(
        expired_counts.withColumn("log_date", to_date("log_date")).coalesce(1)
    )
    retained_dfs = (
        table.read().selectExpr(f"'{name}' AS source", "log_date", "0L")
        for name, table in store.items()
    )
    return (
        reduce(DataFrame.union, retained_dfs, audit_table.read())
        .groupBy("source", "log_date")
        .agg(
            expr("count_if(expired_rows = 0) AS kept_rows"),
            expr("sum(expired_rows) AS expired_rows"),
        )
        .selectExpr(
            "source",
            "log_date",
            "kept_rows + expired_rows AS rows_before",
            "kept_rows",
            "expired_rows",
        )
    )


def _with_retention_flag(
    source: str, df: DataFrame, log: DataFrame, cutoff: date
) -> DataFrame:
    """Add the retention flag `stays`, based on each row's latest matching log date, or its own date if unmatched."""
    join_keys = LOG_KEYS[source]
    grouped_log = log.filter(_JOINABLE_LOG_FILTERS[source]).groupBy(
        *(col(log_key).alias(feed_key) for feed_key, log_key in join_keys.items())
    )
    latest_log_dates = grouped_log.agg(F.max("log_date").alias("needed_until"))
    joined = salted_lookup(
        with_row_index(df), latest_log_dates, list(join_keys), ROW_INDEX
    )
    return joined.select(
        *df.columns, (coalesce("needed_until", "log_date") >= cutoff).alias("stays")
    )


def _remove_expired(table: StoredTable, flagged_df: DataFrame) -> None:
    """Delete expired rows, rewriting only the date partitions that contain them."""
    total_counts = dict(table.progress.get("expired", {}))
    if expired_by_date := dict(
        flagged_df.filter("NOT stays")
        .groupBy(col("log_date").cast("string"))
        .count()
        .collect()
    ):
        total_counts |= {
            day: total_counts.get(day, 0) + count
            for day, count in expired_by_date.items()
        }
        retained_df = (
            flagged_df.filter("stays")
            .filter(col("log_date").isin(*expired_by_date))
            .drop("stays")
        )
        table.replace_partitions(retained_df, expired_by_date, expired=total_counts)


@query
def history_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Load the feeds into a store, apply the retention period, and count retained and expired rows per feed and day."""
    if retention_days < 0:
        raise ValueError(f"retention_days must not be negative, not {retention_days}")
    output_dir = output_dir or new_folder(spark, "retention")
    store = open_store(spark, output_dir)
    load_new_files(store, data_dir)
    return apply_retention(
        store, clock.now.date() - timedelta(retention_days), output_dir
    )
