"""Archive the three monitoring feeds, partitioned by date.

Parquet statistics can't be used for data skipping on TIMESTAMP_NTZ columns, so a report on the raw log requires a
full scan. On the archive, partition pruning limits the scan to the report's date range.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, to_date, when

from querytoll.catalog import query
from querytoll.jobs.loads import EMPTY_MERGE_STATE, FeedFiles, merge_loads
from querytoll.jobs.report_run import run_report
from querytoll.operators.joins import ROW_INDEX
from querytoll.operators.lineage import new_folder
from querytoll.plans.parameters import (
    DEFAULT_CLOCK,
    DEFAULT_PARAMETERS,
    Clock,
    ReportParameters,
)
from querytoll.session import run_concurrently
from querytoll.sources.stored import StoredTable, distinct_values
from querytoll.sources.tables import FEED_TIMES, LOG_FILE, Feeds, with_row_index

# Validation rules per feed, mapping each SQL condition that rejects a row to its quarantine reason.
REJECTION_RULES = {
    "statement_log": {
        "duration_microsec < 0": "negative duration",
        "collected_at < start_time": "collected before its start",
    },
    "network_io": {"host IS NULL": "no host"},
    "location_stats": {"execution_host IS NULL": "no execution host"},
}
_AREAS = ("archive", "quarantine")


def _table(spark: SparkSession, output_dir: str, area: str, source: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/{area}/{source}", "log_date")


def _rejection_reason(source: str) -> Column:
    return coalesce(
        *(
            when(expr(condition), reason)
            for condition, reason in REJECTION_RULES[source].items()
        )
    )


def archive_feed(source: str, rows: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the archive and quarantine partitions for the dates in `rows`, then read back their row counts.

    `rows` must contain the complete data for those dates, not just the latest increment.
    """
    rows = rows.drop(ROW_INDEX, LOG_FILE)
    flagged_df = rows.withColumns(
        {"log_date": to_date(FEED_TIMES[source]), "reason": _rejection_reason(source)}
    )
    dates = distinct_values(flagged_df, "log_date")

    archive = _table(rows.sparkSession, output_dir, "archive", source)
    quarantine = _table(rows.sparkSession, output_dir, "quarantine", source)
    run_concurrently(
        rows.sparkSession,
        partial(
            archive.replace_partitions,
            flagged_df.filter("reason IS NULL").drop("reason"),
            dates,
            **EMPTY_MERGE_STATE,
        ),
        partial(
            quarantine.replace_partitions,
            flagged_df.filter("reason IS NOT NULL"),
            dates,
            **EMPTY_MERGE_STATE,
        ),
    )
    return (
        archive.read(dates)
        .unionByName(quarantine.read(dates), allowMissingColumns=True)
        .groupBy(lit(source).alias("source"), "log_date")
        .agg(
            expr("count_if(reason IS NULL) AS stored_rows"),
            expr("count(reason) AS rejected_rows"),
        )
    )


def archive_feeds(feeds: Feeds, output_dir: str) -> DataFrame:
    """Archive every feed, leaving partitions for dates absent from a feed unchanged."""
    jobs = (
        partial(archive_feed, source, df, output_dir)
        for source, df in feeds.by_name().items()
    )
    return reduce(
        DataFrame.unionByName, run_concurrently(feeds.log.sparkSession, *jobs)
    )


def update_archive(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Incrementally load files added to `data_dir` since the last update into the archive and quarantine tables."""

    def update_table(area: str, source: str) -> None:
        def filter_for_area(rows: DataFrame) -> DataFrame:
            flagged_df = rows.withColumn("reason", _rejection_reason(source))
            if area == "quarantine":
                return flagged_df.filter("reason IS NOT NULL")
            return flagged_df.filter("reason IS NULL").drop("reason")

        feed = FeedFiles(spark, data_dir, source, skip_copies=False)
        merge_loads(
            feed,
            _table(spark, output_dir, area, source),
            filter_for_area,
            loads_per_commit=366,
        )

    run_concurrently(
        spark,
        *(
            partial(update_table, area, source)
            for area in _AREAS
            for source in FEED_TIMES
        ),
    )


def read_archive(spark: SparkSession, output_dir: str) -> Feeds:
    """Read the archived feeds for reporting. Quarantined rows are included because reports count every row."""

    def read_archived_feed(source: str) -> DataFrame:
        area_dfs = (
            with_row_index(_table(spark, output_dir, area, source).read()).drop(
                "reason"
            )
            for area in _AREAS
        )
        return reduce(DataFrame.unionByName, area_dfs)

    log, network, locations = map(read_archived_feed, FEED_TIMES)
    return Feeds(log, network.drop(ROW_INDEX), locations.drop(ROW_INDEX))


@query
def monitoring_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and archive the feeds, returning stored and rejected row counts per feed and day."""
    return archive_feeds(
        Feeds.read(spark, data_dir), output_dir or new_folder(spark, "archive")
    )


@query
def archived_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Load new files into the archive in the output directory, then run the main report on it."""
    output_dir = output_dir or new_folder(spark, "archive")
    update_archive(spark, data_dir, output_dir)
    return run_report(read_archive(spark, output_dir), parameters, clock, output_dir)
