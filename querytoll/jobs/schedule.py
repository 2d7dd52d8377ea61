"""Run the weekly report, which is scheduled for Mondays at 02:00 and covers the preceding days."""

from collections.abc import Collection
from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from querytoll.catalog import query
from querytoll.operators.lineage import new_folder
from querytoll.plans.parameters import DEFAULT_PARAMETERS, Clock, ReportParameters
from querytoll.plans.report import build_unwindowed_report
from querytoll.plans.windows import DEFAULT_DAYS, RUN_TIME, RUN_WEEKDAY, covering_runs
from querytoll.sources.schemas import LOG_KEYS
from querytoll.sources.stored import StoredTable
from querytoll.sources.tables import Feeds

# With this clock, every run that has log rows is due.
END_OF_TIME = Clock(datetime.max)


def run_schedule(
    feeds: Feeds,
    output_dir: str,
    now: datetime = END_OF_TIME.now,
    repeat: Collection[date] = (),
    look_back_days: int = DEFAULT_DAYS,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
    runs_per_commit: int = 8,
) -> StoredTable:
    """Execute the pending runs that are due at `now`, and rerun those in `repeat`.

    Each run covers the `look_back_days` before its `run_date` and is stored in that partition. Its settings and input
    row count across all feeds are recorded, so late-arriving rows make it pending again, but expired rows
    don't. Up to `runs_per_commit` runs share one pass over the feeds and are committed together.
    """
    parameters.require_no_window()
    windowed_log = feeds.log.withColumn(
        "run_date", explode(covering_runs(look_back_days))
    )
    if "log_date" in windowed_log.columns:
        # This redundant filter enables partition pruning on an archived log.
        windowed_log = windowed_log.filter(
            f"datediff(next_day(log_date - 1, '{RUN_WEEKDAY}'), log_date) <= {look_back_days}"
        )

    def build_reports(run_dates: Collection[date]) -> DataFrame:
        log = windowed_log.filter(col("run_date").isin(*run_dates))
        return build_unwindowed_report(
            feeds.with_log(log), parameters, per=["run_date"]
        )

    def is_pending(run: date) -> bool:
        previous_settings, previous_count = completed_runs.get(str(run), (None, 0))
        return previous_settings != settings or previous_count < input_counts[run]

    reports = StoredTable(feeds.log.sparkSession, f"{output_dir}/reports", "run_date")
    completed_runs, settings = (
        dict(reports.progress.get("runs", {})),
        f"{look_back_days} days, {parameters}",
    )
    input_counts = _count_input_rows(feeds.with_log(windowed_log))
    due_runs = {
        run
        for run in input_counts
        if datetime.combine(run, RUN_TIME) <= now and is_pending(run)
    }
    for run_dates in batched(sorted(due_runs.union(repeat)), runs_per_commit):
        completed_runs |= {
            str(run): (settings, input_counts.get(run, 0)) for run in run_dates
        }
        reports.replace_partitions(
            build_reports(run_dates), run_dates, runs=dict(completed_runs)
        )
    if not reports.exists:
        reports.replace(build_reports([]))
    return reports


def _count_input_rows(feeds: Feeds) -> dict[date, int]:
    """Count the log rows plus their matching timings and samples for each `run_date`."""
    counts = feeds.log.groupBy("run_date").count()
    tables = feeds.by_name()
    for source in tables.keys() & LOG_KEYS.keys():
        join_keys = list(LOG_KEYS[source].values())
        key_counts = (
            tables[source]
            .withColumnsRenamed(LOG_KEYS[source])
            .groupBy(*join_keys)
            .count()
        )
        run_keys = feeds.log.select("run_date", *join_keys).distinct()
        counts = counts.union(
            run_keys.join(key_counts, join_keys).select("run_date", "count")
        )
    return dict(counts.groupBy("run_date").sum("count").collect())


@query
def weekly_scheduled_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: Clock = END_OF_TIME,
    repeat: date | None = None,
    look_back_days: int = DEFAULT_DAYS,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Catch up on the weekly schedule, rerun the `repeat` date if given, and return the reports of all runs so far."""
    feeds = Feeds.read(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "schedule")
    return run_schedule(
        feeds,
        output_dir,
        clock.now,
        [repeat] if repeat else [],
        look_back_days,
        parameters,
    ).read()
