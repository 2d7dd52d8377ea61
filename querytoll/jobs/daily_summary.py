"""A summary table of daily cost per statement, updated incrementally from new and late-arriving log rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from querytoll.catalog import query
from querytoll.functions.counters import (
    cpu_us,
    elapsed_us,
    executions,
    failures,
    in_ms,
    sum_columns,
)
from querytoll.functions.operations import is_total
from querytoll.jobs.loads import LOADS_PER_COMMIT, FeedFiles, merge_loads
from querytoll.operators.lineage import new_folder
from querytoll.sources.stored import StoredTable

_KEY = ("log_date", "statement_hash")


def _summarise(log: DataFrame) -> DataFrame:
    return (
        log.filter(is_total())
        .groupBy(*_KEY)
        .agg(
            executions(),
            elapsed_us(),
            cpu_us(),
            failures(),
            expr("max(duration_microsec) AS max_us"),
            expr("max(collected_at) AS last_collected"),
        )
    )


def _merge(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*_KEY).agg(
        *sum_columns("executions", "elapsed_us", "cpu_us", "failures"),
        expr("max(max_us) AS max_us"),
        expr("max(last_collected) AS last_collected"),
    )


def update_daily_summary(
    log: FeedFiles, output_dir: str, loads_per_commit: int = LOADS_PER_COMMIT
) -> DataFrame:
    """Upsert unprocessed `log` files into `summary/`, stored in whole microseconds, and return it in milliseconds."""
    table = StoredTable(log.spark, f"{output_dir}/summary", "log_date")
    summary_df = merge_loads(log, table, _summarise, _merge, loads_per_commit).read()
    ms_columns = map(in_ms, ("elapsed_us", "cpu_us", "max_us"))
    return summary_df.select(
        *_KEY, "executions", *ms_columns, "failures", "last_collected"
    )


@query
def daily_summary_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert the daily cost of every statement; late-arriving rows count towards their start date."""
    return update_daily_summary(
        FeedFiles(spark, data_dir), output_dir or new_folder(spark, "daily-summary")
    )
