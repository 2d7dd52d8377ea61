"""Preview the time windows, filter results and groups of saved report definitions before running them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from querytoll.catalog import query
from querytoll.functions.counters import elapsed_ms
from querytoll.plans.definitions import SavedReports, union_passes, split_into_passes
from querytoll.sources.tables import Feeds, read_log, read_table


def _load_passes(spark: SparkSession, data_dir: str) -> list[SavedReports]:
    return split_into_passes(read_table(spark, data_dir, "report_definitions"))


@query
def definition_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved report's resolved time window with its validation status and log row count."""
    log_df = read_log(spark, data_dir)

    def count_rows(reports: SavedReports) -> DataFrame:
        counts_df = (
            reports.rows_in_windows(log_df)
            .groupBy("report_id")
            .agg(expr("count(*) AS log_rows"))
        )
        return reports.windows().join(counts_df, "report_id", "left").fillna(0)

    return union_passes(_load_passes(spark, data_dir), count_rows)


@query
def definition_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved report's row count, distinct statement count and total elapsed time after filtering."""
    log_df = read_log(spark, data_dir)
    aggs = [
        expr("count(*) AS selected_rows"),
        expr("count(DISTINCT statement_hash) AS statements"),
        elapsed_ms(),
    ]

    def summarize_selection(reports: SavedReports) -> DataFrame:
        summary_df = reports.selected_rows(log_df).groupBy("report_id").agg(*aggs)
        return (
            reports.windows()
            .select("report_id")
            .join(summary_df, "report_id", "left")
            .fillna(0)
        )

    return union_passes(_load_passes(spark, data_dir), summarize_selection)


@query
def definition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved report's groups and execution counts before ranking or row limits are applied."""
    feeds = Feeds.read(spark, data_dir, with_locations=False)
    return union_passes(
        _load_passes(spark, data_dir), lambda reports: reports.groups(feeds)
    )
