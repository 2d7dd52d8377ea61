"""Run every saved report definition in one job."""

from pyspark.sql import DataFrame, SparkSession

from querytoll.catalog import query
from querytoll.operators.lineage import new_folder
from querytoll.plans.definitions import SavedReports, union_passes, split_into_passes
from querytoll.session import run_concurrently
from querytoll.sources.stored import StoredTable
from querytoll.sources.tables import Feeds, read_table


def run_saved_reports(
    definitions: DataFrame, feeds: Feeds, output_dir: str
) -> StoredTable:
    """Overwrite `reports/`, partitioned by `report_id`, and write definitions without a valid window to `skipped/`."""
    spark = definitions.sparkSession
    passes = split_into_passes(definitions)
    skipped = StoredTable(spark, f"{output_dir}/skipped")
    reports = StoredTable(spark, f"{output_dir}/reports", "report_id")
    run_concurrently(
        spark,
        lambda: skipped.replace(
            union_passes(passes, SavedReports.windows).filter("status != 'ok'")
        ),
        lambda: reports.replace(
            union_passes(passes, lambda saved_reports: saved_reports.reports(feeds))
        ),
    )
    return reports


@query
def report_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all saved reports, each with its own window, filters, grouping, sort order and row limit."""
    definitions = read_table(spark, data_dir, "report_definitions")
    feeds = Feeds.read(spark, data_dir)
    return run_saved_reports(
        definitions, feeds, output_dir or new_folder(spark, "report-batch")
    ).read()
