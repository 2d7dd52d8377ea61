"""Downsample the log for long-term storage, with weights for estimating its totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, rand

from querytoll.catalog import query
from querytoll.functions.clock import log_date
from querytoll.functions.counters import elapsed_ms, executions
from querytoll.functions.operations import is_timed
from querytoll.operators.lineage import new_folder
from querytoll.sources.stored import StoredTable
from querytoll.sources.tables import read_log


def downsample_log(
    log: DataFrame, output_dir: str, threshold_us: int = 10_000_000, seed: int = 1
) -> DataFrame:
    """Write a sample of the executions to `thinned/` and compare it with the full log per day.

    Executions lasting at least `threshold_us` are always kept; shorter ones are sampled with probability proportional
    to duration. `weight` is the inverse of that probability, so weighted sums are unbiased. Every row, including
    duplicates, is sampled independently. Sampling directly at the scan keeps task retries deterministic.
    """
    timed_log = log.filter(is_timed()).withColumn("log_date", log_date())
    weighted = timed_log.withColumn(
        "weight", expr(f"greatest(1D, {threshold_us} / duration_microsec)")
    )
    full_totals = timed_log.groupBy("log_date").agg(
        executions(),
        elapsed_ms(),
        expr(f"count_if(duration_microsec >= {threshold_us}) AS certain_rows"),
    )
    sample_table = StoredTable(log.sparkSession, f"{output_dir}/thinned", "log_date")
    sample_table.replace_partitions(weighted.filter(rand(seed) * col("weight") < 1))

    sample_totals = (
        sample_table.read_last_write()
        .groupBy("log_date")
        .agg(
            expr("count(*) AS kept_rows"),
            expr("sum(weight * duration_microsec) / 1000 AS estimated_ms"),
        )
    )
    return full_totals.join(sample_totals, "log_date", "left").fillna(0)


@query
def thinned_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep slow executions and a weighted sample of the rest, and compare estimated and actual totals per day."""
    return downsample_log(
        read_log(spark, data_dir), output_dir or new_folder(spark, "thinned")
    )
