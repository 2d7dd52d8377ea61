"""Bind value analysis: effect on run time and most frequent values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from querytoll.catalog import query
from querytoll.functions.counters import elapsed_us, executions
from querytoll.functions.operations import is_timed, is_total
from querytoll.operators.frequent import frequent_values
from querytoll.sources.tables import read_log

_HAS_BINDS = "statement_hash IS NOT NULL AND parameters != ''"


def compare_bind_sets(log: DataFrame, min_executions: int = 3) -> DataFrame:
    """Compare mean run times across each statement's bind sets, ignoring sets with fewer than `min_executions`."""
    return (
        log.filter(is_timed())
        .filter(_HAS_BINDS)
        .groupBy("statement_hash", "parameters")
        .agg(executions(), elapsed_us())
        .filter(f"executions >= {min_executions}")
        .withColumn("mean_us", expr("elapsed_us / executions"))
        .groupBy("statement_hash")
        .agg(
            expr("count(*) AS bind_sets"),
            expr("min(struct(-mean_us, parameters)).parameters AS slowest_binds"),
            expr("max(mean_us) / 1000 AS slowest_ms"),
            expr("min(mean_us) / 1000 AS fastest_ms"),
            expr("max(mean_us) / min(mean_us) AS spread"),
        )
        .filter("bind_sets > 1")
    )


@query
def bind_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each statement's run time varies with its bind values, and which values are slowest."""
    return compare_bind_sets(read_log(spark, data_dir))


def find_frequent_binds(log: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return exact counts of the (statement, bind values) pairs in at least 1/`one_in` of executions with binds."""
    with_binds = log.filter(is_total()).filter(_HAS_BINDS)
    return frequent_values(
        with_binds, ["statement_hash", "parameters"], one_in
    ).selectExpr(
        "statement_hash",
        "parameters AS bind_values",
        "count AS estimated_executions",
        "total AS total_executions",
    )


@query
def frequent_bind_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (statement, bind values) pairs as candidates for caching."""
    return find_frequent_binds(read_log(spark, data_dir))
