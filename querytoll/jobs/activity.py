"""Approximate distinct counts of statements, users and connections over any date range, using daily HLL sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, when, xxhash64

from querytoll.catalog import query
from querytoll.functions.clock import log_date
from querytoll.functions.operations import all_not_null
from querytoll.operators.lineage import new_folder
from querytoll.sources.stored import StoredTable
from querytoll.sources.tables import read_log

DISTINCT_COUNT_COLUMNS = {
    "statements": ["statement_hash"],
    "app_users": ["app_user"],
    "connections": ["host", "connection_id"],
}

# HyperLogLog sketches of 2^14 registers take 16 KiB and have a standard error of 0.8%.
_REGISTER_BITS = 14


def store_daily_sketches(log: DataFrame, output_dir: str) -> StoredTable:
    """Write one row per date to `sketches/`, overwriting only the date partitions present in `log`."""
    # Hash values first because sketches ignore empty strings and don't support composite keys.
    sketch_aggs = [
        hll_sketch_agg(
            when(all_not_null(columns), xxhash64(*columns)), _REGISTER_BITS
        ).alias(name)
        for name, columns in DISTINCT_COUNT_COLUMNS.items()
    ]
    table = StoredTable(log.sparkSession, f"{output_dir}/sketches", "log_date")
    table.replace_partitions(
        log.groupBy(log_date()).agg(expr("count(*) AS log_rows"), *sketch_aggs)
    )
    return table


def estimate_activity(sketches_df: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct counts for each stored date and for the trailing window of `days` ending on it."""
    exploded_df = sketches_df.selectExpr(
        "*", f"explode(sequence(0, {days - 1})) AS age"
    )
    return (
        exploded_df.groupBy(expr("log_date + age AS log_date"))
        .agg(
            expr("max(log_rows) FILTER (WHERE age = 0) AS log_rows"),
            *(
                expr(
                    f"max(hll_sketch_estimate({name})) FILTER (WHERE age = 0) AS {name}"
                )
                for name in DISTINCT_COUNT_COLUMNS
            ),
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}_{days}d")
                for name in DISTINCT_COUNT_COLUMNS
            ),
        )
        .filter("log_rows IS NOT NULL")
    )


@query
def approx_distinct_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct statements, users and connections per day and over the trailing week."""
    sketch_table = store_daily_sketches(
        read_log(spark, data_dir), output_dir or new_folder(spark, "activity")
    )
    return estimate_activity(sketch_table.read())
