"""Run time analysis beyond the report's means: percentiles, outliers and per-step breakdowns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, percentile_approx

from querytoll.catalog import query
from querytoll.functions.clock import log_date
from querytoll.functions.counters import CPU_US, elapsed_ms, executions, in_ms, total
from querytoll.functions.operations import is_timed, is_total
from querytoll.operators.joins import find_hot_keys, lookup
from querytoll.operators.quantiles import exact_percentiles
from querytoll.operators.sizing import with_accurate_size
from querytoll.sources.tables import read_log

PERCENTILES = {"p50_us": 50, "p95_us": 95, "p99_us": 99}

# SQL predicates that select the log rows for each component of an execution's time.
_PARTS = {
    "total": "is_total",
    "compile": "operation = 'COMPILE'",
    "fetch": "operation = 'FETCH'",
    "other_steps": "NOT is_total AND operation NOT IN ('COMPILE', 'FETCH')",
}


def percentiles_per_statement(log: DataFrame) -> DataFrame:
    """Return each statement's exact duration percentiles and maximum, without interpolation."""
    execution_rows = log.filter(is_total()).filter("statement_hash IS NOT NULL")
    percentiles = exact_percentiles(
        execution_rows,
        ["statement_hash"],
        "duration_microsec",
        {**PERCENTILES, "max_us": 100},
    )
    return percentiles.withColumnRenamed("row_count", "executions")


@query
def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail run times of every statement."""
    return percentiles_per_statement(read_log(spark, data_dir))


def estimate_percentiles(log: DataFrame, rank_error: float = 0.0004) -> DataFrame:
    """Estimate percentiles per day and host using mergeable sketches, with relative rank error up to `rank_error`."""
    quantiles = [percent / 100 for percent in PERCENTILES.values()]
    estimates = percentile_approx(
        "duration_microsec", quantiles, round(1 / rank_error)
    ).alias("estimates")
    return (
        log.filter(is_total())
        .groupBy(log_date(), "host")
        .agg(executions(), estimates)
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


@query
def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail run times per host and day in a single pass, without storing every value."""
    return estimate_percentiles(read_log(spark, data_dir))


def find_slow_outliers(
    log: DataFrame, factor: int = 10, min_executions: int = 20
) -> DataFrame:
    """Return executions slower than `factor` times the median, for statements with at least `min_executions`."""
    execution_rows = log.filter(is_timed()).filter("statement_hash IS NOT NULL")
    medians = exact_percentiles(
        execution_rows, ["statement_hash"], "duration_microsec", {"median_us": 50}
    )
    hot_keys = find_hot_keys(
        execution_rows, [["statement_hash"]], spread_by="start_time"
    )
    return (
        lookup(
            execution_rows,
            with_accurate_size(medians.filter(f"row_count >= {min_executions}")),
            ["statement_hash"],
            "inner",
            hot_keys,
        )
        .filter(f"duration_microsec > try_multiply(median_us, {factor})")
        .selectExpr(
            "start_time",
            "host",
            "connection_id",
            "statement_hash",
            "parameters",
            "duration_microsec",
            "median_us",
            "duration_microsec / median_us AS slowdown",
        )
    )


@query
def slow_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find executions that took more than ten times their statement's median duration."""
    return find_slow_outliers(read_log(spark, data_dir, indexed=True))


def break_down_steps(log: DataFrame) -> DataFrame:
    """Sum deduplicated total and step durations per statement, for executions that logged both."""
    return (
        log.filter("statement_execution_id != 0 AND statement_hash IS NOT NULL")
        .select(
            "statement_execution_id",
            "statement_hash",
            "operation",
            "start_time",
            "duration_microsec",
        )
        .distinct()
        .withColumn("is_total", is_total())
        .groupBy("statement_execution_id", "statement_hash")
        .agg(
            expr("any(is_total) AND NOT every(is_total) AS has_both"),
            *(
                total(f"if({predicate}, duration_microsec, 0)").alias(f"{part}_us")
                for part, predicate in _PARTS.items()
            ),
        )
        .filter("has_both")
        .groupBy("statement_hash")
        .agg(
            executions(),
            *(elapsed_ms(f"{part}_us").alias(f"{part}_ms") for part in _PARTS),
        )
    )


@query
def step_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each statement's time into compile, fetch and other steps."""
    return break_down_steps(read_log(spark, data_dir))


def break_down_elapsed_time(log: DataFrame) -> DataFrame:
    """Split each statement's elapsed time into lock wait, CPU and other time, such as disk and network I/O.

    CPU time can exceed elapsed time in parallel executions, so each component is capped at the remaining elapsed time.
    """
    parts = ("lock_us", "compute_us", "other_us")
    bottleneck_sql = "CASE greatest(lock_us, compute_us, other_us) WHEN lock_us THEN 'locks' WHEN compute_us THEN 'cpu' END"
    return (
        log.filter(is_timed())
        .filter("statement_hash IS NOT NULL")
        .withColumn(
            "lock_us", expr("least(greatest(lock_wait_duration, 0), duration_microsec)")
        )
        .withColumn("compute_us", expr(f"least({CPU_US}, duration_microsec - lock_us)"))
        .withColumn("other_us", expr("duration_microsec - lock_us - compute_us"))
        .groupBy("statement_hash")
        .agg(executions(), elapsed_ms(), *(total(part).alias(part) for part in parts))
        .withColumn("bound_by", expr(f"coalesce({bottleneck_sql}, 'other')"))
        .select(
            "statement_hash", "executions", "elapsed_ms", *map(in_ms, parts), "bound_by"
        )
    )


@query
def wait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each statement's bottleneck as locks, CPU or other, to guide tuning."""
    return break_down_elapsed_time(read_log(spark, data_dir))
