"""Statement cost rankings and their day-over-day and week-over-week trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from querytoll.catalog import query
from querytoll.functions.clock import log_date
from querytoll.functions.counters import elapsed_us, executions, in_ms
from querytoll.functions.operations import is_timed, is_total
from querytoll.operators.lineage import materialise
from querytoll.operators.ordering import with_running_sum, number_rows
from querytoll.sources.tables import read_log

_HAS_HASH = "statement_hash IS NOT NULL"
# Candidate change points whose scores are within this tolerance are treated as ties.
_SCORE_TOLERANCE = 1e-6


def rank_statements_per_day(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` statements by elapsed time, with their overall rank on the previous day."""
    daily_df = (
        log.filter(is_total())
        .filter(_HAS_HASH)
        .groupBy(log_date(), "statement_hash")
        .agg(executions(), elapsed_us())
    )
    ranked_df = number_rows(
        daily_df, [desc("elapsed_us"), "statement_hash"], within=["log_date"]
    )
    previous_day_df = ranked_df.selectExpr(
        "log_date + 1 AS log_date", "statement_hash", "row_num AS previous_row_num"
    )
    return (
        ranked_df.filter(f"row_num <= {top_n}")
        .join(previous_day_df, ["log_date", "statement_hash"], "left")
        .select(
            "log_date",
            "statement_hash",
            "executions",
            in_ms("elapsed_us"),
            "row_num",
            "previous_row_num",
        )
    )


@query
def daily_top_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's ten most expensive statements and their rank on the previous day."""
    return rank_statements_per_day(read_log(spark, data_dir))


def cumulative_cost(log: DataFrame) -> DataFrame:
    """Rank all statements by elapsed time, with their individual and cumulative shares of the total."""
    statements_df = (
        log.filter(is_timed())
        .filter(_HAS_HASH)
        .groupBy("statement_hash")
        .agg(executions(), elapsed_us())
    )
    return with_running_sum(
        statements_df, [desc("elapsed_us"), "statement_hash"], "elapsed_us"
    ).select(
        "statement_hash",
        "executions",
        in_ms("elapsed_us"),
        "row_num",
        expr("elapsed_us / whole_sum AS elapsed_share"),
        expr("running_sum / whole_sum AS cumulative_share"),
    )


@query
def statement_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto curve of elapsed time over all statements, showing which account for most of it."""
    return cumulative_cost(read_log(spark, data_dir))


def compare_weeks(log: DataFrame, change_factor: int = 2) -> DataFrame:
    """Compare each statement's mean duration week over week, flagging changes of at least `change_factor`."""
    week_start = expr("trunc(CAST(start_time AS DATE), 'WEEK') AS week_start")
    timed_df = log.filter(is_timed()).filter(_HAS_HASH)
    weekly_df = materialise(
        timed_df.groupBy(week_start, "statement_hash").agg(executions(), elapsed_us())
    )
    # Compare means by cross-multiplying, so division rounding can't hide a change exactly at the threshold.
    verdict_sql = f"""
        CASE WHEN previous_executions = 0 THEN 'new'
             WHEN executions = 0 THEN 'gone'
             WHEN elapsed_us * previous_executions >= {change_factor} * previous_us * executions THEN 'slower'
             WHEN {change_factor} * elapsed_us * previous_executions <= previous_us * executions THEN 'faster'
             ELSE 'steady'
        END"""
    return (
        weekly_df.selectExpr("*", "explode(array(0, 7)) AS age")
        .groupBy(expr("week_start + age AS week_start"), "statement_hash")
        .agg(
            expr("sum(if(age = 0, executions, 0)) AS executions"),
            expr("sum(if(age = 7, executions, 0)) AS previous_executions"),
            expr("max(elapsed_us) FILTER (WHERE age = 0) AS elapsed_us"),
            expr("max(elapsed_us) FILTER (WHERE age = 7) AS previous_us"),
        )
        .filter(col("week_start") > weekly_df.select(F.min("week_start")).scalar())
        .filter(col("week_start") <= weekly_df.select(F.max("week_start")).scalar())
        .selectExpr(
            "week_start",
            "statement_hash",
            "executions",
            "previous_executions",
            "try_divide(elapsed_us, executions) / 1000 AS mean_ms",
            "try_divide(previous_us, previous_executions) / 1000 AS previous_mean_ms",
            f"{verdict_sql} AS verdict",
        )
    )


@query
def weekly_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each statement against the previous week as new, gone, slower, faster or steady."""
    return compare_weeks(read_log(spark, data_dir))


def find_change_points(log: DataFrame) -> DataFrame:
    """Return each statement's change point: the date that best splits its log-scaled durations into two means.

    Rows are pre-aggregated by day, so the window functions process one row per statement and date.
    """
    statement_window = Window.partitionBy("statement_hash")
    preceding_window = statement_window.orderBy("log_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        log.filter(is_timed())
        .filter(_HAS_HASH)
        .groupBy("statement_hash", log_date())
        .agg(executions(), expr("sum(ln(duration_microsec)) AS log_sum"))
        .withColumns(
            {
                "rows_before": F.sum("executions").over(preceding_window),
                "sum_before": F.sum("log_sum").over(preceding_window),
                "all_rows": F.sum("executions").over(statement_window),
                "all_sum": F.sum("log_sum").over(statement_window),
            }
        )
        .filter("rows_before IS NOT NULL")
        .selectExpr(
            "*",
            "all_rows - rows_before AS rows_after",
            "sum_before / rows_before AS mean_before",
        )
        .selectExpr("*", "(all_sum - sum_before) / rows_after AS mean_after")
        .selectExpr(
            "*",
            "double(rows_before) * rows_after / all_rows * pow(mean_before - mean_after, 2) AS score",
        )
        .withColumn("best_score", F.max("score").over(statement_window))
        .filter(f"score >= best_score - {_SCORE_TOLERANCE}")
        .withColumn("change_date", F.min("log_date").over(statement_window))
        .filter("log_date = change_date")
        .selectExpr(
            "statement_hash",
            "change_date",
            "rows_before",
            "rows_after",
            "exp(mean_before) / 1000 AS before_ms",
            "exp(mean_after) / 1000 AS after_ms",
        )
    )


@query
def cost_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each statement's duration shifted most, e.g. after an execution plan change."""
    return find_change_points(read_log(spark, data_dir))
