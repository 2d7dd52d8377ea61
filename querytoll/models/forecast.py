"""Forecast each system's hourly executions for the coming week.

Load has weekly seasonality, but hourly counts for a single system are noisy. The seasonal profile is therefore
estimated across the fleet, pooling weekdays and weekend days separately, and scaled to each system's share of the
volume. A system's own seasonality and trend gain weight as its execution count grows.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, least, lit, try_divide

from querytoll.catalog import query
from querytoll.functions.clock import (
    HOUR_S,
    SECOND_US,
    WEEK_S,
    microseconds,
    moment,
    plus_seconds,
)
from querytoll.functions.counters import executions, sum_columns
from querytoll.functions.operations import is_total
from querytoll.models.history import DEFAULT_CUTOFF
from querytoll.operators.lineage import materialise
from querytoll.sources.tables import read_log, read_table

_WEEK_HOURS = WEEK_S // HOUR_S
# Execution counts at which a system's own seasonality and trend, respectively, get a weight of 0.5.
_EXECUTIONS_FOR_SHAPE = 500_000
_EXECUTIONS_FOR_GROWTH = 20_000


def _hourly_counts(log: DataFrame, hosts: DataFrame, start: datetime) -> DataFrame:
    """Count executions per system and `hour` offset from `start`, from the first logged hour to the week's end."""
    hour = floor(
        (microseconds("start_time") - microseconds(moment(start)))
        / (HOUR_S * SECOND_US)
    )
    per_host = (
        log.filter(is_total()).groupBy("host", hour.alias("hour")).agg(executions())
    )
    counts = materialise(
        per_host.join(hosts, "host")
        .groupBy("system_id", "hour")
        .agg(*sum_columns("executions"))
    )
    first_hour = least(counts.select(F.min("hour")).scalar(), lit(0))
    systems = hosts.select("system_id").distinct().withColumn("first_hour", first_hour)
    hour_spine = systems.selectExpr(
        "system_id", f"explode(sequence(first_hour, {_WEEK_HOURS - 1})) AS hour"
    )
    return hour_spine.join(counts, ["system_id", "hour"], "left").fillna(0)


def _shrinkage_weight(prior_weight: int) -> Column:
    return col("volume") / (col("volume") + prior_weight)


def _fit_forecast(history: DataFrame) -> DataFrame:
    """Return the `forecast` per system and hour of the week. The window functions process 168 rows per system."""
    by_system = Window.partitionBy("system_id")
    by_hour = Window.partitionBy("is_weekend", "hour_of_day")
    pooled_stats = {
        "fleet_mean": try_divide(
            F.sum("own_mean").over(by_hour) * col("volume"),
            F.sum("volume").over(by_hour),
        ),
        # Least-squares slope per hour, relative to the mean, comparing only the same hour across weeks.
        "slope": try_divide(
            F.sum("covariance").over(by_system),
            expr("sum(own_mean * variance)").over(by_system),
        ),
    }
    weight = _shrinkage_weight(_EXECUTIONS_FOR_SHAPE)
    seasonal_mean = weight * col("own_mean") + (1 - weight) * col("fleet_mean")
    trend = greatest(
        1
        + _shrinkage_weight(_EXECUTIONS_FOR_GROWTH) * col("slope") * col("hours_ahead"),
        lit(0),
    )
    return (
        history.groupBy("system_id", "hour_of_week", "is_weekend", "hour_of_day")
        .agg(
            *sum_columns("executions"),
            expr("avg(executions) AS own_mean"),
            expr("avg(hour_of_week - hour) AS hours_ahead"),
            expr("var_pop(hour) AS variance"),
            expr("covar_pop(hour, executions) AS covariance"),
        )
        .withColumn("volume", F.sum("executions").over(by_system))
        .withColumns(pooled_stats)
        .fillna(0)
        .select("system_id", "hour_of_week", (seasonal_mean * trend).alias("forecast"))
    )


def forecast_week(log: DataFrame, hosts: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the week starting on `cutoff` from the preceding hours, and return it alongside the actuals."""
    start = datetime.combine(cutoff, time.min)
    hours = (
        _hourly_counts(log, hosts, start)
        .withColumn("hour_start", plus_seconds(moment(start), col("hour") * HOUR_S))
        .selectExpr(
            "*",
            f"pmod(hour, {_WEEK_HOURS}) AS hour_of_week",
            "weekday(date(hour_start)) >= 5 AS is_weekend",
            "hour(hour_start) AS hour_of_day",
        )
    )
    week = hours.filter("hour >= 0").join(
        _fit_forecast(hours.filter("hour < 0")), ["system_id", "hour_of_week"], "left"
    )
    return week.selectExpr(
        "system_id",
        "hour_start",
        "executions AS actual_executions",
        "coalesce(forecast, 0) AS forecast_executions",
    )


@query
def load_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each system's forecast and actual hourly executions for the week starting at the cutoff."""
    return forecast_week(
        read_log(spark, data_dir), read_table(spark, data_dir, "system_hosts"), cutoff
    )
