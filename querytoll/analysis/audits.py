"""Data quality audits for the reports: gaps in the inputs, and rows that are dropped, double-counted or not covered."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    try_divide,
    when,
)

from querytoll.catalog import query
from querytoll.functions.clock import (
    HOUR_S,
    log_date,
    microseconds,
    moment,
    slice_start,
)
from querytoll.functions.counters import (
    MAX_VALID_VALUES,
    elapsed_ms,
    elapsed_us,
    executions,
    in_ms,
)
from querytoll.functions.fingerprints import FINGERPRINT, fingerprint
from querytoll.functions.operations import REPORTED_FIELDS, is_reportable, is_total
from querytoll.operators.joins import null_safe_join
from querytoll.operators.lineage import materialise
from querytoll.operators.quantiles import exact_percentiles
from querytoll.plans.network import MESSAGE_KEY, rename_to_log_keys
from querytoll.plans.parameters import DEFAULT_CLOCK, Clock
from querytoll.plans.windows import RUN_TIME, covering_runs, resolve_window
from querytoll.sources.schemas import STATEMENT_VIEW
from querytoll.sources.tables import FEED_TIMES, Feeds, read_log, read_table


def audit_coverage(feeds: Feeds, begin: datetime, end: datetime) -> DataFrame:
    """Return coverage statistics from `begin` to `end` inclusive, one row per feed, including empty feeds."""

    def summarise_feed(source: str, df: DataFrame) -> DataFrame:
        time = col(FEED_TIMES[source])
        return df.select(
            when(time.between(moment(begin), moment(end)), time).alias("time")
        ).agg(
            lit(source).alias("source"),
            expr("count(*) AS total_rows"),
            expr("count(time) AS window_rows"),
            expr("min(time) AS first_time"),
            expr("max(time) AS last_time"),
            count_distinct(slice_start("time", HOUR_S)).alias("hours_covered"),
            expr("count(time) > 0 AS ready"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarise_feed(*feed) for feed in feeds.by_name().items()),
    )


@query
def input_coverage(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Check that each feed has data in the report window, so that a gap isn't mistaken for an idle database."""
    return audit_coverage(
        Feeds.read(spark, data_dir), *resolve_window(None, None, clock.now)
    )


def audit_counters(log: DataFrame) -> DataFrame:
    """Count null, negative, too large and valid values per host and counter."""
    counter_stats = [
        expr(
            f"""struct(
            '{counter}' AS counter_name,
            count_if({counter} IS NULL) AS null_rows,
            count_if({counter} < 0) AS negative_rows,
            count_if({counter} > {upper_bound}) AS too_large_rows,
            count_if({counter} BETWEEN 0 AND {upper_bound}) AS valid_rows,
            max(if({counter} BETWEEN 0 AND {upper_bound}, {counter}, NULL)) AS max_valid)"""
        )
        for counter, upper_bound in MAX_VALID_VALUES.items()
    ]
    return (
        log.groupBy("host")
        .agg(array(*counter_stats).alias("tallies"))
        .select("host", inline("tallies"))
    )


@query
def counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid CPU, record and memory counter values per host."""
    return audit_counters(read_log(spark, data_dir))


def audit_missing_fields(log: DataFrame) -> DataFrame:
    """Group each day's executions by which required report fields are null."""
    null_checks = ", ".join(
        f"if({field} IS NULL, '{field}', NULL)" for field in REPORTED_FIELDS
    )
    return (
        log.filter(is_total())
        .groupBy(log_date(), expr(f"concat_ws(',', {null_checks}) AS missing_fields"))
        .agg(executions(), elapsed_us())
        .withColumn("day_us", F.sum("elapsed_us").over(Window.partitionBy("log_date")))
        .withColumn("elapsed_share", try_divide("elapsed_us", "day_us"))
        .select(
            "log_date",
            "missing_fields",
            "executions",
            in_ms("elapsed_us"),
            "elapsed_share",
        )
    )


@query
def hidden_work_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the workload that reports silently drop because the host, hash, user or text is null."""
    return audit_missing_fields(read_log(spark, data_dir))


def audit_network_matches(log: DataFrame, network: DataFrame) -> DataFrame:
    """Reconcile log rows with network timings per service, counting both per message via a union to avoid a join."""
    log_rows = log.selectExpr(*MESSAGE_KEY, "true AS is_logged", "duration_microsec")
    network_rows = rename_to_log_keys(network).selectExpr(
        *MESSAGE_KEY, "false AS is_logged", "0L AS duration_microsec"
    )
    return (
        log_rows.unionByName(network_rows)
        .groupBy(*MESSAGE_KEY)
        .agg(
            expr("count_if(is_logged) AS logged"),
            expr("count_if(NOT is_logged) AS timings"),
            elapsed_us(),
        )
        .withColumn("matches", expr("if(host IS NULL OR logged = 0, 0, timings)"))
        .withColumn("repeats", expr("greatest(matches - 1, 0)"))
        .groupBy("host", "port")
        .agg(
            expr("sum(logged) AS log_rows"),
            expr("sum(if(matches = 0, logged, 0)) AS unmatched_log_rows"),
            expr("sum(if(matches > 1, logged, 0)) AS fanned_log_rows"),
            expr("sum(logged * repeats) AS extra_executions"),
            elapsed_ms("elapsed_us * repeats").alias("extra_elapsed_ms"),
            expr("sum(timings) AS network_rows"),
            expr("sum(timings - matches) AS orphan_network_rows"),
        )
    )


@query
def network_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched log rows and orphan network timings, and measure how much join fan-out inflates the reports."""
    return audit_network_matches(
        read_log(spark, data_dir), read_table(spark, data_dir, "network_io")
    )


def audit_collection_lag(log: DataFrame) -> DataFrame:
    """Measure the lag between each entry's start time and its first collection, per day and host."""
    next_report = (
        f"CAST(log_date + 1 AS TIMESTAMP_NTZ) + INTERVAL '{RUN_TIME}' HOUR TO SECOND"
    )
    entries = materialise(
        log.withColumns(fingerprint(STATEMENT_VIEW))
        .groupBy("start_time", "host", *FINGERPRINT)
        .agg(expr("count(*) AS copies"), expr("min(collected_at) AS first_collected"))
        .select(
            "*",
            log_date(),
            (microseconds("first_collected") - microseconds("start_time")).alias(
                "lag_us"
            ),
        )
        .selectExpr(
            "log_date",
            "host",
            "copies",
            "lag_us",
            f"first_collected > {next_report} AS is_late",
        )
    )
    medians = exact_percentiles(
        entries, ["log_date", "host"], "lag_us", {"median_us": 50}
    )
    counts = entries.groupBy("log_date", "host").agg(
        expr("count(*) AS entries"),
        expr("sum(copies - 1) AS extra_copies"),
        expr("count_if(is_late) AS late_entries"),
        expr("max(lag_us) / 1e6 AS max_lag_s"),
    )
    return null_safe_join(counts, medians, ["log_date", "host"]).selectExpr(
        "log_date",
        "host",
        "entries",
        "extra_copies",
        "late_entries",
        "median_us / 1e6 AS median_lag_s",
        "max_lag_s",
    )


@query
def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collection lag, duplicate log rows and the late-arriving rows that a 02:00 report would miss."""
    return audit_collection_lag(read_log(spark, data_dir))


def audit_schedule(log: DataFrame) -> DataFrame:
    """Split each statement's execution count and elapsed time by whether a weekly run covers them."""
    return (
        log.filter(is_total() & is_reportable())
        .withColumn("is_covered", isnotnull(covering_runs()))
        .groupBy("statement_hash")
        .agg(
            expr("count_if(is_covered) AS covered_rows"),
            expr("count_if(NOT is_covered) AS missed_rows"),
            elapsed_ms("if(is_covered, duration_microsec, 0)").alias("covered_ms"),
            elapsed_ms("if(is_covered, 0, duration_microsec)").alias("missed_ms"),
            expr("NOT any(is_covered) AS never_reported"),
        )
    )


@query
def schedule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the statements and elapsed time missed by a weekly report with a two-day window."""
    return audit_schedule(read_log(spark, data_dir))
