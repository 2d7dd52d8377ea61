"""Fleet-wide analyses across all database systems and their hosts."""

from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, try_divide

from querytoll.catalog import query
from querytoll.functions.clock import HOUR_S, slice_start
from querytoll.functions.counters import (
    GIB,
    cpu_us,
    elapsed_ms,
    elapsed_us,
    executions,
    in_ms,
    sum_columns,
    total,
)
from querytoll.functions.operations import is_total
from querytoll.operators.joins import range_join, lookup
from querytoll.operators.lineage import materialise
from querytoll.operators.ordering import number_rows
from querytoll.plans.locations import EXECUTION_ID, location_peaks
from querytoll.sources.tables import read_log, read_table


def _read_log_and_hosts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_log(spark, data_dir), read_table(spark, data_dir, "system_hosts")


def rank_statements_per_system(
    log: DataFrame, hosts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each system's `top_n` statements by elapsed time. Unknown hosts are grouped under a null system id."""
    execution_rows = lookup(
        log.filter(is_total()).filter("statement_hash IS NOT NULL"), hosts, ["host"]
    )
    statements = materialise(
        execution_rows.groupBy("system_id", "statement_hash").agg(
            executions(), elapsed_us()
        )
    )
    system_totals = statements.groupBy(col("system_id").alias("system")).agg(
        total("elapsed_us").alias("system_us")
    )
    return (
        number_rows(
            statements, [desc("elapsed_us"), "statement_hash"], ["system_id"], top_n
        )
        .join(system_totals, expr("system_id <=> system"))
        .withColumn("system_share", try_divide("elapsed_us", "system_us"))
        .select(
            "system_id",
            "statement_hash",
            "executions",
            in_ms("elapsed_us"),
            "system_share",
            "row_num",
        )
    )


@query
def fleet_top_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive statements of every system in one job instead of one call per system."""
    return rank_statements_per_system(*_read_log_and_hosts(spark, data_dir))


def hourly_utc_load(log: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return each system's load per UTC hour, excluding hosts without a valid IANA time zone.

    Ambiguous or nonexistent local times at a DST transition use the offset from before the transition.
    """
    # Spark also accepts offsets such as +02:00, and fails on names missing from its own time zone database.
    valid_hosts = hosts.filter(
        f"zone_name IN {tuple(sorted(available_timezones()))}"
    ).filter("try_make_timestamp(2000, 1, 1, 0, 0, 0, zone_name) IS NOT NULL")
    return (
        lookup(log.filter(is_total()), valid_hosts, ["host"], "inner")
        .withColumn("utc_time", expr("convert_timezone(zone_name, 'UTC', start_time)"))
        .groupBy("system_id", slice_start("utc_time", HOUR_S).alias("utc_hour"))
        .agg(executions(), elapsed_ms())
    )


@query
def fleet_utc_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the load of systems in different time zones on one UTC timeline, accounting for DST."""
    return hourly_utc_load(*_read_log_and_hosts(spark, data_dir))


def system_states(status: DataFrame) -> DataFrame:
    """Return `is_up` per system and check time: true only if every `active_status` at that time is exactly YES."""
    return status.groupBy("system_id", "checked_at").agg(
        expr("every(active_status <=> 'YES') AS is_up")
    )


def find_outages(status: DataFrame) -> DataFrame:
    """Group each system's consecutive failed status checks into outages, keyed by the next successful check."""
    latest_first = Window.partitionBy("system_id").orderBy(desc("checked_at"))
    return (
        system_states(status)
        .withColumn(
            "up_at", expr("min(if(is_up, checked_at, NULL))").over(latest_first)
        )
        .filter("NOT is_up")
        .groupBy("system_id", "up_at")
        .agg(expr("min(checked_at) AS down_from"), expr("count(*) AS down_checks"))
    )


def load_before_outages(
    log: DataFrame, hosts: DataFrame, status: DataFrame, lookback_seconds: int = HOUR_S
) -> DataFrame:
    """Return each outage with its system's execution and failure counts over the preceding `lookback_seconds`."""
    outages = find_outages(status)
    lookback_windows = outages.join(hosts, "system_id").selectExpr(
        "host",
        "system_id",
        "down_from",
        f"down_from - INTERVAL {lookback_seconds} SECONDS AS earliest",
        "down_from - INTERVAL 1 MICROSECOND AS latest",
    )
    load = (
        range_join(
            log.filter(is_total()),
            "start_time",
            lookback_windows,
            "earliest",
            "latest",
            keys=["host"],
        )
        .groupBy("system_id", "down_from")
        .agg(
            expr("count(*) AS executions_before"),
            expr("count_if(error_code != 0) AS failures_before"),
        )
    )
    return outages.join(load, ["system_id", "down_from"], "left").fillna(0)


@query
def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outage detected by the status checks, with the load and failures in the preceding hour."""
    return load_before_outages(
        *_read_log_and_hosts(spark, data_dir),
        read_table(spark, data_dir, "database_status"),
    )


def memory_by_origin(log: DataFrame, samples: DataFrame) -> DataFrame:
    """Aggregate peak memory by origin host (the host that logged the execution, or null) and execution host."""
    origins = (
        log.filter(f"{EXECUTION_ID} != 0")
        .groupBy(EXECUTION_ID)
        .agg(expr("min(host) AS origin_host"))
    )
    return (
        location_peaks(
            samples.filter("execution_host IS NOT NULL AND memory_size >= 0")
        )
        .join(origins, EXECUTION_ID, "left")
        .groupBy(EXECUTION_ID, "origin_host", "execution_host")
        .agg(
            expr(f"sum(peak / {GIB}) AS peak_sum_gb"),
            expr(f"max(peak / {GIB}) AS peak_max_gb"),
        )
        .groupBy("origin_host", "execution_host")
        .agg(
            executions(),
            *sum_columns("peak_sum_gb"),
            expr("max(peak_max_gb) AS peak_max_gb"),
        )
    )


@query
def remote_memory_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return memory usage for each pair of origin host and execution host."""
    return memory_by_origin(
        read_log(spark, data_dir), read_table(spark, data_dir, "location_stats")
    )


def roll_up_costs(log: DataFrame, hosts: DataFrame) -> DataFrame:
    """Roll up costs by service, host and system, with a grand total. `scope` distinguishes subtotals from null keys."""
    cost_aggs = (executions(), elapsed_us(), cpu_us())
    statements = (
        log.filter(is_total()).groupBy("host", "port", "statement_hash").agg(*cost_aggs)
    )
    # Spark's rollup emits no grand total for empty input, so always add a placeholder row with zero executions.
    placeholder_row = log.sparkSession.range(0, 1, 1, 1).selectExpr("0L AS executions")
    return (
        lookup(statements, hosts, ["host"])
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("system_id", "host", "port")
        .agg(
            expr(
                "elt(bit_count(grouping_id()) + 1, 'service', 'host', 'system', 'all') AS scope"
            ),
            *sum_columns("executions", "elapsed_us", "cpu_us"),
            expr("count(DISTINCT statement_hash) AS statements"),
        )
        .filter("executions > 0 OR scope = 'all'")
        .select(
            "scope",
            "system_id",
            "host",
            "port",
            "executions",
            in_ms("elapsed_us"),
            in_ms("cpu_us"),
            "statements",
        )
    )


@query
def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost per service, host and system, plus a grand total, in one result."""
    return roll_up_costs(*_read_log_and_hosts(spark, data_dir))
