"""Check that a requested database system is up, publish its report, and queue a notification with the run log."""

from dataclasses import replace
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from querytoll.analysis.fleet import system_states
from querytoll.catalog import query
from querytoll.functions.clock import moment
from querytoll.jobs.report_run import RunLog, publish_printed_report
from querytoll.operators.lineage import persistent_folder
from querytoll.plans.parameters import (
    DEFAULT_CLOCK,
    DEFAULT_PARAMETERS,
    Clock,
    ReportParameters,
)
from querytoll.plans.report import REPORT_COLUMNS
from querytoll.plans.windows import DEFAULT_DAYS, days_back
from querytoll.sources.printed import read_numbered
from querytoll.sources.stored import StoredTable
from querytoll.sources.tables import Feeds, read_table


def publish_system_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    system: str,
    login: str,
    clock: Clock,
    look_back_days: int = DEFAULT_DAYS,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Publish a text report for the hosts of `system` to `reports/<SYSTEM>/latest`, if its latest status is up.

    Unless `parameters` sets `begin_time`, the window starts `look_back_days` before the last midnight. Each call writes
    its log to `logs/` and a notification with that log to `outbox/`; nothing is sent. Returns the notification as
    `row_num` 0 and, on success, the records read back from the report. On error, the previous report is unchanged.

    Raises:
        ValueError: if the system or the login is empty, or the look-back is negative. Any failure of the report itself
            propagates after its notification has been written.
    """
    if not system.strip(".") or not login:
        raise ValueError("a call needs a system and a login")
    parameters = replace(
        parameters,
        begin_time=parameters.begin_time or days_back(clock.now, look_back_days),
    )
    system_id = system.encode().upper().decode()
    report_path = None
    log = RunLog(spark, output_dir)
    try:
        with log:
            log.note("Info", f"{login} called for system {system_id} at {clock.now}")
            if _is_up(spark, data_dir, system_id, clock):
                log.note(
                    "Info",
                    f"system {system_id} is up; the look-back is {look_back_days} days",
                )
                path = f"{output_dir}/reports/{quote(system_id, safe='')}/latest"
                publish_printed_report(
                    _read_system_feeds(spark, data_dir, system_id),
                    parameters,
                    clock,
                    path,
                    log,
                )
                report_path = path
            else:
                log.note(
                    "Error", f"system {system_id} is not known to be up; no report"
                )
    finally:
        payload = {
            "system_id": system_id,
            "outcome": "success" if report_path else "error",
            "report_path": report_path,
            "run_log": log.text,
        }
        columns = (
            lit(value).cast("string").alias(name) for name, value in payload.items()
        )
        notification = spark.range(0, 1, 1, 1).select(*columns)
        StoredTable(spark, f"{output_dir}/outbox").append(
            notification.withColumn("called_at", moment(clock.now))
        )

    null_columns = {column: lit(None).cast("string") for column in REPORT_COLUMNS}
    response = notification.selectExpr(
        "system_id", "outcome", "0L AS row_num", "report_path", "run_log"
    ).withColumns(null_columns)
    if report_path is None:
        return response
    records = read_numbered(spark, report_path, REPORT_COLUMNS)
    labelled_records = records.withColumns(
        {name: lit(payload[name]) for name in ("system_id", "outcome")}
    )
    return response.unionByName(labelled_records, allowMissingColumns=True)


def _is_up(spark: SparkSession, data_dir: str, system_id: str, clock: Clock) -> bool:
    status_checks = read_table(spark, data_dir, "database_status").filter(
        col("system_id") == system_id
    )
    states = system_states(status_checks.filter(col("checked_at") <= moment(clock.now)))
    return bool(states.agg(max_by("is_up", "checked_at")).first()[0])


def _read_system_feeds(spark: SparkSession, data_dir: str, system_id: str) -> Feeds:
    feeds = Feeds.read(spark, data_dir)
    hosts = read_table(spark, data_dir, "system_hosts").filter(
        col("system_id") == system_id
    )
    return replace(feeds, log=feeds.log.join(hosts, "host", "left_semi"))


@query
def system_report_call(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    systems: str = "kv1,wj5",
    login: str = "ONCALL",
    clock: Clock = DEFAULT_CLOCK,
    look_back_days: int = 7,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Process the comma-separated systems in order; return each one's notification and, if it is up, its text report."""
    output_dir = output_dir or persistent_folder(spark, "system-calls")
    responses = (
        publish_system_report(
            spark,
            data_dir,
            output_dir,
            system,
            login,
            clock,
            look_back_days,
            parameters,
        )
        for system in systems.split(",")
    )
    return reduce(DataFrame.unionByName, responses)
