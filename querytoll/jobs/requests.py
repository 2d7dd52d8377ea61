"""Process requests to the report job. Each request specifies a database system and a login.

Each request's arguments are validated, then its system's status at request time is checked. Reports for all successful
requests are built in one batch. A rejected or failed request is recorded with that outcome and doesn't fail the job.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, concat, expr, get, isnull, lit, max_by, when

from querytoll.analysis.fleet import system_states
from querytoll.catalog import query
from querytoll.functions.counters import elapsed_ms, sum_columns
from querytoll.functions.sql_text import ascii_upper
from querytoll.operators.joins import range_join
from querytoll.operators.lineage import materialise, new_folder
from querytoll.plans.parameters import DEFAULT_PARAMETERS, ReportParameters
from querytoll.plans.printing import format_groups, printable_groups
from querytoll.plans.windows import DEFAULT_DAYS, validate_lookback
from querytoll.sources.printed import PrintedTable
from querytoll.sources.stored import StoredTable, distinct_values
from querytoll.sources.tables import Feeds, read_table

# Options that, as the first argument, request help or the version instead of a report.
INFO_OPTIONS = ("-h", "-help", "-u", "-usage", "-v", "-version", "-i", "-info")

_REPORT_METRICS = ("report_rows", "executions", "elapsed_ms")
_LOG_LINES_SQL = """
    concat(
        array(format_string('INFO called at %s with %d arguments', string(requested_at), argument_count)),
        CASE outcome
            WHEN 'info' THEN array('INFO help was asked for; no report')
            WHEN 'usage' THEN array('WARNING expected a system id and a login; no report')
            WHEN 'error' THEN array(format_string('ERROR system %s is not known to be up; no report', system_id))
            ELSE array(format_string('INFO system %s is up', system_id),
                       format_string('INFO %d rows printed to %s', report_rows, report_path))
        END
    ) AS lines"""
_NOTIFICATION_SQL = """
    if(outcome = 'success',
       format_string('The expensive statement report of %s is ready in %s', system_id, report_path),
       format_string('No expensive statement report of %s: the database is not up. Call again when it is.', system_id)
    ) AS notice"""


def classify_calls(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Return each request with its `system_id` and `outcome`: info, usage, error or success."""
    rejection_sql = f"""
        CASE WHEN get(arguments, 0) IN {INFO_OPTIONS} THEN 'info'
             WHEN argument_count != 2 OR get(arguments, 0) IS NULL OR get(arguments, 1) IS NULL THEN 'usage'
        END"""
    parsed_requests = (
        requests.withColumn(
            "argument_count", expr("coalesce(array_size(arguments), 0)")
        )
        .withColumn("refusal", expr(rejection_sql))
        .withColumn(
            "system_id", when(isnull("refusal"), ascii_upper(get("arguments", 0)))
        )
    )
    # As-of join via union and window: match each request to its system's latest status check at or before it.
    as_of_window = Window.partitionBy("system_id").orderBy(
        coalesce("requested_at", "checked_at")
    )
    return (
        parsed_requests.unionByName(system_states(status), allowMissingColumns=True)
        .withColumn("was_up", max_by("is_up", "checked_at").over(as_of_window))
        .filter("request_id IS NOT NULL")
        .withColumn(
            "outcome", expr("coalesce(refusal, if(was_up, 'success', 'error'))")
        )
        .select("request_id", "requested_at", "argument_count", "system_id", "outcome")
    )


def _print_reports(
    requests: DataFrame,
    hosts: DataFrame,
    feeds: Feeds,
    report_table: PrintedTable,
    days: int,
    parameters: ReportParameters,
) -> DataFrame:
    """Write a text report per request, covering its system's hosts, and return its metrics and `report_path`."""
    windows = requests.join(hosts, "system_id").selectExpr(
        "request_id",
        "host",
        f"CAST(date(requested_at) - {days} AS TIMESTAMP_NTZ) AS window_begin",
        "CAST(date(requested_at) AS TIMESTAMP_NTZ) AS window_end",
    )
    windowed_log = range_join(
        feeds.log, "start_time", windows, "window_begin", "window_end", keys=["host"]
    )
    groups = materialise(
        printable_groups(feeds.with_log(windowed_log), parameters, per=["request_id"])
    )
    reports = format_groups(groups, parameters, per=["request_id"])
    report_table.replace_partitions(reports, distinct_values(requests, "request_id"))

    metrics = groups.groupBy("request_id").agg(
        expr("count(*) AS report_rows"),
        *sum_columns("executions"),
        elapsed_ms("elapsed_us"),
    )
    path = concat(lit(f"{report_table.last_write}/request_id="), "request_id")
    return (
        requests.select("request_id", path.alias("report_path"))
        .join(metrics, "request_id", "left")
        .fillna(0)
    )


def process_calls(
    requests: DataFrame,
    status: DataFrame,
    hosts: DataFrame,
    feeds: Feeds,
    output_dir: str,
    look_back_days: int = DEFAULT_DAYS,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Process the requests not yet recorded in `runs/`, and return the outcome of all requests so far.

    Reports cover the `look_back_days` before the request date and are written to `printed/`. Every request is logged to
    `logs/`, and each success or error queues a notification with that log in `outbox/` for an external sender.
    Logs and notifications are derived from `runs/`, so a notification never points to a report that is regenerated
    after an interruption, and the next run adds any that are missing.
    """
    parameters.require_no_window()
    days = validate_lookback(look_back_days)
    spark = requests.sparkSession
    runs_table, logs, outbox = (
        StoredTable(spark, f"{output_dir}/{name}")
        for name in ("runs", "logs", "outbox")
    )
    if runs_table.exists:
        requests = requests.join(runs_table.read(), "request_id", "left_anti")
    classified = materialise(classify_calls(requests, status))

    report_table = PrintedTable(spark, f"{output_dir}/printed", "request_id")
    reports = _print_reports(
        classified.filter("outcome = 'success'"),
        hosts,
        feeds,
        report_table,
        days,
        parameters,
    )
    runs_table.append(classified.join(reports, "request_id", "left"))

    runs = runs_table.read()
    runs_to_notify = runs.filter("outcome IN ('success', 'error')")
    notifications = runs_to_notify.selectExpr(
        "request_id",
        "system_id",
        "outcome",
        "report_path",
        _NOTIFICATION_SQL,
        _LOG_LINES_SQL,
    )
    logs.append_missing(runs.selectExpr("request_id", _LOG_LINES_SQL), "request_id")
    outbox.append_missing(notifications, "request_id")
    return runs.selectExpr(
        "request_id",
        "system_id",
        "outcome",
        "int(outcome = 'error') AS exit_code",
        *_REPORT_METRICS,
    )


@query
def requested_report_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    look_back_days: int = DEFAULT_DAYS,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Return the outcome of every report request, with report metrics for the successful ones."""
    tables = [
        read_table(spark, data_dir, table)
        for table in ("run_requests", "database_status", "system_hosts")
    ]
    output_dir = output_dir or new_folder(spark, "requests")
    return process_calls(
        *tables, Feeds.read(spark, data_dir), output_dir, look_back_days, parameters
    )
