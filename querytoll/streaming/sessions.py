"""Sessionization of the activity on each connection. A late row can extend a session or merge two sessions.

Spark's session windows can't be updated once they are emitted, so sessions are merged into a table instead.
Stored sessions are split at midnight, so a row only affects its own date partition, however late it arrives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from querytoll.catalog import query
from querytoll.functions.clock import MINUTE_S, plus_seconds, slice_start
from querytoll.functions.counters import in_ms, sum_columns
from querytoll.functions.operations import is_total
from querytoll.operators.lineage import materialise, new_folder
from querytoll.sources.stored import StoredTable, distinct_values
from querytoll.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    update_table,
    await_termination,
)

# A gap longer than this between consecutive start times begins a new session.
SESSION_GAP_S = 30 * MINUTE_S

_CONNECTION_KEY = ("host", "connection_id")
_CONNECTION_DAY_KEY = [*_CONNECTION_KEY, "log_date"]


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        expr("min(first_start) AS first_start"),
        expr("max(last_start) AS last_start"),
        *sum_columns("executions", "elapsed_us", "failures"),
    )


def _to_partial_sessions(log: DataFrame) -> DataFrame:
    executions = log.filter(is_total()).filter("host IS NOT NULL")
    return executions.selectExpr(
        *_CONNECTION_KEY,
        "date(start_time) AS log_date",
        "start_time AS first_start",
        "start_time AS last_start",
        "1L AS executions",
        "double(duration_microsec) AS elapsed_us",
        "bigint(error_code != 0) AS failures",
    )


def _merge_within_slices(partials: DataFrame, pause_s: int) -> DataFrame:
    """Pre-aggregate partial sessions so that even the busiest connection has one row per time slice.

    This is safe because its rows within a slice of `pause_s` seconds always belong to the same session.
    """
    return _aggregate_sessions(
        partials.groupBy(
            *_CONNECTION_DAY_KEY, slice_start("first_start", pause_s).alias("slice")
        )
    ).drop("slice")


def _sessionize(partials: DataFrame, keys: Sequence[str], pause_s: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_start")
    prev_last_start = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = partials.withColumn(
        "follows_pause", col("first_start") > plus_seconds(prev_last_start, pause_s)
    )
    with_session_id = with_gap_flag.withColumn(
        "session", count_if("follows_pause").over(window)
    )
    return _aggregate_sessions(with_session_id.groupBy(*keys, "session")).drop(
        "session"
    )


def sessions_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the sessions table, partitioned by date. A session that spans midnight has one row per date."""
    return StoredTable(spark, f"{output_dir}/sessions", "log_date")


def start_sessions(
    log: DataFrame,
    output_dir: str,
    pause_s: int = SESSION_GAP_S,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert into `sessions/`. A batch rewrites only its own date partitions and merges only its own connections."""
    table = sessions_table(log.sparkSession, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partials = _merge_within_slices(batch, pause_s)
        if table.paths():
            partials = materialise(partials)
            stored = table.read(distinct_values(partials, "log_date"))
            affected, unaffected = (
                stored.join(partials, _CONNECTION_DAY_KEY, how)
                for how in ("left_semi", "left_anti")
            )
            sessions = _sessionize(
                partials.unionByName(affected), _CONNECTION_DAY_KEY, pause_s
            ).unionByName(unaffected)
        else:
            sessions = _sessionize(partials, _CONNECTION_DAY_KEY, pause_s)
        table.replace_partitions(sessions, batch=batch_id)

    return update_table(_to_partial_sessions(log), table, process_batch, pace)


def read_sessions(
    spark: SparkSession, output_dir: str, pause_s: int = SESSION_GAP_S
) -> DataFrame:
    """Return sessions merged across dates. Only stored rows within `pause_s` of midnight need merging."""
    earliest_date = plus_seconds("first_start", -pause_s).cast("date")
    latest_date = plus_seconds("last_start", pause_s).cast("date")
    stored = sessions_table(spark, output_dir).read().drop("log_date")
    boundary_sessions = _sessionize(
        stored.filter(earliest_date != latest_date), _CONNECTION_KEY, pause_s
    )
    sessions = stored.filter(earliest_date == latest_date).unionByName(
        boundary_sessions
    )
    return sessions.select(
        *_CONNECTION_KEY,
        "first_start",
        "last_start",
        "executions",
        in_ms("elapsed_us"),
        "failures",
    )


@query
def stream_connection_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_s: int = SESSION_GAP_S,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Group each connection's executions into sessions, split on gaps longer than 30 minutes by default."""
    output_dir = output_dir or new_folder(spark, "sessions")
    await_termination(
        start_sessions(
            read_stream(spark, data_dir, "statement_log", pace),
            output_dir,
            pause_s,
            pace,
        )
    )
    return read_sessions(spark, output_dir, pause_s)
