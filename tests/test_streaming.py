"""Streaming queries across multiple micro-batches, crashes and restarts."""

from datetime import datetime

import pytest

from querytoll.catalog import all_queries
from querytoll.plain_sql import plain_sql
from querytoll.plans.measures import MEASURES
from querytoll.plans.parameters import DEFAULT_CLOCK, ReportParameters
from querytoll.plans.report import build_report
from querytoll.sources.stored import StoredTable
from querytoll.sources.tables import Feeds
from querytoll.streaming.bursts import stream_error_bursts
from querytoll.streaming.closed_hours import stream_closed_hours
from querytoll.streaming.leaderboard import stream_leaderboard
from querytoll.streaming.matching import stream_network_match
from querytoll.streaming.quotas import stream_quota_alerts
from querytoll.streaming.running import (
    TriggerConfig,
    has_batch,
    read_stream,
    update_table,
    await_termination,
)
from querytoll.streaming.sessions import sessions_table, stream_connection_sessions
from querytoll.streaming.slices import StreamingSliceReport, stream_time_slices
from tests.awkward import make_edge_case_tables
from tests.building import NOON, add_files, at, logged, make_timing
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.stopping import stopped_before_publishing

STREAMING_QUERIES = [name for name in all_queries() if name.startswith("stream_")]
# Crash injection points for jobs that manage their own tables: the table a batch writes last, or at least not first.
LATE_WRITES = {
    "stream_time_slices": "slices",
    "stream_network_match": "waiting",
    "stream_leaderboard": "totals",
    "stream_error_bursts": "bursts",
    "stream_connection_sessions": "sessions",
    "stream_quota_alerts": "alerts",
}
# Both inner batch boundaries fall within busy hours, so open windows, sessions and totals span them. Each boundary
# is a (poll time, row index) pair, which splits that poll across two batches.
DELIVERIES = [
    (datetime.min, 0),
    (datetime(2024, 3, 31, 2, 35), 700),
    (at(minutes=5), 700),
    (datetime.max, 0),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds input files, runs a stream over all available data and returns its result."""

    def run_stream(stream, log=(), network=(), **options):
        data_dir = add_files(tmp_path / "data", statement_log=log, network_io=network)
        return stream(spark, data_dir, str(tmp_path), **options)

    return run_stream


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_plain_sql_across_batches_restarts_and_crash(
    spark, tmp_path, name
):
    stream = all_queries()[name]
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    if name == "stream_time_slices":
        add_files(data_dir, network_io=tables.pop("network_io"), location_stats=[])
    streamed_tables = [
        table for table in ("statement_log", "network_io") if table in tables
    ]

    for batch_index, (lower_bound, upper_bound) in enumerate(
        zip(DELIVERIES, DELIVERIES[1:])
    ):
        for table in streamed_tables:
            rows = [
                row
                for row_index, row in enumerate(tables[table])
                if lower_bound < (row["collected_at"], row_index) <= upper_bound
            ]
            add_files(data_dir, **{table: rows})
        if batch_index == 1 and name in LATE_WRITES:
            with stopped_before_publishing(LATE_WRITES[name]):
                stream(spark, str(data_dir), str(tmp_path))
        else:
            result_df = stream(
                spark,
                str(data_dir),
                str(tmp_path),
                pace=TriggerConfig(files_per_batch=1),
            )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, plain_sql(name), str(data_dir))


def test_replay_of_written_but_uncommitted_batch_is_idempotent(tmp_path, deliver):
    error_rows = [logged(error_code=1)] * 3
    deliver(stream_error_bursts, error_rows)
    for commit in (tmp_path / "bursts-checkpoint" / "commits").iterdir():
        commit.unlink()
    assert rows_of(deliver(stream_error_bursts, error_rows), "failures") == [(6,)] * 4


def test_rejects_table_out_of_sync_with_checkpoint(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1), batch=5)
    assert (has_batch(table, 5), has_batch(table, 6)) == (True, False)
    for batch_id in (0, 7):
        with pytest.raises(RuntimeError, match="is at batch 5"):
            has_batch(table, batch_id)


def test_hourly_window_closes_only_after_deadline_and_late_rows_are_quarantined(
    spark, tmp_path, deliver
):
    deadline = at(hours=2)
    after_deadline = at(hours=2, microseconds=1)
    clock_skewed_row = logged(at(days=400), collected_at=at(minutes=5))
    assert deliver(
        stream_closed_hours, [logged(), clock_skewed_row, logged(collected_at=deadline)]
    ).isEmpty()

    boundary_rows = [logged(collected_at=deadline), logged(collected_at=after_deadline)]
    assert rows_of(deliver(stream_closed_hours, boundary_rows)) == [
        (NOON, "h1", 3, 3000.0)
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "late")), "collected_at") == [
        (after_deadline,)
    ]


def test_buffers_rows_for_lagging_stream_until_join_window_expires(
    spark, tmp_path, deliver
):
    assert deliver(stream_network_match, log=[logged(), logged(at(days=2))]).isEmpty()
    network_rows = [
        make_timing(0, 7, collected_at=at(minutes=65)),
        make_timing(0, 8, collected_at=at(days=1)),
    ]
    assert rows_of(
        deliver(stream_network_match, network=network_rows),
        "start_time",
        "server_duration",
    ) == [(NOON, 7)]
    assert rows_of(
        StoredTable(spark, str(tmp_path / "waiting")).read(), "start_time"
    ) == [(at(days=2),)]


def test_retracts_burst_when_late_successes_lower_error_rate(deliver):
    assert (
        deliver(
            stream_error_bursts, [logged(error_code=1)] * 3 + [logged()] * 12
        ).count()
        == 4
    )
    assert deliver(stream_error_bursts, [logged(collected_at=at(days=9))]).isEmpty()


def test_late_row_merges_sessions_across_midnight(deliver):
    before_midnight = at(hours=11.5)
    midnight = at(hours=12)
    after_midnight = at(hours=12.5)
    assert (
        deliver(
            stream_connection_sessions,
            [logged(before_midnight), logged(after_midnight)],
        ).count()
        == 2
    )
    merged_df = deliver(
        stream_connection_sessions,
        [logged(midnight, error_code=1, collected_at=at(days=9))],
    )
    assert rows_of(merged_df) == [
        ("db1", 1, before_midnight, after_midnight, 3, 3000.0, 1)
    ]


def test_alert_is_raised_once_and_not_updated_by_later_rows(deliver):
    def process_poll(minutes):
        return deliver(
            stream_quota_alerts,
            [logged(collected_at=at(minutes=minutes))] * 2,
            quota_s=3,
        )

    assert process_poll(5).isEmpty()
    assert (
        rows_of(process_poll(10))
        == rows_of(process_poll(15))
        == [("ann", NOON.date(), at(minutes=10), 4, 4000.0)]
    )


def test_aggregates_poll_across_batches_and_stores_alert_when_complete(
    spark, tmp_path, deliver
):
    expected_alerts = [("ann", NOON.date(), at(minutes=5), 2, 2000.0)]
    assert rows_of(
        deliver(stream_quota_alerts, [logged()], quota_s=1), "executions"
    ) == [(1,)]
    assert (
        rows_of(deliver(stream_quota_alerts, [logged()], quota_s=1)) == expected_alerts
    )
    next_poll_rows = [
        logged(app_user="bob", collected_at=at(minutes=10), duration_microsec=1)
    ]
    assert (
        rows_of(deliver(stream_quota_alerts, next_poll_rows, quota_s=1))
        == expected_alerts
    )
    assert (
        rows_of(StoredTable(spark, str(tmp_path / "alerts")).read()) == expected_alerts
    )


def test_late_row_rewrites_only_its_session_date_partition(spark, tmp_path, deliver):
    deliver(
        stream_connection_sessions,
        [
            logged(at(days=day), connection_id=conn_id)
            for day in range(8)
            for conn_id in (1, 2)
        ],
    )
    paths_before = set(sessions_table(spark, str(tmp_path)).paths())
    sessions_df = deliver(
        stream_connection_sessions, [logged(at(minutes=1), collected_at=at(days=7))]
    )
    assert rows_of(sessions_df, "executions") == [(1,)] * 15 + [(2,)]
    assert len(paths_before - set(sessions_table(spark, str(tmp_path)).paths())) == 1


def test_statement_enters_leaderboard_without_rewriting_totals(
    spark, tmp_path, deliver
):
    deliver(
        stream_leaderboard,
        [
            logged(statement_hash=f"h{cpu_ms}", cpu_time=cpu_ms * 1000)
            for cpu_ms in range(40)
        ],
        rows=2,
    )
    paths_before = StoredTable(spark, str(tmp_path / "totals")).paths()
    leaderboard_df = deliver(
        stream_leaderboard, [logged(statement_hash="h30", cpu_time=20_000)], rows=2
    )
    assert rows_of(leaderboard_df, "row_num", "statement_hash", "cpu_ms") == [
        (1, "h30", 50.0),
        (2, "h39", 39.0),
    ]
    assert StoredTable(spark, str(tmp_path / "totals")).paths()[:-1] == paths_before
    assert rows_of(deliver(stream_leaderboard, rows=3), "statement_hash") == [
        ("h30",),
        ("h38",),
        ("h39",),
    ]


def test_storage_stays_bounded_over_fifty_batches(spark, tmp_path):
    for _ in range(50):
        data_dir = add_files(tmp_path / "data", statement_log=[logged()])
    table = StoredTable(spark, str(tmp_path / "counts"))
    trigger = TriggerConfig(files_per_batch=1)

    def update_row_count(batch_df, batch_id):
        counts_df = table.plus(batch_df.selectExpr("1L AS size"))
        table.replace(
            counts_df.coalesce(1).selectExpr("sum(size) AS size"), batch=batch_id
        )

    await_termination(
        update_table(
            read_stream(spark, data_dir, "statement_log", trigger),
            table,
            update_row_count,
            trigger,
        )
    )
    assert rows_of(table.read()) == [(50,)]
    assert (
        len(list(tmp_path.glob("counts/data/*")))
        == len(list(tmp_path.glob("counts/versions/*.json")))
        == 3
    )


def test_batch_prunes_timing_partitions_by_connection(wide_spark, tmp_path):
    def process_connection(conn_id):
        data_dir = add_files(
            tmp_path / "data", statement_log=[logged(connection_id=conn_id)]
        )
        return rows_of(
            stream_time_slices(wide_spark, data_dir, str(tmp_path)), "srv_per_exec_ms"
        )

    add_files(
        tmp_path / "data",
        network_io=[
            make_timing(0, 1000 * conn_id, connection_id=conn_id)
            for conn_id in range(2000)
        ],
    )
    assert [process_connection(1990), process_connection(1992)] == [
        [(1990.0,)],
        [(1991.0,)],
    ]
    # Corrupt the partition with the lowest connection IDs so that the test fails if it is read.
    (file,) = tmp_path.glob("messages/data/*/block=0/*.parquet")
    file.write_text("not Parquet")
    assert process_connection(1994) == [(1992.0,)]


def test_streaming_slices_match_batch_report_for_custom_dimensions_and_columns(
    spark, tmp_path
):
    tables = make_edge_case_tables()
    columns = ["executions", *MEASURES, "sql_text"]
    grouping = {"aggregate_by": "TIME,HASH,CONN_ID", "time_aggregate_by": "TS7000"}
    parameters = ReportParameters("MIN", "MAX", host="kv%", **grouping)
    add_files(
        tmp_path,
        statement_log=tables["statement_log"][:700],
        network_io=tables["network_io"],
    )
    data_dir = add_files(tmp_path, statement_log=tables["statement_log"][700:])
    feeds = Feeds.read(spark, data_dir, with_locations=False)
    slice_report = StreamingSliceReport(data_dir, parameters, columns)

    trigger = TriggerConfig(every="1 second", files_per_batch=1)
    query = slice_report.start(
        read_stream(spark, data_dir, "statement_log", trigger), feeds.network, trigger
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()

    streaming_rows = [
        (f"{begin:%Y/%m/%d %H:%M:%S}", *rest)
        for begin, *rest in rows_of(slice_report.read(spark))
    ]
    batch_df = build_report(
        feeds,
        parameters,
        DEFAULT_CLOCK,
        ["start_time", "conn_id", "statement_hash", *columns],
    )
    assert_same_rows(streaming_rows, rows_of(batch_df))
