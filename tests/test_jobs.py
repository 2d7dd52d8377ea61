"""Tests for batch job outputs, recovery from interruption, and idempotency."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from querytoll.jobs.archive import (
    archive_feed,
    archive_feeds,
    archived_report,
    monitoring_archive,
)
from querytoll.jobs.history import backfill_history, update_history
from querytoll.jobs.ingest import export_ingest, ingest_dumps
from querytoll.jobs.loads import FeedFiles
from querytoll.jobs.report_batch import run_saved_reports
from querytoll.jobs.report_run import (
    expensive_statement_report,
    run_printed_report,
    run_report,
)
from querytoll.jobs.requests import requested_report_runs
from querytoll.jobs.schedule import run_schedule
from querytoll.plans.parameters import (
    DEFAULT_CLOCK,
    DEFAULT_PARAMETERS,
    ReportParameters,
)
from querytoll.sources.printed import PrintedTable
from querytoll.sources.schemas import TABLES
from querytoll.sources.stored import StoredTable
from tests.awkward import dump_line
from tests.building import (
    NOON,
    add_files,
    at,
    make_definition,
    make_feeds,
    make_df,
    make_log,
    logged,
    sample,
    make_timing,
)
from tests.comparing import assert_same_rows, rows_of
from tests.stopping import stopped_before_publishing

WEDNESDAY = NOON.date()
THURSDAY = at(days=1).date()


def read_stored_rows(spark, table_dir: Path, *columns: str) -> list[tuple]:
    return rows_of(StoredTable(spark, str(table_dir)).read(), *columns)


@pytest.mark.parametrize(
    ("run", "folder", "kind"),
    [(run_report, "report", "parquet"), (run_printed_report, "printed", "csv")],
)
def test_readers_see_only_last_successful_report_and_every_run_is_logged(
    spark, tmp_path, run, folder, kind
):
    def run_for_host(host, parameters=DEFAULT_PARAMETERS):
        return run(
            make_feeds(spark, [logged(host=host)]),
            parameters,
            DEFAULT_CLOCK,
            str(tmp_path),
        )

    run_for_host("first")
    run_for_host("second")
    with stopped_before_publishing(folder):
        run_for_host("third")
    with pytest.raises(ValueError, match="begin_time"):
        run_for_host("fourth", ReportParameters(begin_time="yesterday"))

    assert [
        row[1] for row in spark.read.load(str(tmp_path / folder), kind).collect()
    ] == ["second"]
    assert {path.name for path in tmp_path.iterdir()} == {folder, "logs", "superseded"}
    logs = [path.read_text() for path in sorted(tmp_path.glob("logs/*.log"))]
    assert ["\nError::" in log for log in logs] == [False, False, True, True]
    assert "window 2024-04-03 00:00:00 through 2024-04-05 00:00:00" in logs[0]
    assert re.findall(r"Warning:: \S+ (\w+) has no rows", logs[0]) == [
        "network_io",
        "location_stats",
    ]


def test_batch_records_invalid_definitions_and_overwrites_previous_run(spark, tmp_path):
    feeds = make_feeds(spark, [logged()])
    run_saved_reports(
        make_df(spark, "report_definitions", [make_definition(1)]), feeds, str(tmp_path)
    )
    definitions = [
        make_definition(1, begin_time="soon"),
        make_definition(2),
        make_definition(3, begin_time="C", end_time="C-D1"),
    ]
    reports = run_saved_reports(
        make_df(spark, "report_definitions", definitions), feeds, str(tmp_path)
    )
    assert reports.partitions() == ["2"]
    assert read_stored_rows(spark, tmp_path / "skipped", "report_id", "status") == [
        (1, "invalid"),
        (3, "reversed"),
    ]


def test_request_logs_and_notifications_are_written_once_despite_interruptions(
    spark, tmp_path
):
    tomorrow = at(days=1)
    data_dir = add_files(
        tmp_path / "data",
        statement_log=[logged(), logged(host="db2")],
        network_io=[],
        location_stats=[],
        system_hosts=[("db1", "UP", "UTC"), ("db2", "DOWN", "UTC")],
        database_status=[
            ("UP", NOON, "YES"),
            ("IDLE", NOON, "YES"),
            ("DOWN", NOON, "YES"),
            ("DOWN", tomorrow, "NO"),
        ],
        run_requests=[
            (request_id, tomorrow, arguments)
            for request_id, arguments in enumerate(
                [["DOWN", "x"], ["up", "x"], ["IDLE", "x"], ["-h"], ["UP"]]
            )
        ],
    )
    for table in ("runs", "outbox"):
        with stopped_before_publishing(table):
            requested_report_runs(spark, data_dir, str(tmp_path))
    runs_df = requested_report_runs(spark, data_dir, str(tmp_path))

    assert rows_of(runs_df, "request_id", "outcome", "report_rows") == [
        (0, "error", None),
        (1, "success", 1),
        (2, "success", 0),
        (3, "info", None),
        (4, "usage", None),
    ]
    logs = read_stored_rows(spark, tmp_path / "logs")
    assert [lines[-1].split()[0] for _, lines in logs] == [
        "ERROR",
        "INFO",
        "INFO",
        "INFO",
        "WARNING",
    ]
    printed = PrintedTable(spark, str(tmp_path / "printed"), "request_id")
    assert printed.partitions() == ["1", "2"]
    assert rows_of(printed.read(), "request_id", "host") == [(1, "db1")]
    notifications = read_stored_rows(
        spark, tmp_path / "outbox", "request_id", "report_path"
    )
    assert notifications == [
        (0, None),
        (1, *printed.paths([1])),
        (2, *printed.paths([2])),
    ]
    assert (
        read_stored_rows(spark, tmp_path / "outbox", "request_id", "lines") == logs[:3]
    )


def test_requested_runs_accept_look_back_and_report_parameters(spark, tmp_path):
    data_dir = add_files(
        tmp_path / "data",
        statement_log=[logged(at(days=-days)) for days in (1, 6, 8)],
        network_io=[],
        location_stats=[],
        system_hosts=[("db1", "UP", "UTC")],
        database_status=[("UP", NOON, "YES")],
        run_requests=[(1, NOON, ["UP", "x"])],
    )
    runs_df = requested_report_runs(
        spark,
        data_dir,
        look_back_days=7,
        parameters=ReportParameters(aggregate_by="HASH"),
    )
    assert rows_of(runs_df, "report_rows", "executions") == [(1, 2)]
    with pytest.raises(ValueError, match="takes a look-back"):
        requested_report_runs(
            spark, data_dir, parameters=ReportParameters(begin_time="MIN")
        )


def test_schedule_executes_only_due_unfinished_runs_and_can_rerun_one_date(
    spark, tmp_path
):
    mondays = [date(2024, 3, day) for day in (11, 18, 25)]
    log_rows = [logged(datetime(2024, 3, day)) for day in (9, 18, 20, 24)]
    feeds = make_feeds(spark, log_rows)
    output_dir = str(tmp_path)

    with stopped_before_publishing("reports", after=1):
        run_schedule(feeds, output_dir, runs_per_commit=1)
    initial_paths = StoredTable(spark, f"{output_dir}/reports").paths()
    resumed = run_schedule(feeds, output_dir, now=datetime(2024, 3, 25, 1, 59))
    assert list(resumed.progress["runs"]) == ["2024-03-11", "2024-03-18"]

    rerun = run_schedule(feeds, output_dir, repeat=[mondays[1]])
    assert rows_of(rerun.read(), "run_date", "executions") == list(
        zip(mondays, [1, 1, 1])
    )
    assert rerun.paths(mondays[:1]) == initial_paths
    assert rerun.paths(mondays[1:2]) != resumed.paths(mondays[1:2])


def test_schedule_with_late_data_in_any_feed_matches_full_recompute(spark, tmp_path):
    log_rows = [
        logged(
            datetime(2024, 3, day), network_message_id=day, statement_execution_id=day
        )
        for day in (2, 9, 16, 23)
    ]
    unaffected_paths = run_schedule(make_feeds(spark, log_rows), str(tmp_path)).paths(
        ["2024-03-04"]
    )
    complete_feeds = make_feeds(
        spark,
        [*log_rows, logged(datetime(2024, 3, 10))],
        [make_timing(16)],
        [sample(23, "a", 1, 5)],
    )

    updated = run_schedule(complete_feeds, str(tmp_path))
    assert rows_of(updated.read()) == rows_of(
        run_schedule(complete_feeds, str(tmp_path / "fresh")).read()
    )
    assert updated.paths(["2024-03-04"]) == unaffected_paths


def test_longer_look_back_closes_window_gap_and_allows_overlap(spark, tmp_path):
    feeds = make_feeds(spark, [logged(datetime(2024, 3, day)) for day in (10, 11, 13)])
    for days, executions in [(2, [2]), (7, [2, 2]), (8, [2, 3])]:
        by_hash = ReportParameters(aggregate_by="HASH")
        reports = run_schedule(
            feeds, str(tmp_path), look_back_days=days, parameters=by_hash
        )
        assert [
            count for _, count in rows_of(reports.read(), "run_date", "executions")
        ] == executions


def test_archive_quarantines_with_reason_and_rerun_overwrites_only_its_partitions(
    spark, tmp_path
):
    valid_row = logged(at(days=1), host=None, cpu_time=-1)
    log_rows = [
        logged(),
        logged(duration_microsec=-1),
        valid_row,
        valid_row,
        logged(at(days=1), collected_at=NOON),
    ]
    archive_feeds(
        make_feeds(
            spark, log_rows, [make_timing(1, host=None)], [sample(1, "a", 1, None)]
        ),
        str(tmp_path),
    )
    quarantine_dir = tmp_path / "quarantine" / "statement_log"
    assert read_stored_rows(spark, quarantine_dir, "reason") == [
        ("collected before its start",),
        ("negative duration",),
    ]

    counts_df = archive_feed(
        "statement_log", make_log(spark, logged(host="corrected")), str(tmp_path)
    )
    assert rows_of(counts_df) == [("statement_log", WEDNESDAY, 1, 0)]
    assert read_stored_rows(spark, quarantine_dir, "log_date") == [(THURSDAY,)]
    archived_rows = read_stored_rows(
        spark, tmp_path / "archive" / "statement_log", *TABLES["statement_log"]
    )
    assert_same_rows(
        archived_rows,
        [row.values() for row in (logged(host="corrected"), valid_row, valid_row)],
    )


def test_archived_report_matches_main_report_with_quarantined_and_new_rows(
    spark, tmp_path
):
    log_rows = [logged(), logged(duration_microsec=-1, host="db2")]
    first_batch = {"statement_log": log_rows, "network_io": [], "location_stats": []}
    later_batch = {
        "statement_log": [logged(collected_at=at(hours=-1))],
        "network_io": [make_timing(0, collected_at=at(weeks=9))],
    }
    data_dir = add_files(tmp_path / "data", **first_batch)
    monitoring_archive(spark, data_dir, str(tmp_path))
    for batch in ({}, later_batch, first_batch):
        add_files(tmp_path / "data", **batch)
        report_df = archived_report(spark, data_dir, str(tmp_path))
        assert rows_of(report_df) == rows_of(
            expensive_statement_report(spark, data_dir)
        )


def test_ingest_loads_same_named_dumps_and_only_appended_lines_on_rerun(
    spark, tmp_path
):
    def ingest(folder, *hosts):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "dump.txt").write_text(
            "".join(f"{dump_line(logged(host=host))}\n" for host in hosts)
        )
        return rows_of(
            export_ingest(spark, "unused", str(tmp_path), str(tmp_path / folder)),
            "host",
            "line_id",
        )

    initial_rows = ingest("one folder", "a", "a")
    ingest("other", "b")
    final_rows = ingest("one folder", "a", "a", "c")
    assert [host for host, _ in final_rows] == ["a", "a", "b", "c"]
    assert len({line_id for _, line_id in final_rows}) == 4
    assert final_rows[:2] == initial_rows


def test_dump_ingestion_is_idempotent(spark, tmp_path):
    line = dump_line(logged())
    first_dump = [
        (1, "a.txt", line),
        (2, "a.txt", line),
        (3, "a.txt", "2 rows selected"),
    ]
    with stopped_before_publishing("accepted"):
        ingest_dumps(make_df(spark, "statement_export", first_dump), str(tmp_path))
    ingest_dumps(make_df(spark, "statement_export", first_dump), str(tmp_path))
    all_dumps_df = make_df(
        spark,
        "statement_export",
        [*first_dump, (4, "b.txt", dump_line(logged(at(days=1))))],
    )
    accepted, quarantine = ingest_dumps(all_dumps_df, str(tmp_path))

    assert rows_of(accepted.read(), "line_id", "log_date") == [
        (1, WEDNESDAY),
        (2, WEDNESDAY),
        (4, THURSDAY),
    ]
    assert rows_of(quarantine.read()) == [
        (3, "a.txt", "2 rows selected", "too few fields")
    ]


def test_backfill_inserts_missing_entries_once_and_log_takes_precedence(
    spark, tmp_path
):
    existing_row = logged(host=None)
    missing_row = logged(connection_id=2)
    raw_lines = [
        dump_line({**existing_row, "parameters": "dumped"}),
        dump_line(missing_row),
        dump_line(missing_row),
        "cut",
    ]
    lines_df = make_df(
        spark,
        "statement_export",
        [(line_id, "a.txt", text) for line_id, text in enumerate(raw_lines)],
    )
    update_history(
        FeedFiles(spark, add_files(tmp_path / "data", statement_log=[existing_row])),
        str(tmp_path),
    )

    assert rows_of(backfill_history(lines_df, str(tmp_path))) == [
        (WEDNESDAY, 1, 1, 1, 2)
    ]
    assert rows_of(backfill_history(lines_df, str(tmp_path))) == [
        (WEDNESDAY, 2, 0, 2, 2)
    ]
    assert read_stored_rows(spark, tmp_path / "quarantine", "raw_line") == [("cut",)]

    late_row = {**missing_row, "parameters": "logged", "collected_at": at(days=3)}
    history = update_history(
        FeedFiles(spark, add_files(tmp_path / "data", statement_log=[late_row])),
        str(tmp_path),
    )
    assert rows_of(history.read(), "connection_id", "parameters", "copies") == [
        (1, "", 1),
        (2, "logged", 1),
    ]
