"""Per-system report calls: fixed output path, run log and notification. Systems and logins are fictitious."""

from datetime import datetime

import pytest

from querytoll.jobs.system_call import publish_system_report, system_report_call
from querytoll.plain_sql import plain_sql
from querytoll.plans.parameters import Clock, ReportParameters
from querytoll.plans.report import NUMBERED_COLUMNS, REPORT_COLUMNS
from querytoll.sources.stored import StoredTable
from tests.building import NOON, add_files, at, logged
from tests.comparing import assert_matches_sql, rows_of
from tests.stopping import stopped_before_publishing


@pytest.fixture
def call(spark, tmp_path):
    data_dir = add_files(
        tmp_path / "data",
        statement_log=[
            logged(at(days=-1)),
            logged(datetime(2024, 3, 27)),
            logged(at(days=-1), host="db2"),
        ],
        network_io=[],
        location_stats=[],
        system_hosts=[("db1", "UP", "UTC"), ("db2", "OTHER", "UTC")],
        database_status=[
            ("UP", NOON, "YES"),
            ("IDLE", NOON, "YES"),
            *(("UP", at(hours=1), status) for status in ("YES", None)),
        ],
    )

    def publish_report(system, now=NOON, **options):
        return publish_system_report(
            spark, data_dir, str(tmp_path), system, "ann", Clock(now), **options
        )

    return publish_report


def test_overwrites_system_report_only_on_success(spark, tmp_path, call):
    report_path = f"{tmp_path}/reports/UP/latest"
    assert rows_of(call("up"), "row_num", "report_path", "host") == [
        (0, report_path, None),
        (1, None, "db1"),
    ]
    assert call("up", look_back_days=7).count() == 3
    assert rows_of(call("up", now=at(hours=1)), "outcome", "report_path") == [
        ("error", None)
    ]
    with stopped_before_publishing("latest"):
        call("up")
    with pytest.raises(ValueError, match="end_time"):
        call("up", parameters=ReportParameters(end_time="soon"))

    assert spark.read.csv(report_path).count() == 2
    notifications = rows_of(
        StoredTable(spark, str(tmp_path / "outbox")).read(), "outcome", "run_log"
    )
    outcomes = [(outcome, "\nError::" in log) for outcome, log in notifications]
    assert outcomes == [("error", True)] * 3 + [("success", False)] * 2
    assert sorted(log for _, log in notifications) == sorted(
        file.read_text() for file in tmp_path.glob("logs/*.log")
    )
    assert any(
        "system UP" in log and "7 days" in log and report_path in log
        for _, log in notifications
    )


def test_returns_empty_report_for_idle_system_and_error_for_unknown_system(call):
    assert rows_of(call("IDLE"), "outcome", "row_num") == [("success", 0)]
    assert rows_of(call("../nowhere"), "outcome", "row_num") == [("error", 0)]


@pytest.mark.parametrize(("system", "days"), [("", 2), ("..", 2), ("UP", -1)])
def test_rejects_invalid_arguments(call, system, days):
    with pytest.raises(ValueError, match="needs a system|look-back"):
        call(system, look_back_days=days)


def test_predefined_calls_publish_weekly_report_for_each_available_system(
    spark, sample_dir
):
    result_df = system_report_call(spark, sample_dir("sf0.01"))
    assert result_df.columns == [
        "system_id",
        "outcome",
        "row_num",
        "report_path",
        "run_log",
        *REPORT_COLUMNS,
    ]
    assert rows_of(result_df.filter("row_num = 0"), "system_id", "outcome") == [
        ("KV1", "success"),
        ("WJ5", "error"),
    ]
    weekly_log_sql = """
        SELECT * FROM statement_log SEMI JOIN (SELECT host FROM system_hosts WHERE system_id = 'KV1') USING (host)
        WHERE start_time BETWEEN TIMESTAMP '2024-03-29' AND TIMESTAMP '2024-04-05'"""
    expected_sql = f"WITH statement_log AS ({weekly_log_sql}) SELECT * FROM (\n{plain_sql('printed_log')})"
    assert_matches_sql(
        result_df.filter("row_num > 0").select(*NUMBERED_COLUMNS),
        expected_sql,
        sample_dir("sf0.01"),
    )
