"""Test analysis boundary cases on small synthetic inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest

from querytoll.catalog import all_queries
from querytoll.functions.counters import GIB
from querytoll.sources.schemas import TABLES
from tests.building import NOON, add_files, at, logged, sample, make_timing
from tests.comparing import assert_same_rows, rows_of

TODAY, TOMORROW = NOON.date(), at(days=1).date()
HOSTS = [
    ("db1", "A", "Europe/Berlin"),
    ("db2", "A", "America/New_York"),
    ("db3", "B", "+02:00"),
]


def make_row_with_duration(seconds, start=NOON, **overrides):
    return logged(start, duration_microsec=round(seconds * 10**6), **overrides)


@pytest.fixture
def check(spark, tmp_path):
    def run_and_compare(query_name, log, expected, **tables):
        all_tables = {
            **dict.fromkeys(TABLES, ()),
            "statement_log": log,
            "system_hosts": HOSTS,
            **tables,
        }
        data_dir = add_files(tmp_path, **all_tables)
        assert_same_rows(rows_of(all_queries()[query_name](spark, data_dir)), expected)

    return run_and_compare


def test_coverage_window_bounds_are_inclusive(check):
    start = datetime(2024, 4, 3)
    end = datetime(2024, 4, 5)
    log = [
        logged(start),
        logged(start),
        logged(end),
        logged(end.replace(microsecond=1)),
    ]
    expected = [
        ("statement_log", 4, 3, start, end, 2, True),
        ("network_io", 1, 0, None, None, 0, False),
        ("location_stats", 0, 0, None, None, 0, False),
    ]
    check(
        "input_coverage",
        log,
        expected,
        network_io=[make_timing(1, collected_at=at(days=-1))],
    )


def test_counter_limit_is_inclusive_for_cpu_and_records_but_exclusive_for_memory(check):
    limit = 10**6 * GIB
    log = [
        logged(host=None, cpu_time=limit, records=10**11, memory_size=limit),
        logged(
            host=None,
            cpu_time=limit + 1,
            records=None,
            memory_size=-1,
            operation="FETCH",
        ),
    ]
    expected = [
        (None, "cpu_time", 0, 0, 1, 1, limit),
        (None, "records", 1, 0, 0, 1, 10**11),
    ]
    check("counter_audit", log, [*expected, (None, "memory_size", 0, 1, 1, 0, None)])


def test_empty_string_is_not_treated_as_null_and_zero_daily_total_has_null_share(check):
    log = [
        make_row_with_duration(1, host=""),
        make_row_with_duration(3, host=None, db_user=None),
        make_row_with_duration(9, operation="OPEN"),
        make_row_with_duration(0, at(days=1)),
    ]
    expected = [
        (TODAY, "", 1, 1000.0, 0.25),
        (TODAY, "host,db_user", 1, 3000.0, 0.75),
        (TOMORROW, "", 1, 0.0, None),
    ]
    check("hidden_work_audit", log, expected)


def test_duplicate_timings_cause_join_fan_out_and_null_host_is_unmatched(check):
    log = [make_row_with_duration(2, network_message_id=1)] * 2 + [
        logged(network_message_id=2),
        logged(host=None),
    ]
    timings = [make_timing(1)] * 3 + [make_timing(9), make_timing(0, host=None)]
    expected = [
        ("db1", 30003, 3, 1, 2, 4, 8000.0, 4, 1),
        (None, 30003, 1, 1, 0, 0, 0.0, 1, 1),
    ]
    check("network_match_audit", log, expected, network_io=timings)


def test_entry_is_late_only_if_first_collected_after_2am(check):
    collections = [
        (1, at(seconds=-1)),
        (1, at(days=3)),
        (2, at(hours=14)),
        (3, at(hours=14, seconds=0.5)),
        (4, NOON),
    ]
    log = [
        logged(connection_id=connection_id, collected_at=timestamp)
        for connection_id, timestamp in collections
    ]
    check("collection_lag", log, [(TODAY, "db1", 4, 1, 1, 0.0, 50400.5)])


def test_schedule_covers_saturday_to_start_of_monday_inclusive(check):
    log = [
        make_row_with_duration(1, datetime(2024, 3, 30)),
        make_row_with_duration(2, datetime(2024, 4, 1)),
        make_row_with_duration(4, datetime(2024, 4, 1, 0, 0, 0, 1)),
    ]
    log += [
        make_row_with_duration(
            8, datetime(2024, 3, 29, 23, 59, 59), statement_hash="h2"
        ),
        make_row_with_duration(16, app_user=None),
    ]
    check(
        "schedule_blind_spots",
        log,
        [("h1", 2, 1, 3000.0, 4000.0, False), ("h2", 0, 1, 0.0, 8000.0, True)],
    )


def test_bind_set_requires_three_rows_and_ties_break_lexicographically(check):
    durations_by_binds = {
        "b": (4, 4, 4),
        "B": (1, 2, 9),
        "fast": (1, 1, 1),
        "rare": (99, 99, 0),
        "": (99, 99, 99),
    }
    log = [
        make_row_with_duration(seconds, parameters=binds)
        for binds, durations in durations_by_binds.items()
        for seconds in durations
    ]
    log += [make_row_with_duration(1, statement_hash="h2", parameters="a")] * 3
    check("bind_sensitivity", log, [("h1", 3, "B", 4000.0, 1000.0, 4.0)])


def test_adjacent_executions_do_not_overlap_and_previous_day_carryover_counts(check):
    spans = [
        (60, NOON),
        (60, at(minutes=1)),
        (7200, at(hours=11)),
        (1, at(hours=12)),
        (1, at(hours=12.5)),
    ]
    log = [
        make_row_with_duration(*span, connection_id=i) for i, span in enumerate(spans)
    ] + [make_row_with_duration(5, connection_id=0)]
    check(
        "peak_concurrency",
        log,
        [("db1", TODAY, 3, 1, NOON), ("db1", TOMORROW, 2, 2, at(hours=12))],
    )


def test_peak_memory_sums_valid_peaks_of_overlapping_executions(check):
    sizes = [
        (0, 2 * GIB),
        (0, GIB),
        (5, 3 * GIB),
        (6, 10**6 * GIB),
        (7, -GIB),
        (8, None),
        (10, GIB),
    ]
    log = [
        make_row_with_duration(10, at(seconds=start), memory_size=size)
        for start, size in sizes
    ]
    check("peak_memory_demand", log, [("db1", TODAY, 6, 5.0, at(seconds=5))])


def test_execution_ending_on_boundary_is_excluded_from_next_slice(check):
    log = [
        make_row_with_duration(1200, at(minutes=10)),
        make_row_with_duration(60, at(minutes=10)),
        make_row_with_duration(150, connection_id=2),
    ]
    check(
        "busy_time_slices",
        log,
        [("db1", NOON, 2, 450_000.0, 0.5), ("db1", at(minutes=15), 1, 900_000.0, 1.0)],
    )


def test_outlier_requires_twenty_rows_and_duration_over_ten_times_lower_median(check):
    log = (
        [make_row_with_duration(1)] * 10
        + [make_row_with_duration(2)] * 7
        + [make_row_with_duration(10)]
        + [make_row_with_duration(10.5)] * 2
    )
    log += [make_row_with_duration(1, statement_hash="h2")] * 18 + [
        make_row_with_duration(99, statement_hash="h2"),
        make_row_with_duration(0, statement_hash="h2"),
    ]
    check(
        "slow_outliers",
        log,
        [(NOON, "db1", 1, "h1", "", 10_500_000, 1_000_000, 10.5)] * 2,
    )


def test_steps_are_deduplicated_and_require_matching_total_row(check):
    rows = [
        (1, "CALL", 9),
        (1, "FETCH", 2),
        (1, "FETCH", 2),
        (1, "FETCH", 3),
        (1, "OPEN", 1),
    ]
    rows += [
        (2, "EXECUTE", 50),
        (3, "COMPILE", 50),
        (0, "EXECUTE", 50),
        (0, "COMPILE", 50),
    ]
    log = [
        make_row_with_duration(
            seconds, statement_execution_id=execution_id, operation=operation
        )
        for execution_id, operation, seconds in rows
    ]
    check("step_breakdown", log, [("h1", 1, 9000.0, 0.0, 5000.0, 1000.0)])


def test_lock_wait_is_attributed_first_and_takes_precedence_over_cpu_on_tie(check):
    log = [
        make_row_with_duration(4, lock_wait_duration=2_000_000, cpu_time=9_000_000),
        make_row_with_duration(1, lock_wait_duration=None, cpu_time=-1),
    ]
    check("wait_profile", log, [("h1", 2, 5000.0, 2000.0, 2000.0, 1000.0, "locks")])


def test_system_share_includes_statements_outside_top_ten_and_ties_break_by_hash(check):
    log = [make_row_with_duration(1, statement_hash=name) for name in "abcdefghijk"] + [
        make_row_with_duration(9, statement_hash="k", host="db2")
    ]
    log += [
        make_row_with_duration(1, host=None),
        make_row_with_duration(-1, host="unknown"),
    ]
    expected = [
        ("A", name, 1, 1000.0, 0.05, rank) for rank, name in enumerate("abcdefghi", 2)
    ]
    check(
        "fleet_top_statements",
        log,
        [("A", "k", 2, 10_000.0, 0.5, 1), *expected, (None, "h1", 2, 0.0, None, 1)],
    )


def test_nonexistent_and_ambiguous_times_use_offset_before_dst_transition(check):
    nonexistent = datetime(2024, 3, 31, 2, 30)
    after_gap = datetime(2024, 3, 31, 3)
    ambiguous = datetime(2023, 10, 29, 2, 30)
    log = [
        logged(nonexistent),
        logged(after_gap),
        logged(datetime(2024, 3, 30, 21), host="db2"),
    ]
    log += [logged(ambiguous), logged(host="db3")]
    expected = [
        ("A", datetime(2024, 3, 31, 1), 3, 3000.0),
        ("A", datetime(2023, 10, 29), 1, 1000.0),
    ]
    check("fleet_utc_timeline", log, expected)


def test_conflicting_statuses_start_outage_and_last_outage_can_be_open_ended(check):
    status_checks = [(0, "YES"), (0, "NO"), (5, None), (10, "YES"), (20, "yes")]
    status_rows = [
        ("A", at(minutes=minutes), status) for minutes, status in status_checks
    ]
    log = [logged(at(hours=-1), error_code=-1), logged(at(minutes=-1)), logged(NOON)]
    log += [logged(at(minutes=-1), host="db3")]
    expected = [
        ("A", NOON, at(minutes=10), 2, 2, 1),
        ("A", at(minutes=20), None, 1, 2, 0),
    ]
    check("outage_impact", log, expected, database_status=status_rows)


def test_remote_memory_sums_per_port_peaks_under_min_origin_host(check):
    log = [logged(statement_execution_id=1, host=host) for host in ("db2", "db1", None)]
    peaks = [
        (1, 1, GIB),
        (1, 1, 2 * GIB),
        (1, 2, 3 * GIB),
        (1, 3, -1),
        (2, 1, 0),
        (0, 1, GIB),
    ]
    samples = [
        sample(execution_id, "far", port, size) for execution_id, port, size in peaks
    ]
    expected = [("db1", "far", 1, 5.0, 3.0), (None, "far", 1, 0.0, 0.0)]
    check("remote_memory_matrix", log, expected, location_stats=samples)


def test_rollup_scope_distinguishes_null_host_from_subtotal(check):
    db1_metrics = (1, 1000.0, 500.0, 1)
    null_host_metrics = (1, 2000.0, 0.0, 1)
    expected = [
        *(
            ("service", "A", "db1", 30003, *db1_metrics),
            ("service", None, None, 30003, *null_host_metrics),
        ),
        *(
            ("host", "A", "db1", None, *db1_metrics),
            ("host", None, None, None, *null_host_metrics),
        ),
        *(
            ("system", "A", None, None, *db1_metrics),
            ("system", None, None, None, *null_host_metrics),
        ),
        ("all", None, None, None, 2, 3000.0, 500.0, 1),
    ]
    check(
        "cost_rollup",
        [make_row_with_duration(1), make_row_with_duration(2, host=None, cpu_time=-5)],
        expected,
    )


def test_rollup_returns_grand_total_for_log_without_executions(check):
    check(
        "cost_rollup",
        [logged(operation="FETCH")],
        [("all", None, None, None, 0, None, None, 0)],
    )


def test_previous_rank_uses_prior_calendar_day_and_can_exceed_ten(check):
    log = [make_row_with_duration(1, statement_hash=name) for name in "abcdefghijk"]
    log += [
        make_row_with_duration(1, at(days=days), statement_hash="k") for days in (1, 3)
    ]
    expected = [
        (TODAY, name, 1, 1000.0, rank, None)
        for rank, name in enumerate("abcdefghij", 1)
    ]
    expected += [
        (TOMORROW, "k", 1, 1000.0, 1, 11),
        (date(2024, 4, 6), "k", 1, 1000.0, 1, None),
    ]
    check("daily_top_statements", log, expected)


def test_regression_thresholds_are_inclusive_at_double_and_half_duration(check):
    sunday = datetime(2024, 3, 31, 23, 59, 59)
    monday = datetime(2024, 4, 1)
    log = [
        make_row_with_duration(2, sunday, statement_hash=name)
        for name in ("slower", "faster", "steady", "gone")
    ]
    current_durations = {"slower": 4, "faster": 1, "steady": 3.999}
    log += [
        make_row_with_duration(seconds, monday, statement_hash=name)
        for name, seconds in {**current_durations, "new": 1}.items()
    ]
    expected = [
        (name, 1, 1, seconds * 1000.0, 2000.0, name)
        for name, seconds in current_durations.items()
    ]
    expected += [
        ("gone", 0, 1, None, 2000.0, "gone"),
        ("new", 1, 0, 1000.0, None, "new"),
    ]
    check("weekly_regressions", log, [(monday.date(), *row) for row in expected])


def test_change_point_ties_break_by_earliest_date(check):
    log = [
        make_row_with_duration(seconds, at(days=day))
        for day, seconds in enumerate([1, 4, 16])
    ]
    log += [make_row_with_duration(1, statement_hash="one day")] * 2
    check("cost_change_points", log, [("h1", TOMORROW, 1, 2, 1000.0, 8000.0)])


def test_cyclic_lineage_counts_each_upstream_table_once(check):
    duration_by_sql = {
        "insert into a select * from raw join b on 1 = 1 -- from comment": 1,
        "update b set x = (select 1 from a join b)": 2,
        'with q as (select 1 from b) insert into "c" select 1': 4,
        "insert into alone values ('from x')": 8,
        "select 1 from update nothing": 16,
    }
    log = [
        make_row_with_duration(seconds, operation="INSERT", statement_string=sql)
        for sql, seconds in duration_by_sql.items()
    ]
    expected = [
        ("A", 1, 1000.0, 2, 2, 1, 1, 3000.0),
        ("B", 1, 2000.0, 1, 2, 1, 2, 3000.0),
        ("C", 1, 4000.0, 1, 3, 1, 3, 7000.0),
        ("ALONE", 1, 8000.0, 0, 0, 0, 0, 8000.0),
    ]
    check(
        "table_lineage",
        [*log, logged(statement_string="insert into raw select 1 from z")],
        expected,
    )
