"""Compare sketch-based and sample-based estimates with exact values."""

import math
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from querytoll.analysis.durations import approx_duration_percentiles
from querytoll.functions.operations import TOTAL_OPERATIONS
from querytoll.jobs.activity import (
    DISTINCT_COUNT_COLUMNS,
    approx_distinct_activity,
    estimate_activity,
    store_daily_sketches,
)
from querytoll.jobs.thinning import thinned_history
from querytoll.sources.stored import StoredTable
from tests.awkward import make_edge_case_tables
from tests.building import add_files, at, make_log, logged
from tests.comparing import rows_of


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.01")
    duplicate_rows = [logged(duration_microsec=2_000_000)] * 3000
    distinct_rows = [
        logged(duration_microsec=i * 7919 % 20_011, connection_id=i)
        for i in range(20_000)
    ]
    null_key_rows = [
        logged(
            at(days=30),
            host=None,
            statement_hash=None,
            app_user=None,
            duration_microsec=1,
        )
    ]
    log = (
        make_edge_case_tables()["statement_log"]
        + duplicate_rows
        + distinct_rows
        + null_key_rows
    )
    return add_files(tmp_path_factory.mktemp("estimates"), statement_log=log)


@pytest.fixture(scope="module")
def rows_by_date(data_dir):
    grouped_rows = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/statement_log.parquet").to_pylist():
        grouped_rows[row["start_time"].date()].append(row)
    return dict(grouped_rows)


def test_approx_percentile_rank_error_is_within_tolerance(
    spark, data_dir, rows_by_date
):
    groups = defaultdict(list)
    for day, rows in rows_by_date.items():
        for row in rows:
            if row["operation"] in TOTAL_OPERATIONS:
                groups[day, row["host"]].append(row["duration_microsec"])

    for day, host, count, *estimates in rows_of(
        approx_duration_percentiles(spark, data_dir)
    ):
        durations = sorted(groups.pop((day, host)))
        assert count == len(durations)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count) + 1
            assert estimate in durations[max(min_rank - 1, 0) : max_rank]
    assert not groups


def test_distinct_counts_are_within_five_percent(spark, data_dir, rows_by_date):
    def count_distinct(rows):
        key_sets = (
            {tuple(row[column] for column in columns) for row in rows}
            for columns in DISTINCT_COUNT_COLUMNS.values()
        )
        return [sum(None not in key for key in key_set) for key_set in key_sets]

    actual = rows_of(approx_distinct_activity(spark, data_dir))
    assert {day: count for day, count, *_ in actual} == {
        day: len(rows) for day, rows in rows_by_date.items()
    }
    for day, _, *estimates in actual:
        week_rows = [
            row
            for days_ago in range(7)
            for row in rows_by_date.get(day - timedelta(days_ago), [])
        ]
        for estimate, exact in zip(
            estimates,
            count_distinct(rows_by_date[day]) + count_distinct(week_rows),
            strict=True,
        ):
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_stored_sketches_support_longer_windows_without_rereading_log(spark, tmp_path):
    for days, users in [(0, "ab"), (20, "bc")]:
        log_df = make_log(
            spark, *(logged(at(days=days), app_user=user) for user in users)
        )
        sketches = store_daily_sketches(log_df, str(tmp_path))
    assert rows_of(
        estimate_activity(sketches.read(), days=30), "app_users", "app_users_30d"
    ) == [(2, 2), (2, 3)]


def test_downsampled_log_retains_slow_rows_and_estimates_totals(
    spark, data_dir, rows_by_date, tmp_path
):
    daily_summaries = thinned_history(spark, data_dir, str(tmp_path)).collect()
    assert {summary.log_date for summary in daily_summaries} == set(rows_by_date)
    for summary in daily_summaries:
        rows = [
            row
            for row in rows_by_date[summary.log_date]
            if row["operation"] in TOTAL_OPERATIONS
        ]
        durations = [
            row["duration_microsec"] for row in rows if row["duration_microsec"] > 0
        ]
        inclusion_probs = [min(1, duration / 10**7) for duration in durations]
        margin = 6 * math.sqrt(sum(prob * (1 - prob) for prob in inclusion_probs)) + 2
        assert (summary.executions, summary.certain_rows) == (
            len(inclusion_probs),
            inclusion_probs.count(1),
        )
        assert summary.elapsed_ms == sum(durations) / 1000
        assert abs(summary.kept_rows - sum(inclusion_probs)) <= margin
        assert abs(summary.estimated_ms - summary.elapsed_ms) <= 10_000 * margin

    sampled_rows = rows_of(
        StoredTable(spark, str(tmp_path / "thinned")).read(),
        "duration_microsec",
        "weight",
    )
    assert all(weight == max(1, 10**7 / duration) for duration, weight in sampled_rows)
    assert sum(weight == 1 for _, weight in sampled_rows) == sum(
        summary.certain_rows for summary in daily_summaries
    )
