"""Data retention: retained rows, file cleanup, crash recovery and idempotency."""

from datetime import datetime

import pytest

from querytoll.jobs.retention import history_retention, open_store
from querytoll.plain_sql import plain_sql
from querytoll.plans.parameters import DEFAULT_CLOCK, ReportParameters
from querytoll.plans.report import build_report
from querytoll.sources.tables import Feeds
from tests.building import add_files, logged, sample, make_timing
from tests.comparing import assert_matches_sql, rows_of
from tests.stopping import stopped_before_publishing

CUTOFF = datetime(2024, 3, 22)
OLD = datetime(2024, 3, 21, 23, 59, 59, 999999)


@pytest.fixture
def data_dir(tmp_path):
    """Write data where ID 1 has only an expired log row, 2 also has one at the cutoff, and 3 and 4 have none."""
    start_times_and_ids = [(OLD, 1), (OLD, 2), (CUTOFF, 2), (CUTOFF, 0)]
    return add_files(
        tmp_path / "data",
        statement_log=[
            logged(start, network_message_id=key, statement_execution_id=key)
            for start, key in start_times_and_ids
        ],
        network_io=[
            make_timing(1),
            make_timing(3),
            *(make_timing(key, collected_at=OLD) for key in (2, 2, 4)),
            make_timing(1, host=None),
        ],
        location_stats=[
            sample(1, "a", 1, 5),
            *({**sample(key, "a", 1, 5), "collected_at": OLD} for key in (0, 2)),
        ],
    )


def test_timings_and_samples_expire_with_their_log_rows_without_changing_reports(
    spark, data_dir, tmp_path
):
    history_retention(spark, data_dir, str(tmp_path))
    retained_feeds = Feeds(
        *(table.read() for table in open_store(spark, str(tmp_path)).values())
    )
    assert rows_of(retained_feeds.network, "message_id", "host") == [
        (1, None),
        (2, "db1"),
        (2, "db1"),
        (3, "db1"),
    ]
    assert rows_of(retained_feeds.locations, "statement_execution_id") == [(2,)]
    assert not list(tmp_path.glob("store/statement_log/data/*/log_date=2024-03-21"))

    parameters = ReportParameters("2024/03/22 00:00:00", "MAX")
    before_df, after_df = (
        build_report(feeds, parameters, DEFAULT_CLOCK)
        for feeds in (Feeds.read(spark, data_dir), retained_feeds)
    )
    assert rows_of(after_df) == rows_of(before_df)


@pytest.mark.parametrize(
    ("table", "after"), [("network_io", 1), ("statement_log", 1), ("expired", 0)]
)
def test_retention_recovers_from_crash_and_is_idempotent(
    spark, data_dir, tmp_path, table, after
):
    with stopped_before_publishing(table, after):
        history_retention(spark, data_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            history_retention(spark, data_dir, str(tmp_path)),
            plain_sql("history_retention"),
            data_dir,
        )
