"""Tests that incremental tables match a full recompute regardless of how the log files arrive."""

import os

import pyarrow.parquet as pq
import pytest

from querytoll.jobs.daily_summary import daily_summary_upsert, update_daily_summary
from querytoll.jobs.history import history_merge, update_history
from querytoll.jobs.loads import FeedFiles
from querytoll.plain_sql import plain_sql
from querytoll.sources.stored import StoredTable
from tests.building import NOON, add_files, at, make_log, logged
from tests.comparing import assert_matches_sql, rows_of
from tests.stopping import stopped_before_publishing

# One entry collected on three days, and another that appears only in the last load.
LOADS = [
    [logged(host=None, duration_microsec=9), logged(host=None, duration_microsec=9)],
    [logged(host=None, duration_microsec=8, collected_at=at(days=1))],
    [
        logged(
            host=None,
            duration_microsec=3,
            collected_at=at(days=2),
            parameters="latest and longest",
        ),
        logged(host=None, duration_microsec=2, collected_at=at(days=2), error_code=1),
        logged(at(days=1), collected_at=at(days=2)),
    ],
]


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 0, 2, 1)])
def test_history_is_unaffected_by_load_order_or_redelivery(spark, tmp_path, order):
    for load_index in order:
        log_files = FeedFiles(
            spark, add_files(tmp_path / "data", statement_log=LOADS[load_index])
        )
        history = update_history(log_files, str(tmp_path))
    assert rows_of(
        history.read(),
        "start_time",
        "copies",
        "first_collected",
        "collected_at",
        "parameters",
    ) == [
        (NOON, 5, at(minutes=5), at(days=2), "latest and longest"),
        (at(days=1), 1, at(days=2), at(days=2), ""),
    ]


def test_daily_summary_resumes_after_last_load_and_preserves_other_partitions(
    spark, tmp_path
):
    rows = [logged(at(days=-1)), *(row for load in LOADS for row in load)]
    log_files = FeedFiles(spark, add_files(tmp_path / "data", statement_log=rows))
    with stopped_before_publishing("summary", after=2):
        update_daily_summary(log_files, str(tmp_path), loads_per_commit=1)
    partial_summary = StoredTable(spark, str(tmp_path / "summary"))
    assert rows_of(partial_summary.read(), "executions") == [(1,), (2,)]

    add_files(tmp_path / "data", statement_log=[logged()])
    update_daily_summary(log_files, str(tmp_path))
    summary_df = update_daily_summary(log_files, str(tmp_path))
    assert_matches_sql(
        summary_df, plain_sql("daily_summary_upsert"), log_files.data_dir
    )
    assert StoredTable(spark, str(tmp_path / "summary")).paths(
        ["2024-04-02"]
    ) == partial_summary.paths(["2024-04-02"])


@pytest.mark.parametrize("job", [history_merge, daily_summary_upsert])
def test_staggered_host_loads_with_split_polls_match_full_recompute(
    spark, sample_dir, tmp_path, job
):
    log_rows = (
        pq.read_table(f"{sample_dir('sf0.01')}/statement_log.parquet")
        .sort_by("host")
        .to_pylist()
    )
    chunk_size = len(log_rows) // 3 + 1
    for start in range(0, len(log_rows), chunk_size):
        for offset in (0, 1):
            data_dir = add_files(
                tmp_path / "data",
                statement_log=log_rows[start : start + chunk_size][offset::2],
            )
            result_df = job(spark, data_dir, str(tmp_path))
    assert_matches_sql(result_df, plain_sql(job.__name__), sample_dir("sf0.01"))


def test_counts_rows_from_same_and_earlier_polls_and_skips_processed_files(
    spark, tmp_path
):
    add_files(tmp_path, statement_log=[])
    data_dir = add_files(tmp_path, statement_log=[logged()])
    daily_summary_upsert(spark, data_dir, data_dir)
    # Corrupt the processed file, preserving its size and mtime, so that any attempt to reread it fails.
    processed_file = tmp_path / "statement_log.parquet" / "part-001.parquet"
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    add_files(
        tmp_path,
        statement_log=[
            logged(host="db2"),
            logged(host="db3", collected_at=at(minutes=1)),
        ],
    )
    assert rows_of(daily_summary_upsert(spark, data_dir, data_dir), "executions") == [
        (3,)
    ]


def test_summary_replaces_rewritten_loads_and_retains_expired_loads(spark, tmp_path):
    def overwrite_log_and_summarize(*rows):
        make_log(spark, *rows).coalesce(1).write.parquet(
            str(tmp_path / "statement_log.parquet"), mode="overwrite"
        )
        return rows_of(
            daily_summary_upsert(spark, str(tmp_path), str(tmp_path)), "executions"
        )

    assert (
        overwrite_log_and_summarize(logged())
        == overwrite_log_and_summarize(logged())
        == [(1,)]
    )
    assert overwrite_log_and_summarize(logged(), logged(host="db2")) == [(2,)]
    assert overwrite_log_and_summarize(logged(collected_at=at(weeks=5))) == [(3,)]
