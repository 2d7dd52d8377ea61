"""Tests that the history jobs limit shuffle volume on large logs without changing their results."""

import pytest

from querytoll.jobs import history
from querytoll.jobs.history import (
    backfill_history,
    export_backfill_merge,
    history_merge,
    update_history,
)
from querytoll.jobs.loads import FeedFiles
from querytoll.plain_sql import plain_sql
from querytoll.sources.stored import StoredTable
from tests.awkward import dump_line
from tests.building import add_files, at, make_df, logged
from tests.comparing import assert_matches_sql, rows_of
from tests.measuring import sum_shuffle_metric

UNIQUE_ROWS = [logged(at(minutes=5 * i), connection_id=2) for i in range(1000)]
HOT_KEY_ROWS = [logged(connection_id=3)] * 2000
# Duplicates with null keys and text, a timestamp tie, a duplicate arriving weeks late, and near-identical keys.
EDGE_CASE_ROWS = [
    *[logged(host=None, statement_string=None)] * 2,
    logged(host=None, duration_microsec=7, collected_at=at(weeks=6), parameters=None),
    logged(host=None, duration_microsec=7, collected_at=at(weeks=6), parameters="a"),
    *(logged(host=host, statement_hash=None) for host in ("", "db1", "DB1", "db1 ")),
]


def count_shuffled_entries(dfs):
    return sum(
        sum_shuffle_metric(df, "start_time", "shuffleRecordsWritten")
        for df in dfs
        if "copies" in df.columns
    )


def test_only_duplicated_entries_are_shuffled(wide_spark, tmp_path, written):
    data_dir = add_files(
        tmp_path, statement_log=UNIQUE_ROWS + HOT_KEY_ROWS + EDGE_CASE_ROWS
    )
    table = update_history(FeedFiles(wide_spark, data_dir), data_dir)
    assert 0 < count_shuffled_entries(written) < 20
    assert len(table.read().inputFiles()) <= 2 * len(table.partitions())


def test_exceeding_bloom_filter_capacity_falls_back_to_one_shuffle_without_skew(
    wide_spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(history, "SIEVE_CAPACITY", 1)
    data_dir = add_files(
        tmp_path, statement_log=UNIQUE_ROWS + HOT_KEY_ROWS + EDGE_CASE_ROWS
    )
    assert_matches_sql(
        history_merge(wide_spark, data_dir), plain_sql("history_merge"), data_dir
    )
    assert len(UNIQUE_ROWS) < count_shuffled_entries(written) < len(UNIQUE_ROWS) + 20


@pytest.mark.parametrize(
    "files",
    [
        (UNIQUE_ROWS + EDGE_CASE_ROWS, UNIQUE_ROWS[:9]),
        (UNIQUE_ROWS + EDGE_CASE_ROWS, UNIQUE_ROWS),
        (UNIQUE_ROWS,),
        ([],),
    ],
    ids=["few copies", "mostly copies", "no copies", "no rows"],
)
def test_large_and_small_log_plans_agree_for_any_duplicate_ratio(
    spark, wide_spark, tmp_path, files
):
    for rows in files:
        data_dir = add_files(tmp_path / "data", statement_log=rows)
    expected = update_history(FeedFiles(spark, data_dir), str(tmp_path / "small"))
    actual = update_history(
        FeedFiles(wide_spark, data_dir), str(tmp_path), loads_per_commit=3
    )
    assert actual.read().schema == expected.read().schema
    assert rows_of(actual.read()) == rows_of(expected.read())
    assert_matches_sql(
        history_merge(wide_spark, data_dir, str(tmp_path)),
        plain_sql("history_merge"),
        data_dir,
    )


def test_merge_limits_codegen_method_size_without_changing_caller_session(
    spark, tmp_path, written
):
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    session = spark.newSession()
    session.conf.set(limit_key, "65535")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = add_files(tmp_path, statement_log=EDGE_CASE_ROWS)
    update_history(FeedFiles(session, data_dir), data_dir)
    assert {df._jdf.sparkSession().conf().get(limit_key) for df in written} == {"8000"}
    assert session.conf.get(limit_key) == "65535"


def to_dump_lines(rows):
    return [(line_id, "a.txt", dump_line(row)) for line_id, row in enumerate(rows)]


def test_backfill_shuffles_only_existing_entries_present_in_dumps(
    wide_spark, tmp_path, written
):
    data_dir = add_files(tmp_path, statement_log=UNIQUE_ROWS)
    update_history(FeedFiles(wide_spark, data_dir), data_dir)
    written.clear()
    backfill_history(
        make_df(
            wide_spark,
            "statement_export",
            to_dump_lines([*UNIQUE_ROWS[::200], logged()]),
        ),
        data_dir,
    )
    assert 0 < count_shuffled_entries(written) < 20


@pytest.mark.parametrize(
    ("log", "dumped"),
    [
        (EDGE_CASE_ROWS[:5], EDGE_CASE_ROWS),
        (EDGE_CASE_ROWS[4:], EDGE_CASE_ROWS),
        ([], EDGE_CASE_ROWS),
        (EDGE_CASE_ROWS, []),
    ],
    ids=["null host known", "null host missing", "no log", "no dumps"],
)
def test_backfill_inserts_edge_cases_once_and_preserves_existing_entries(
    wide_spark, tmp_path, log, dumped
):
    def read_history():
        return StoredTable(wide_spark, f"{data_dir}/history").read()

    data_dir = add_files(
        tmp_path, statement_log=log, statement_export=to_dump_lines(dumped)
    )
    existing_rows = rows_of(
        update_history(FeedFiles(wide_spark, data_dir), data_dir).read()
    )
    counts_df = export_backfill_merge(wide_spark, data_dir, data_dir)
    assert_matches_sql(counts_df, plain_sql("export_backfill_merge"), data_dir)
    assert rows_of(read_history().filter("copies > 0")) == existing_rows

    backfilled_rows = rows_of(read_history())
    export_backfill_merge(wide_spark, data_dir, data_dir)
    assert rows_of(read_history()) == backfilled_rows
