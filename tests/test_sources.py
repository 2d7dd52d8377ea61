"""Schema checks, text dumps, stored tables and intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from querytoll.operators.lineage import (
    CHECKPOINT_SETTING,
    materialise,
    shared_folder,
    short_lived_intermediates,
)
from querytoll.sources.dumps import parse_dumps, read_dump_files
from querytoll.sources.schemas import STATEMENT_VIEW, SchemaError, check_schema
from querytoll.sources.stored import COMPACTION_THRESHOLD, StoredTable
from querytoll.sources.tables import Feeds
from tests.awkward import dump_line
from tests.building import MAX_BIGINT, make_df, make_log, logged
from tests.comparing import assert_same_rows, rows_of


def test_schema_check_reports_all_missing_columns_and_type_mismatches(spark):
    log_df = make_log(spark).withColumn("extra", lit(1))
    assert check_schema(log_df, "statement_log") is log_df
    with pytest.raises(
        SchemaError, match="statement_log: host is missing; port is string, not int"
    ):
        Feeds(
            log_df.drop("host").withColumn("port", lit("1")),
            make_df(spark, "network_io"),
        )


def test_rows_round_trip_through_dump_files(spark, tmp_path):
    rows = [
        logged(),
        logged(
            host=None,
            app_user="?",
            parameters='""," \\',
            error_text="",
            cpu_time=None,
            error_code=-7,
        ),
        logged(
            statement_string=' "😀",' * 40_000,
            records=MAX_BIGINT,
            memory_size=-MAX_BIGINT - 1,
        ),
    ]
    (tmp_path / "dump.txt").write_text(
        "\n".join(map(dump_line, rows)), encoding="utf-8"
    )
    parsed_df = parse_dumps(read_dump_files(spark, str(tmp_path)))
    expected = [
        (f"file:{tmp_path}/dump.txt", None, *(row[column] for column in STATEMENT_VIEW))
        for row in rows
    ]
    assert_same_rows(
        rows_of(parsed_df, "file_name", "reason", *STATEMENT_VIEW), expected
    )


def test_flags_malformed_dump_lines_with_rejection_reason(spark):
    valid_line = dump_line(logged())
    # Synthetic malformed lines, mapped to their expected rejection reasons.
    expected_reasons = {
        "": "empty line",
        "12 rows selected": "too few fields",
        valid_line[:-3]: "stray or unclosed quote",
        valid_line + " ": "stray or unclosed quote",
        valid_line + ",": "too many fields",
        valid_line.replace("04-03", "02-30"): "invalid start_time",
        valid_line.replace(".000000", ""): "invalid start_time",
        valid_line.replace("30003", "2147483648"): "invalid port",
        valid_line.replace("30003", '"30003"'): "invalid port",
        valid_line.replace("30003", "+30003"): "invalid port",
        valid_line.replace("30003", "?"): "missing port",
        valid_line.replace("500000", ""): "invalid cpu_time",
        valid_line.replace('"db1"', "db1"): "invalid host",
    }
    lines_df = make_df(
        spark,
        "statement_export",
        [(index, "dump.txt", line) for index, line in enumerate(expected_reasons)],
    )
    assert (
        dict(rows_of(parse_dumps(lines_df), "raw_line", "reason")) == expected_reasons
    )


def _create_numbers_df(spark, *rows):
    return spark.createDataFrame(list(rows), "day int, value int")


def test_replaces_only_written_and_specified_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "day")
    table.replace(_create_numbers_df(spark, (1, 1), (2, 1), (3, 1)), loads=1)
    unchanged_paths = table.paths([1])
    replaced_paths = table.paths([2, 3])
    table.replace_partitions(_create_numbers_df(spark, (2, 2)), [3], runs=2)
    table.append(_create_numbers_df(spark, (2, 3)))

    reopened = StoredTable(spark, str(tmp_path), "day")
    assert rows_of(reopened.read()) == [(1, 1), (2, 2), (2, 3)]
    assert rows_of(reopened.read_last_write()) == [(2, 3)]
    assert rows_of(reopened.read([3])) == []
    assert reopened.paths([1]) == unchanged_paths
    assert (
        reopened.unused_paths()
        == replaced_paths + sorted(map(str, tmp_path.glob("versions/*.json")))[:2]
    )
    assert reopened.progress == {"loads": 1, "runs": 2}


def test_deletes_only_superseded_files_written_by_current_run(spark, tmp_path):
    StoredTable(spark, str(tmp_path), "day").replace(
        _create_numbers_df(spark, (1, 0), (2, 0))
    )
    previous_run_paths = set(tmp_path.rglob("*"))
    table = StoredTable(spark, str(tmp_path), "day", keep_versions=2)
    table.replace(_create_numbers_df(spark, (1, 1), (2, 1)))
    for value in range(2, 6):
        snapshot_df = table.read()
        table.replace_partitions(_create_numbers_df(spark, (2, value)))
        assert rows_of(snapshot_df) == [(1, 1), (2, value - 1)]

    assert all(path.exists() for path in previous_run_paths)
    current_run_paths = {
        path
        for pattern in ("data/*/day=*", "versions/*.json")
        for path in tmp_path.glob(pattern)
    } - previous_run_paths
    assert sorted(path.name[-6:] for path in current_run_paths) == [
        "5.json",
        "6.json",
        "day=1",
        "day=2",
        "day=2",
    ]


def test_repeated_appends_trigger_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "day")
    for value in range(COMPACTION_THRESHOLD + 1):
        table.append(spark.sql(f"SELECT 1 AS day, {value} AS value"))
    assert len(table.paths()) == 2
    assert rows_of(table.read(), "value") == [
        (value,) for value in range(COMPACTION_THRESHOLD + 1)
    ]
    assert rows_of(table.read_last_write(), "value") == [(COMPACTION_THRESHOLD,)]


def test_failed_write_leaves_rows_and_progress_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1), batch=0)
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(
            spark.range(99).selectExpr(
                "if(id < 98, id, raise_error('made-up failure')) AS id"
            ),
            batch=1,
        )
    reopened = StoredTable(spark, str(tmp_path))
    assert (rows_of(reopened.read()), reopened.progress) == ([(0,)], {"batch": 0})


def test_rejects_write_from_stale_version(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    stale_writer = StoredTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(2))


def test_intermediates_use_checkpoint_dir_and_only_short_lived_ones_are_deleted(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file:")).resolve() for uri in df.inputFiles()]

    retained_paths = get_input_paths(materialise(spark.range(1)))
    with short_lived_intermediates():
        temporary_paths = get_input_paths(materialise(spark.range(1)))
    assert all(
        path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        for path in retained_paths + temporary_paths
    )
    assert {path.exists() for path in retained_paths} == {True}
    assert {path.exists() for path in temporary_paths} == {False}


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)
