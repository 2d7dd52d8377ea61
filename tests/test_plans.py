"""Physical plan properties that affect performance on a large log."""

import re
from datetime import datetime

import pytest

from querytoll.analysis.concurrency import lock_blockers
from querytoll.analysis.durations import duration_percentiles, slow_outliers
from querytoll.analysis.fleet import fleet_top_statements, outage_impact
from querytoll.analysis.sequences import repeat_runs
from querytoll.jobs.archive import archived_report, read_archive, update_archive
from querytoll.jobs.schedule import run_schedule
from querytoll.operators import ordering
from querytoll.operators.lineage import checkpoint, materialise
from querytoll.plans import definitions
from querytoll.plans.parameters import (
    DEFAULT_CLOCK,
    DEFAULT_PARAMETERS,
    ReportParameters,
)
from querytoll.plans.report import REPORT_COLUMNS, build_report
from querytoll.reports.saved import definition_groups
from querytoll.reports.standard import top_statements_report
from querytoll.sources.tables import Feeds, read_table
from tests.building import add_files, at, logged, make_timing
from tests.comparing import rows_of


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return sample_dir("sf0.001")


def test_pushes_down_filters_and_prunes_unused_columns_and_feeds(wide_spark, data_dir):
    parameters = ReportParameters(
        host="kv1db0_",
        min_mem_gb=2,
        min_duration_s=0.07,
        conn_id=5,
        aggregate_by="HASH",
    )
    plan = get_query_plan(
        build_report(
            Feeds.read(wide_spark, data_dir), parameters, DEFAULT_CLOCK, ["elapsed_ms"]
        )
    )
    pushed_filters = " ".join(re.findall("PushedFilters.*", plan))
    for predicate in [
        "StartsWith(host,kv1db0)",
        "(memory_size,2147483648)",
        "(duration_microsec,70000)",
        "In(operation",
    ]:
        assert predicate in pushed_filters
    for pruned_name in ["parameters", "cpu_time", "server_duration", "location_stats"]:
        assert pruned_name not in plan


def test_full_report_scans_statement_text_once_without_shuffling_it(
    wide_spark, data_dir
):
    plan = get_query_plan(
        build_report(
            Feeds.read(wide_spark, data_dir),
            DEFAULT_PARAMETERS,
            DEFAULT_CLOCK,
            REPORT_COLUMNS,
        )
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert len(re.findall("ReadSchema.*statement_string", plan)) == 1
    assert shuffle_inputs
    assert not any("statement_string" in columns for columns in shuffle_inputs)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "run", [definition_groups, outage_impact, lock_blockers, slow_outliers, repeat_runs]
)
def test_uses_equi_joins_without_forced_broadcasts(wide_spark, data_dir, run):
    plan = get_query_plan(run(wide_spark, data_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|EvalPython", plan
    )


def test_top_n_applies_limit_per_partition_before_merging(wide_spark, data_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        top_statements_report(wide_spark, data_dir)
    )
    assert "WindowGroupLimit" in get_query_plan(
        fleet_top_statements(wide_spark, data_dir)
    )


def test_archived_report_prunes_date_partitions_outside_window(spark, tmp_path):
    log_rows = [logged(), logged(datetime(2024, 3, 30, 12)), logged(at(days=-7))]
    network_rows = [make_timing(0, collected_at=at(days=days)) for days in (-7, 0, 5)]
    output_dir = add_files(
        tmp_path, statement_log=log_rows, network_io=network_rows, location_stats=[]
    )
    update_archive(spark, output_dir, output_dir)
    # Corrupt last week's file so that the test fails if its partition is read.
    (file,) = tmp_path.glob(
        "archive/statement_log/data/*/log_date=2024-03-27/*.parquet"
    )
    file.write_text("not Parquet")

    assert rows_of(archived_report(spark, output_dir, output_dir), "executions") == [
        (3,)
    ]
    assert rows_of(
        run_schedule(read_archive(spark, output_dir), output_dir).read(), "executions"
    ) == [(3,)]


def test_raw_log_report_reads_statement_text_only_from_files_in_window(
    wide_spark, tmp_path
):
    add_files(
        tmp_path,
        statement_log=[logged(at(days=-7))],
        network_io=[make_timing(0, collected_at=at(weeks=9))],
    )
    data_dir = add_files(
        tmp_path, statement_log=[logged(), logged(at(days=-7))], location_stats=[]
    )
    report_df = build_report(
        Feeds.read(wide_spark, data_dir),
        DEFAULT_PARAMETERS,
        DEFAULT_CLOCK,
        REPORT_COLUMNS,
    )
    # Corrupt last week's file after its timestamps have been scanned, so that any further read fails.
    (tmp_path / "statement_log.parquet" / "part-000.parquet").write_text("not Parquet")
    assert rows_of(report_df, "executions", "srv_per_exec_ms") == [(1, 1.0)]


@pytest.mark.parametrize("feed_column", ["server_duration", "execution_port"])
def test_windowed_report_semi_joins_both_feeds_before_aggregating(
    wide_spark, data_dir, feed_column
):
    report_df = build_report(
        Feeds.read(wide_spark, data_dir),
        DEFAULT_PARAMETERS,
        DEFAULT_CLOCK,
        REPORT_COLUMNS,
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan = plan[: re.search(f"FileScan.*{feed_column}", plan).start()]
    assert "LeftSemi" in re.split("Aggregate|Exchange", plan_above_scan)[-1]


def test_saved_reports_limit_per_partition_and_do_not_shuffle_long_text(
    wide_spark, data_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        ordering,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        definitions,
        "materialise",
        lambda df: plans.append(get_query_plan(df)) or materialise(df),
    )
    (report_pass,) = definitions.split_into_passes(
        read_table(wide_spark, data_dir, "report_definitions")
    )
    report_pass.reports(Feeds.read(wide_spark, data_dir))
    (sort_plan,) = [plan for plan in plans if "rangepartitioning" in plan]
    assert re.search(r"row_number\(\), \d+, Partial", sort_plan)
    assert not re.search(
        r"\) Exchange\nInput.*(compared|statement_string)", "".join(plans)
    )


def test_exact_percentiles_scan_log_once(wide_spark, data_dir):
    percentiles_df = duration_percentiles(wide_spark, data_dir)
    percentiles_df.collect()
    assert (
        get_query_plan(percentiles_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )
