"""Check that saved reports minimise shuffled and materialised data on a large log without changing results."""

import re
from hashlib import sha256

import pytest

from querytoll.jobs.report_batch import report_batch
from querytoll.operators.lineage import materialise
from querytoll.plain_sql import plain_sql
from querytoll.plans import definitions
from querytoll.plans.parameters import ORDER_COLUMNS
from querytoll.reports.saved import definition_groups
from tests.building import add_files, at, make_definition, logged, sample, make_timing
from tests.comparing import assert_matches_sql
from tests.measuring import sum_shuffle_metric

ROWS = 2000
BIND_BYTES = 64 * 16


def execution(number):
    """Build a log row with synthetic, incompressible bind values. Only the first ten rows are recent; many measures tie."""
    return logged(
        at(days=0 if number < 10 else -20, seconds=number),
        statement_hash=f"h{number % 500}",
        network_message_id=number,
        statement_execution_id=number,
        duration_microsec=1000 * (number % 7),
        cpu_time=number % 11,
        memory_size=number % 13 or None,
        statement_string="SELECT * FROM T" + " WHERE A = 1" * (number % 500 < 2),
        parameters="".join(
            sha256(b"%d %d" % (number, part)).hexdigest()
            for part in range(BIND_BYTES // 64)
        ),
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    definition_overrides = [
        *(
            {"aggregate_by": "HASH", "order_by": order_by, "result_rows": 3}
            for order_by in [*ORDER_COLUMNS, "COST"]
        ),
        {"aggregate_by": "HASH", "min_sql_text_length": 20, "result_rows": -1},
        {
            "aggregate_by": "HASH",
            "min_sql_text_length": 20,
            "order_by": "EXECUTIONS",
            "result_rows": 1,
        },
        {"aggregate_by": "HASH", "result_rows": 0},
        {"aggregate_by": "BINDS", "begin_time": "C-W1", "result_rows": 5000},
    ]
    return add_files(
        tmp_path_factory.mktemp("saved"),
        report_definitions=[
            make_definition(report_id, **overrides)
            for report_id, overrides in enumerate(definition_overrides)
        ],
        statement_log=map(execution, range(ROWS)),
        network_io=[make_timing(1), make_timing(2), *[make_timing(499)] * 40],
        location_stats=[
            sample(execution_id, "db1", 30003, execution_id * 2**20)
            for execution_id in (1, 3, 501)
        ],
    )


@pytest.fixture(scope="module")
def batch(wide_spark, data_dir):
    """Return the reports and the intermediate groups DataFrame, captured before materialisation to keep its plan."""
    captured_dfs = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            definitions,
            "materialise",
            lambda df: captured_dfs.append(df) or materialise(df),
        )
        reports_df = report_batch(wide_spark, data_dir)
    (groups_df,) = [df for df in captured_dfs if "texts_differ" in df.columns]
    return reports_df, groups_df


def test_group_selection_handles_duplicate_timings_ties_and_text_length_filters(
    batch, data_dir
):
    reports_df, _ = batch
    assert_matches_sql(reports_df, plain_sql("report_batch"), data_dir)


def test_shuffles_only_log_rows_with_matching_timing_or_sample(batch):
    _, groups_df = batch
    assert (
        0
        < sum_shuffle_metric(groups_df, "network_message_id", "shuffleRecordsWritten")
        < 20
    )


def test_materialises_only_groups_included_in_reports(batch):
    reports_df, groups_df = batch
    assert len(groups_df.collect()) == reports_df.count() == 7 * 3 + 2 + 1 + 10


def test_shuffles_bind_values_only_for_reports_grouped_by_them(wide_spark, data_dir):
    groups_df = definition_groups(wide_spark, data_dir)
    assert (
        0
        < sum_shuffle_metric(groups_df, "parameters", "shuffleBytesWritten")
        < ROWS * BIND_BYTES / 5
    )


def test_scans_statement_text_once_for_filtering_and_once_for_output(
    wide_spark, data_dir, written
):
    report_batch(wide_spark, data_dir)
    explain = wide_spark._jvm.PythonSQLUtils.explainString
    plans = "".join(explain(df._jdf.queryExecution(), "formatted") for df in written)
    assert len(re.findall("ReadSchema.*statement_string", plans)) == 2
    assert not re.search(r"\) Exchange\nInput.*(compared|statement_string)", plans)


EDGE_CASE_ROWS = [
    *[logged(network_message_id=1, statement_execution_id=1)] * 2,
    *(
        logged(network_message_id=message_id, statement_execution_id=execution_id)
        for message_id in range(4)
        for execution_id in range(4)
    ),
    *(
        logged(network_message_id=2, **{column: None})
        for column in ("host", "statement_string", "parameters", "cpu_time")
    ),
    logged(
        statement_hash="h2",
        statement_string="",
        memory_size=None,
        error_text=None,
        statement_execution_id=2,
    ),
]


@pytest.mark.parametrize(
    "log", [EDGE_CASE_ROWS, [logged(host=None)], []], ids=["odd", "unselected", "empty"]
)
def test_matches_plain_sql_with_nulls_duplicates_and_unmatched_rows(
    wide_spark, tmp_path, log
):
    data_dir = add_files(
        tmp_path,
        report_definitions=[
            make_definition(1),
            make_definition(
                2, aggregate_by="HASH", order_by="EXECUTIONS", result_rows=1
            ),
        ],
        statement_log=log,
        network_io=[
            make_timing(0, None),
            make_timing(1),
            make_timing(2),
            make_timing(2),
            make_timing(2, host=None),
        ],
        location_stats=[
            sample(0, "db1", 1, 2**20),
            *[sample(1, "db1", 1, 2**21)] * 2,
            sample(2, None, 1, None),
        ],
    )
    assert_matches_sql(
        report_batch(wide_spark, data_dir), plain_sql("report_batch"), data_dir
    )
