"""Printed reports: numeric precision, field widths and CSV round trips."""

import csv
import random
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext
from pathlib import Path

import pytest

from querytoll.functions.counters import GIB
from querytoll.jobs.report_run import run_printed_report
from querytoll.plans.parameters import (
    DEFAULT_CLOCK,
    DEFAULT_PARAMETERS,
    ReportParameters,
)
from querytoll.plans.printing import format_groups, printable_groups
from querytoll.plans.report import REPORT_COLUMNS
from querytoll.sources.printed import PrintedTable, read_numbered
from tests.building import MAX_BIGINT, make_feeds, logged
from tests.comparing import rows_of


def read_report_records(report_dir: str) -> list[list[str]]:
    """Read a report's records with a standard CSV reader, in part file name order."""
    records = []
    for part_path in sorted(Path(report_dir).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.reader(csv_file)
    return records


@pytest.mark.parametrize("half_up", [False, True])
def test_formats_measures_using_exact_arithmetic(spark, half_up):
    rng = random.Random(3)
    values = [
        0,
        290,
        4,
        5,
        -4,
        -5,
        -10,
        999_995,
        GIB - 1,
        -GIB // 200 - 1,
        10**15,
        10**15 - 1,
        -MAX_BIGINT,
    ]
    groups = [
        *([value] for value in values),
        *(rng.choices(values, k=3) for _ in range(40)),
        [-MAX_BIGINT] * 30,
    ]
    log_rows = [
        logged(connection_id=conn_id, lock_wait_duration=-value, memory_size=value)
        for conn_id, group in enumerate(groups)
        for value in group
    ]

    def format_measure(total: int, divisor: int, width: int) -> str:
        with localcontext(prec=60):
            value = (Decimal(total) / divisor).quantize(
                Decimal("0.01"), ROUND_HALF_UP if half_up else ROUND_DOWN
            )
        return str(value or Decimal("0.00")).rjust(width)[:width]

    expected = [
        (
            f"{conn_id:10}",
            format_measure(-sum(group), 1000 * len(group), 16),
            format_measure(sum(group), GIB, 11),
        )
        for conn_id, group in enumerate(groups)
    ]
    totals_df = printable_groups(make_feeds(spark, log_rows), DEFAULT_PARAMETERS)
    formatted_df = format_groups(totals_df, DEFAULT_PARAMETERS, half_up=half_up)
    assert (
        rows_of(formatted_df, "conn_id", "lock_per_exec_ms", "mem_used_gb") == expected
    )


def test_report_has_23_fields_and_no_header(spark, tmp_path):
    feeds = make_feeds(
        spark,
        [logged(memory_size=None, application_source=None, cpu_time=123_456_789_012)],
    )
    run_printed_report(feeds, DEFAULT_PARAMETERS, DEFAULT_CLOCK, str(tmp_path))
    assert [
        "|".join(record) for record in read_report_records(tmp_path / "printed")
    ] == [
        "2024/04/03 12:00:00|db1|         1|h1|         1|       1000.00|123456789.|        1000.00|n/a|         1.00"
        "|            0.00|   123456789.01|||EXECUTE||ann|APP|0|     15|SELECT * FROM T||"
    ]


def test_arbitrary_text_round_trips_in_order_across_part_files(wide_spark, tmp_path):
    rng = random.Random(5)
    bind_values = sorted(
        {
            "".join(rng.choices('"",\\ \t\r\n#\0ü😀\ufeff', k=rng.randrange(6)))
            for _ in range(3000)
        }
    )
    feeds = make_feeds(wide_spark, [logged(parameters=text) for text in bind_values])
    report_df = run_printed_report(
        feeds,
        ReportParameters(result_rows=len(bind_values) - 1),
        DEFAULT_CLOCK,
        str(tmp_path),
    )

    assert len(list(tmp_path.glob("printed/part-*"))) > 1
    column_index = REPORT_COLUMNS.index("bind_values")
    assert [
        record[column_index] for record in read_report_records(tmp_path / "printed")
    ] == bind_values[:-1]
    assert rows_of(report_df, "row_num", "bind_values") == list(
        enumerate(bind_values[:-1], 1)
    )


def test_partitioned_write_preserves_row_order_per_report(wide_spark, tmp_path):
    log_rows = [
        logged(port=length % 2, connection_id=length, statement_string="x" * length)
        for length in range(1, 200)
    ]
    groups_df = printable_groups(
        make_feeds(wide_spark, log_rows), DEFAULT_PARAMETERS, per=["port"]
    )
    table = PrintedTable(wide_spark, str(tmp_path), "port")
    table.replace_partitions(
        format_groups(groups_df, DEFAULT_PARAMETERS, per=["port"]), [0, 1, 2]
    )

    expected_lengths = [f"{length:7}" for length in range(199, 0, -2)]
    odd_lengths_df, empty_df = (
        read_numbered(wide_spark, path, REPORT_COLUMNS) for path in table.paths([1, 2])
    )
    assert rows_of(odd_lengths_df, "row_num", "sql_len") == list(
        enumerate(expected_lengths, 1)
    )
    assert table.partitions() == ["0", "1", "2"]
    assert empty_df.isEmpty()
