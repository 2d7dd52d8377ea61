"""Test the command-line interface."""

import pytest

from querytoll.catalog import all_queries
from querytoll.cli import build_parser, main
from tests.building import add_files, logged
from tests.comparing import rows_of


@pytest.fixture
def data_dir(spark, tmp_path):
    log = [logged(), logged(host="db2", error_code=1)]
    return add_files(
        tmp_path / "data", statement_log=log, network_io=[], location_stats=[]
    )


def test_help_lists_every_query_with_its_description(capsys):
    parser = build_parser()
    help_text = parser.format_help()
    for name, query_fn in all_queries().items():
        assert name in help_text
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert query_fn.__doc__.strip() in capsys.readouterr().out


def test_options_are_passed_to_report(spark, data_dir, tmp_path):
    options = [
        "--now",
        "2024-04-04 02:00",
        "--aggregate-by",
        "HOST",
        "--only-errors",
        "--min-duration-s",
        "0.5",
    ]
    output_options = [
        "--output-dir",
        str(tmp_path / "job"),
        "--save",
        str(tmp_path / "result"),
    ]
    assert (
        main(["expensive_statement_report", data_dir, *options, *output_options]) == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "result")), "host", "conn_id") == [
        ("db2", "any")
    ]
    assert spark.read.parquet(str(tmp_path / "job" / "report")).count() == 1


def test_result_is_printed_without_save_option(data_dir, capsys):
    assert main(["time_slice_load", data_dir, "--seconds", "86400"]) == 0
    assert "2024/04/03 00:00:00" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("folder", "options", "complaint"),
    [
        ("", ["--order-by", "COST"], "order_by must be one of"),
        ("/absent", [], "statement_log.parquet"),
    ],
)
def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    data_dir, capsys, folder, options, complaint
):
    assert main(["expensive_statement_report", data_dir + folder, *options]) == 1
    assert complaint in capsys.readouterr().err
