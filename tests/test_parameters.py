"""Report parameters and time windows."""

from datetime import UTC, datetime

import pytest

from querytoll.plans.parameters import Clock, ReportParameters
from querytoll.plans.windows import resolve_window, with_windows
from tests.building import make_definition, make_df
from tests.comparing import rows_of

NOW = datetime(2024, 1, 31, 9, 30)
PREVIOUS_DAY_NOON = "2024/01/30 12:00:00"

WINDOWS = {
    ("C-S45", "C"): (datetime(2024, 1, 31, 9, 29, 15), NOW),
    ("C-H36", "C-M30"): (datetime(2024, 1, 29, 21, 30), datetime(2024, 1, 31, 9)),
    ("C-W1", "C-D002"): (datetime(2024, 1, 24, 9, 30), datetime(2024, 1, 29, 9, 30)),
    ("E-H6", PREVIOUS_DAY_NOON): (datetime(2024, 1, 30, 6), datetime(2024, 1, 30, 12)),
    (PREVIOUS_DAY_NOON, "B+M90"): (
        datetime(2024, 1, 30, 12),
        datetime(2024, 1, 30, 13, 30),
    ),
    ("2024/03/31 02:30:00", "B+S0"): (
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 3, 31, 2, 30),
    ),
    ("MIN", "MAX"): (datetime(1000, 1, 1), datetime(9999, 12, 31)),
}
BAD_TOKENS = [
    "",
    "C ",
    "c-d2",
    "C-X1",
    "C-D",
    "C-D-1",
    "C-D1.5",
    "C-D１",
    "C-D1\n",
    "MAX",
    "B+D1",
]
TOO_EARLY_TIMES = ["C-W60000", "C-S" + "9" * 30, "0999/12/31 00:00:00"]
BAD_LITERALS = [
    "2024-01-30 12:00:00",
    "2024/1/30 12:00:00",
    "2024/02/30 00:00:00",
    "2024/01/30 24:00:00",
]
INVALID_WINDOWS = [
    *((begin, "MAX") for begin in BAD_TOKENS + BAD_LITERALS + TOO_EARLY_TIMES),
    ("E-D1", "C"),
    ("E-H2", "B+H2"),
    ("MIN", "B+D1"),
    ("MIN", "MIN"),
    (PREVIOUS_DAY_NOON, "B+W500000"),
]


@pytest.mark.parametrize(("bounds", "expected"), WINDOWS.items())
def test_resolves_window_bounds(bounds, expected):
    assert resolve_window(*bounds, NOW) == expected


def test_default_window_covers_previous_two_days():
    assert resolve_window(None, None, NOW) == (
        datetime(2024, 1, 29),
        datetime(2024, 1, 31),
    )


@pytest.mark.parametrize("bounds", INVALID_WINDOWS)
def test_invalid_bound_error_includes_parameter_name(bounds):
    with pytest.raises(ValueError, match="begin_time|end_time"):
        resolve_window(*bounds, NOW)


def test_rejects_reversed_window():
    with pytest.raises(ValueError, match="after its end"):
        resolve_window("C", "C-S1", NOW)


def test_with_windows_resolves_valid_bounds_and_flags_invalid_ones(spark):
    cases = [*WINDOWS, *INVALID_WINDOWS, ("C", "C-S1")]
    rows = [
        make_definition(report_id, begin_time=begin, end_time=end, as_of=NOW)
        for report_id, (begin, end) in enumerate(cases)
    ]
    resolved_df = with_windows(make_df(spark, "report_definitions", rows))
    actual = rows_of(resolved_df, "report_id", "status", "window_begin", "window_end")
    assert [row[1] for row in actual] == ["ok"] * len(WINDOWS) + ["invalid"] * len(
        INVALID_WINDOWS
    ) + ["reversed"]
    assert [row[2:] for row in actual[: len(WINDOWS)]] == list(WINDOWS.values())


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("timezone", "utc"),
        ("order_by", "COST"),
        ("aggregate_by", "host"),
        ("aggregate_by", ""),
        ("time_aggregate_by", "TS0"),
        ("time_aggregate_by", "TS1.5"),
        ("time_aggregate_by", "WEEK"),
        ("result_rows", -2),
        ("min_mem_gb", float("nan")),
        ("conn_id", "7"),
    ],
)
def test_invalid_value_error_includes_parameter_name(name, value):
    with pytest.raises(ValueError, match=f"{name} must be"):
        ReportParameters(**{name: value})


def test_normalises_none_and_booleans_to_saved_definition_values():
    assert (
        ReportParameters(host=None, result_rows=None, only_errors=False)
        == ReportParameters()
    )
    assert ReportParameters(only_errors=True) == ReportParameters(only_errors="X")


@pytest.mark.parametrize(
    "changes",
    [{"now": datetime.now(UTC)}, {"utc_offset_s": 86400}, {"zone_name": "Mars"}],
)
def test_rejects_invalid_clock(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        Clock(**{"now": NOW, **changes})
