"""Report filters, defined once and shared by single reports, streaming queries and saved report definitions."""

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, upper

from querytoll.functions.clock import SECOND_US
from querytoll.functions.counters import GIB
from querytoll.functions.operations import is_reportable, is_total
from querytoll.functions.patterns import MATCH_ALL, matches
from querytoll.plans.texts import compared_text

UNSET = -1
ALL_OUTCOMES = " "
TOTALS_ONLY = "TOTAL"


class Filter(NamedTuple):
    """A row filter for a report parameter. The value `off` disables it; `test` builds the predicate for any other."""

    off: Any
    test: Callable[[Any], Column]


def _to_raw_units(value: float, unit: int) -> int | float:
    """Scale a bound for a bigint column; only integers push down. Rounding removes float error, as in 0.07 * 10^6."""
    bound = round(float(value) * unit, 4)
    return int(bound) if bound.is_integer() and abs(bound) < 2**63 else bound


def _is_listed(operations: str) -> Column:
    name_matches = lit(operations).contains(col("operation"))
    return is_total() | name_matches if operations == TOTALS_ONLY else name_matches


def _pattern_filter(sql_expr: str) -> Filter:
    return Filter(MATCH_ALL, lambda pattern: matches(expr(sql_expr), pattern))


# Ordered by evaluation cost, cheapest predicates first.
FILTERS = {
    "conn_id": Filter(UNSET, lambda conn_id: col("connection_id") == conn_id),
    "error_code": Filter(UNSET, lambda code: col("error_code") == code),
    "only_errors": Filter(ALL_OUTCOMES, lambda _: col("error_code") != 0),
    "min_duration_s": Filter(
        UNSET,
        lambda seconds: col("duration_microsec") >= _to_raw_units(seconds, SECOND_US),
    ),
    "min_mem_gb": Filter(
        UNSET, lambda gib: col("memory_size") >= _to_raw_units(gib, GIB)
    ),
    "max_mem_gb": Filter(
        UNSET, lambda gib: col("memory_size") <= _to_raw_units(gib, GIB)
    ),
    "operations": Filter(MATCH_ALL, _is_listed),
    "host": _pattern_filter("host"),
    "statement_hash": _pattern_filter("statement_hash"),
    "app_user": _pattern_filter("app_user"),
    "db_user": _pattern_filter("db_user"),
    "app_source": _pattern_filter("coalesce(application_source, '')"),
    "error_text": _pattern_filter("coalesce(error_text, '')"),
    "sql_pattern": Filter(
        MATCH_ALL, lambda pattern: matches(col("searched_text"), pattern.upper())
    ),
}


def prepare_for_filtering(log_df: DataFrame, whole_texts: bool = False) -> DataFrame:
    """Keep reportable log rows and add `searched_text`, the uppercased text that `sql_pattern` is matched against."""
    return log_df.filter(is_reportable()).withColumn(
        "searched_text", upper(compared_text(whole_texts))
    )


def apply_filters(log_df: DataFrame, parameters: Mapping[str, Any]) -> DataFrame:
    """Return the log rows that pass all filters enabled in `parameters`."""
    df = prepare_for_filtering(log_df, parameters["whole_texts"])
    for name, row_filter in FILTERS.items():
        if parameters[name] != row_filter.off:
            df = df.filter(row_filter.test(parameters[name]))
    return df.drop("searched_text")
