"""Root cause analysis for an increase in elapsed time between two consecutive periods.

A cause is a set of executions identified by a subset of host, user, program, statement and bind values. Causes are
scored by how unlikely their current cost is given their baseline, which ranks a small set that grew tenfold above a
large superset with the same absolute increase. Selection is greedy: the top cause is picked, its executions are
excluded, and the rest are rescored, so no elapsed time is double counted.
"""

from datetime import date, timedelta
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
    xxhash64,
)

from querytoll.catalog import query
from querytoll.functions.clock import log_date
from querytoll.functions.counters import in_ms, sum_columns
from querytoll.functions.operations import is_timed
from querytoll.operators.lineage import materialise
from querytoll.plans.dimensions import ANY_VALUE
from querytoll.sources.tables import read_log

# Maps each cause attribute to its log column.
ATTRIBUTES = {
    "host": "host",
    "app_user": "app_user",
    "app_source": "application_source",
    "statement_hash": "statement_hash",
    "bind_values": "parameters",
}
# The `attributes` value of the row that aggregates executions not attributed to any cause.
REMAINDER = "remainder"
# Score multiplier applied per attribute, so an attribute is included only if it narrows down the cause.
_COMPLEXITY_DISCOUNT = 0.95

_COST_COLUMNS = ("executions_before", "executions_after", "before_us", "after_us")
_CAUSE_SCHEMA = (
    "row_num bigint, attributes string, "
    + "".join(f"{attribute} string, " for attribute in ATTRIBUTES)
    + "executions_before bigint, executions_after bigint, before_us double, after_us double"
)


def _split_costs_by_period(log: DataFrame, last_date: date, days: int) -> DataFrame:
    """Return executions from both periods with their attributes and their cost in the before or after columns."""
    is_after = log_date() > last_date - timedelta(days)
    executions_df = log.filter(
        is_timed() & log_date().between(last_date - timedelta(2 * days - 1), last_date)
    )
    return executions_df.withColumn("is_after", is_after).selectExpr(
        *(f"{column} AS {attribute}" for attribute, column in ATTRIBUTES.items()),
        "bigint(NOT is_after) AS executions_before",
        "bigint(is_after) AS executions_after",
        "if(is_after, 0D, duration_microsec) AS before_us",
        "if(is_after, duration_microsec, 0D) AS after_us",
    )


def _merge_low_cost_values(costs_df: DataFrame, min_us: float) -> DataFrame:
    """Aggregate costs, merging attribute values that cost less than `min_us` and so can't be part of a cause.

    Merged values become null. Retained values are wrapped in a struct so that a null in the log stays distinct.
    """
    hashes = array(*(xxhash64(lit(attribute), attribute) for attribute in ATTRIBUTES))
    by_hash = (
        costs_df.filter("after_us > 0")
        .select(explode(hashes).alias("value"), "after_us")
        .groupBy("value")
    )
    # The collect is bounded: each attribute has at most total / min_us heavy hitters.
    heavy_hitters = [
        row.value
        for row in by_hash.agg(*sum_columns("after_us"))
        .filter(col("after_us") >= min_us)
        .collect()
    ]
    in_clause = f"IN ({', '.join(map(str, heavy_hitters or [0]))})"
    group_keys = (
        expr(
            f"if(xxhash64('{name}', {name}) {in_clause}, struct({name}), NULL) AS {name}"
        )
        for name in ATTRIBUTES
    )
    return costs_df.groupBy(*group_keys).agg(*sum_columns(*_COST_COLUMNS))


def _grouping_sets(max_attributes: int) -> list[tuple[str, ...]]:
    """Return the attribute combinations that can identify a cause. Bind values are meaningless without a statement."""
    subsets = (
        subset
        for size in range(1, max_attributes + 1)
        for subset in combinations(ATTRIBUTES, size)
    )
    return [
        subset
        for subset in subsets
        if "bind_values" not in subset or "statement_hash" in subset
    ]


def _find_best_cause(
    aggregated_df: DataFrame, min_us: float, max_attributes: int
) -> Row | None:
    attribute_count = sum(isnotnull(attribute).cast("int") for attribute in ATTRIBUTES)
    # Poisson log-likelihood ratio; smoothing both costs by min_us keeps it finite for new workloads.
    before = col("before_us") + min_us
    after = col("after_us") + min_us
    score = (after * F.log(after / before) - (after - before)) * F.pow(
        _COMPLEXITY_DISCOUNT, attribute_count
    )
    return (
        aggregated_df.groupingSets(_grouping_sets(max_attributes), *ATTRIBUTES)
        .agg(*sum_columns(*_COST_COLUMNS), bit_count(grouping_id()).alias("left_out"))
        .filter(
            (attribute_count + col("left_out") == len(ATTRIBUTES))
            & (after - before >= min_us)
        )
        .orderBy(score.desc(), *ATTRIBUTES)
        .first()
    )


def _matches_cause(cause: dict[str, str | None]) -> Column:
    return reduce(
        and_,
        (
            isnotnull(name) & col(name)[name].eqNullSafe(value)
            for name, value in cause.items()
        ),
    )


def explain_slowdown(
    log: DataFrame,
    last_date: date | None = None,
    days: int = 7,
    causes: int = 5,
    min_share: float = 0.002,
    max_attributes: int = 3,
) -> DataFrame:
    """Compare the period of `days` ending on `last_date` (default: the latest log date) with the preceding period.

    Returns at most `causes` rows, highest score first. `attributes` lists the columns that identify the cause (at
    most `max_attributes`); the others are set to `any`. A cause must have increased by at least `min_share` of the
    later period's elapsed time. An extra `remainder` row covers all other executions, so the rows sum to the total
    change. `rise_share` is a row's share of the overall increase, or null if there was none; it can exceed 1 when
    other workloads got cheaper.
    """
    if days < 1 or max_attributes < 1 or min_share <= 0:
        raise ValueError("days, max_attributes and min_share must be positive")
    last_date = (
        last_date
        or log.filter(is_timed()).select(F.max(log_date())).first()[0]
        or date.max
    )
    costs_df = _split_costs_by_period(log, last_date, days)
    before_us, after_us = (
        costs_df.agg(*sum_columns("before_us", "after_us")).fillna(0).first()
    )
    min_us = max(min_share * after_us, 1.0)

    remaining_df = materialise(_merge_low_cost_values(costs_df, min_us))
    results = []
    while len(results) < causes and (
        best := _find_best_cause(remaining_df, min_us, max_attributes)
    ):
        cause = {
            name: best[name][name] for name in ATTRIBUTES if best[name] is not None
        }
        attribute_values = (cause.get(name, ANY_VALUE) for name in ATTRIBUTES)
        results.append(
            (
                len(results) + 1,
                ",".join(cause),
                *attribute_values,
                *(best[cost] for cost in _COST_COLUMNS),
            )
        )
        remaining_df = remaining_df.filter(~_matches_cause(cause))
    remainder_costs = remaining_df.agg(*sum_columns(*_COST_COLUMNS)).fillna(0).first()
    if results or any(remainder_costs):
        results.append(
            (
                len(results) + 1,
                REMAINDER,
                *[ANY_VALUE] * len(ATTRIBUTES),
                *remainder_costs,
            )
        )

    delta_us = col("after_us") - col("before_us")
    return (
        log.sparkSession.createDataFrame(results, _CAUSE_SCHEMA)
        .select("*", in_ms("before_us"), in_ms("after_us"))
        .withColumns(
            {
                "rise_ms": delta_us / 1000,
                "rise_share": try_divide(delta_us, lit(max(after_us - before_us, 0))),
            }
        )
        .drop("before_us", "after_us")
    )


@query
def slowdown_explanation(
    spark: SparkSession,
    data_dir: str,
    last_date: date | None = None,
    days: int = 7,
    causes: int = 5,
    min_share: float = 0.002,
    max_attributes: int = 3,
) -> DataFrame:
    """Attribute last week's elapsed time increase to combinations of host, user, program, statement and bind values."""
    return explain_slowdown(
        read_log(spark, data_dir), last_date, days, causes, min_share, max_attributes
    )
