"""Predict an execution's duration, memory usage and failure risk at start time."""

import math
from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from querytoll.catalog import query
from querytoll.functions.clock import SECOND_US
from querytoll.functions.counters import GIB, MAX_VALID_VALUES
from querytoll.functions.operations import is_total
from querytoll.models.history import DEFAULT_CUTOFF, HistoryModel, split_at
from querytoll.operators.lineage import new_folder
from querytoll.sources.tables import read_log

_ID_COLUMNS = ("start_time", "host", "connection_id", "statement_hash")


@dataclass(frozen=True)
class Target:
    """A prediction target: the SQL expression `value`, and the predicate `is_known` for rows with a valid label.

    `guess` and `borrowed_rows` are the prior mean and prior weight; see `HistoryModel.fit`.
    """

    value: str
    is_known: str
    guess: float
    borrowed_rows: float


# Durations and sizes vary multiplicatively, so they use a log scale. Failures are rare, so they need a strong prior.
DURATION = Target(
    "ln(duration_microsec)",
    "duration_microsec > 0",
    guess=math.log(SECOND_US),
    borrowed_rows=2,
)
MEMORY = Target(
    "ln(memory_size)",
    f"memory_size BETWEEN 1 AND {MAX_VALID_VALUES['memory_size']}",
    guess=math.log(GIB),
    borrowed_rows=1,
)
FAILURE = Target("error_code != 0", "true", guess=0.03, borrowed_rows=30)


def predict_from_cutoff(
    log: DataFrame,
    target: Target,
    model_dir: str | None,
    cutoff: date,
    retrain: bool = True,
) -> DataFrame:
    """Return the executions on or after `cutoff` with their `expected` target value and its standard `deviation`.

    If `retrain` is true, train a model on the earlier executions and save it. Otherwise, use the saved model.
    """
    model_dir = model_dir or new_folder(log.sparkSession, "model")
    train_df, test_df = split_at(log.filter(is_total()).filter(target.is_known), cutoff)
    if retrain:
        HistoryModel.fit(
            train_df, expr(target.value), model_dir, target.guess, target.borrowed_rows
        )
    return HistoryModel.load(log.sparkSession, model_dir).predict(test_df)


@query
def duration_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Return the predicted and actual duration of each execution since the cutoff."""
    predictions = predict_from_cutoff(
        read_log(spark, data_dir, indexed=True), DURATION, model_dir, cutoff, retrain
    )
    return predictions.selectExpr(
        *_ID_COLUMNS,
        "duration_microsec / 1000 AS actual_ms",
        "exp(expected) / 1000 AS predicted_ms",
    )


@query
def memory_need_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    retrain: bool = True,
    coverage: float = 0.95,
) -> DataFrame:
    """Return the memory used and a limit at the predicted `coverage` quantile for each execution since the cutoff."""
    predictions = predict_from_cutoff(
        read_log(spark, data_dir, indexed=True), MEMORY, model_dir, cutoff, retrain
    )
    limit = f"exp(expected + {NormalDist().inv_cdf(coverage)} * deviation)"
    return predictions.selectExpr(
        *_ID_COLUMNS,
        f"memory_size / {GIB} AS actual_gb",
        f"{limit} / {GIB} AS limit_gb",
    )


@query
def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each execution since the cutoff."""
    predictions = predict_from_cutoff(
        read_log(spark, data_dir, indexed=True), FAILURE, model_dir, cutoff, retrain
    )
    return predictions.selectExpr(
        *_ID_COLUMNS, "error_code != 0 AS failed", "expected AS risk"
    )
