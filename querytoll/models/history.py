"""Predict a numeric target for an execution from similar past executions, using hierarchical shrinkage.

A statement's own history is the strongest predictor available at start time. Estimates for rare or unseen statements
shrink toward their family (the texts that differ only in literals), and those for rare families shrink toward their
operation. The model is a table of sums per group: it grows with the number of statements, is never collected on a
single machine, and is fitted in one pass over the log.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, xxhash64

from querytoll.functions.counters import executions, sum_columns
from querytoll.functions.fingerprints import FINGERPRINT, fingerprint
from querytoll.functions.sql_text import literal_family
from querytoll.operators.joins import find_hot_keys, lookup
from querytoll.sources.stored import StoredTable

# The built-in models train on the days before this date so that their results are reproducible.
DEFAULT_CUTOFF = date(2024, 4, 1)

# The only input columns that a prediction depends on.
FEATURES = ("operation", "statement_string", "statement_hash")


def split_at(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split log rows into those that start before `cutoff` and those that start on or after it."""
    is_before_cutoff = col("start_time").cast("date") < cutoff
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def _group_keys_by_level() -> dict[str, Column]:
    """Return the group key for each level, from coarsest to finest. Rows without a hash are grouped by family."""
    family = xxhash64("operation", literal_family("statement_string"))
    return {
        "operation": xxhash64("operation"),
        "family": family,
        "statement": xxhash64(family, "statement_hash"),
    }


@dataclass(frozen=True)
class HistoryModel:
    """A saved model of one numeric target. Train it with `fit`, or `load` it to predict without retraining."""

    table: StoredTable

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        model_dir: str,
        prior_mean: float,
        prior_weight: float,
    ) -> Self:
        """Fit a model of `target` on the log rows in `df` and save it to `model_dir`, overwriting any existing one.

        Each level's estimate is the prior for the next level, weighted as `prior_weight` observations. Use a large
        weight when individual rows are uninformative. `prior_mean` is the fallback for unseen operations.
        """
        sums_per_text = (
            df.withColumn("target", target.cast("double"))
            .groupBy(*FEATURES)
            .agg(
                executions(),
                *sum_columns("target"),
                expr("sum(target * target) AS squares"),
            )
        )
        groups = (
            struct(lit(level).alias("level"), key.alias("group"))
            for level, key in _group_keys_by_level().items()
        )
        sums_per_group = (
            sums_per_text.select(
                inline(array(*groups)), "executions", "target", "squares"
            )
            .groupBy("level", "group")
            .agg(*sum_columns("executions", "target", "squares"))
        )
        table = StoredTable(df.sparkSession, model_dir, "level")
        table.replace(sums_per_group, guess=prior_mean, borrowed_rows=prior_weight)
        return cls(table)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model that `fit` saved to `model_dir`."""
        return cls(StoredTable(spark, model_dir, "level"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `expected` target value and its standard `deviation` to each log row.

        Normalization to a family and the model lookup run once per distinct text rather than once per row.
        """
        params = self.table.progress
        prior_weight = params["borrowed_rows"]
        prior_mean = float(params["guess"])
        groups = {
            f"{level}_group": key for level, key in _group_keys_by_level().items()
        }
        texts = (
            df.select(*FEATURES)
            .distinct()
            .withColumns({**fingerprint(FEATURES), **groups})
            .drop(*FEATURES)
        )

        estimates = texts.withColumns(
            {"expected": lit(prior_mean), "expected_square": lit(prior_mean**2 + 1)}
        )
        shrinkage_exprs = {
            name: expr(
                f"coalesce(({sum_column} + {prior_weight} * {name}) / (executions + {prior_weight}), {name})"
            )
            for name, sum_column in (
                ("expected", "target"),
                ("expected_square", "squares"),
            )
        }
        for level, column in zip(_group_keys_by_level(), groups, strict=True):
            # Read each level separately so Spark sees that the operation level is tiny and joins it without a shuffle.
            level_stats = self.table.read([level]).withColumnRenamed("group", column)
            estimates = (
                lookup(estimates, level_stats, [column])
                .withColumns(shrinkage_exprs)
                .drop(*level_stats.columns)
            )

        stddev_expr = (
            "sqrt(greatest(expected_square - expected * expected, 0)) AS deviation"
        )
        fingerprinted = df.withColumns(fingerprint(FEATURES))
        hot_keys = find_hot_keys(fingerprinted, [FINGERPRINT], spread_by="start_time")
        predictions = estimates.selectExpr(*FINGERPRINT, "expected", stddev_expr)
        return lookup(fingerprinted, predictions, FINGERPRINT, hot=hot_keys).drop(
            *FINGERPRINT
        )
