"""Size estimates, broadcast decisions and partition counts for the operators."""

from pyspark.sql import DataFrame, SparkSession

from querytoll.operators.lineage import materialise

# Fraction of rows sampled to detect hot keys and busy periods.
SAMPLE_FRACTION = 0.01

# With a few numeric columns, this many rows make a broadcast of less than 100 MB.
_MAX_BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold, so no key can overload a task."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _broadcast_threshold(df.sparkSession)
    )


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether every plan leaf of `df` is small. Spark estimates a join's size as the product of its sides."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return all(size <= _broadcast_threshold(df.sparkSession) for size in sizes)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count `df` and add a broadcast hint if it has few rows. Expects materialised, narrow, fixed-width rows.

    This avoids shuffling a much wider table. No hint is added if the session has broadcasts disabled.
    """
    can_broadcast = (
        _broadcast_threshold(df.sparkSession) >= 0 and df.count() <= _MAX_BROADCAST_ROWS
    )
    return df.hint("broadcast") if can_broadcast else df


def with_accurate_size(df: DataFrame) -> DataFrame:
    """Materialise `df` unless its size estimate is already small, since Spark overestimates aggregates and joins.

    In a join with a large table, it is then broadcast if it actually fits, which avoids shuffling that table.
    """
    return df if is_small(df) else materialise(df)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions. Hot keys are split in proportion to it."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
