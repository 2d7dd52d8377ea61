"""Time-ordered window functions for skewed keys that may have too many rows for one task.

The time range is split into blocks with roughly equal row counts. A first window processes each key within a block.
A second window spans blocks, but only for the one or two boundary rows that each block leaves unresolved.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, lead, lit

from querytoll.operators.sizing import SAMPLE_FRACTION, is_small, shuffle_partitions

_BLOCKS_PER_PARTITION = 4
# A block of this many rows fits in a task's memory, even for operations that can't spill.
BLOCK_ROWS = 2_000_000


@dataclass(frozen=True)
class TimeBlocks:
    """Time blocks defined by ascending `borders`, in microseconds. The choice of boundaries doesn't affect results."""

    borders: Sequence[float]

    @classmethod
    def of(cls, df: DataFrame, time_col: Column, block_rows: int = BLOCK_ROWS) -> Self:
        """Compute boundaries from the quantiles of a sample of `df`, so that a burst is split into many blocks.

        There are enough blocks to keep all tasks busy, and more if a block would otherwise exceed `block_rows`.
        """
        if is_small(df):
            return cls([])
        min_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
        num_blocks = max(min_blocks, math.ceil(df.count() / block_rows))
        sample = df.select(time_col.alias("time")).sample(SAMPLE_FRACTION, seed=0)
        boundaries = sample.approxQuantile(
            "time", [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
        )
        return cls(sorted(set(boundaries)))

    def assign(
        self, df: DataFrame, time_col: str, output_col: str = "block"
    ) -> DataFrame:
        """Add each row's block index, based on `time_col` in microseconds."""
        if not self.borders:
            return df.withColumn(output_col, lit(0))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.borders, math.inf],
            inputCol=time_col,
            outputCol="_bucket",
        )
        return bucketizer.transform(df).selectExpr(
            *df.columns, f"int(_bucket) AS {output_col}"
        )


def with_next(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, needed: Column
) -> DataFrame:
    """Keep the rows matching `needed` and add `next`, the non-null `value` of the key's following row, if any.

    `df` must have a `block` column and one row per key and time.
    """
    window = Window.partitionBy(*keys, "block").orderBy(time_col)
    flagged = df.withColumns(
        {
            "next": lead(value).over(window),
            "_opens": lag(time_col).over(window).isNull(),
        }
    )
    boundary_window = Window.partitionBy(
        *keys, expr("if(_opens OR next IS NULL, NULL, block)")
    ).orderBy(time_col)
    return (
        flagged.filter(needed | col("_opens"))
        .withColumn("next", coalesce("next", lead(value).over(boundary_window)))
        .filter(needed)
        .drop("_opens")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_col: str,
    aggs: Sequence[Column],
    wanted: Column,
) -> DataFrame:
    """Return each key's runs of the same non-null label that match `wanted`, with their `first` and `last` time.

    `df` must have a `block` column and one row per key, time and label; ties in time are ordered by label.
    The aggregates in `aggs` must support re-aggregating their own results, as sums do.
    """
    segments = df.withColumns({"first": col(time_col), "last": col(time_col)})
    block_runs = _merge_adjacent_runs(
        segments, [*keys, "block"], label_col, aggs, across_blocks=False
    )
    # Runs at a block boundary are merged across blocks; interior runs are complete and stay partitioned by block.
    candidates = block_runs.filter(col("_at_edge") | wanted).withColumn(
        "_inside", expr("if(_at_edge, NULL, block)")
    )
    runs = _merge_adjacent_runs(
        candidates, [*keys, "_inside"], label_col, aggs, across_blocks=True
    )
    return runs.filter(wanted).drop("_inside", "_run", "_at_edge")


def _merge_adjacent_runs(
    segments: DataFrame,
    partition_cols: Sequence[str],
    label_col: str,
    aggs: Sequence[Column],
    across_blocks: bool,
) -> DataFrame:
    """Merge consecutive segments with the same label.

    With `across_blocks`, two segments from the same block are not merged, because other runs separated them.
    """
    window = Window.partitionBy(*partition_cols).orderBy("first", label_col)
    prev_label = lag(label_col).over(window)
    next_label = lead(label_col).over(window)
    continues_run = prev_label.eqNullSafe(col(label_col))
    if across_blocks:
        continues_run &= lag("block").over(window) != col("block")
    return (
        segments.withColumns(
            {
                "_starts": ~continues_run,
                "_at_edge": prev_label.isNull() | next_label.isNull(),
            }
        )
        .withColumn(
            "_run",
            count_if("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*partition_cols, "_run", label_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("_at_edge").alias("_at_edge"),
            *aggs,
        )
    )
