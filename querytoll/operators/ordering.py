"""Row numbers and running sums over groups of any size.

A window function processes each group in a single task. Here the rows are range-partitioned into sorted
blocks of roughly equal size, each block is processed by its own task, and one summary row per block and
group provides the count or sum of the preceding blocks as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from querytoll.operators.joins import null_safe_join
from querytoll.operators.lineage import checkpoint, materialise

# Up to this limit, Spark keeps only the top N rows per group in each task before the shuffle.
SMALL_LIMIT = 1000

BLOCK = "_block"
POSITION = "_position"


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort `rows` into blocks. Boundaries are randomly sampled, so a checkpoint keeps them stable for later steps."""
    position_cols = {
        BLOCK: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    return checkpoint(rows.orderBy(*order_by).withColumns(position_cols))


def _sum_preceding_blocks(column: str, within: Sequence[str] = ()) -> Column:
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(column).over(preceding_window))


def number_blocks(blocks: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Derive `row_num` from `BLOCK` and `POSITION`, which must be consecutive within a block.

    `blocks` is read twice, so both columns must be deterministic, for example by checkpointing.
    """
    sizes = blocks.groupBy(BLOCK, *within).agg(
        count("*").alias("size"), F.min(POSITION).alias("first")
    )
    offsets = sizes.select(
        BLOCK,
        *within,
        (_sum_preceding_blocks("size", within) - col("first")).alias("_shift"),
    )
    # Without groups there is one row per block. With groups, Spark broadcasts if the materialised size allows.
    offsets = materialise(offsets) if within else broadcast(offsets)
    numbered = null_safe_join(blocks, offsets, [BLOCK, *within]).withColumn(
        "row_num", expr(f"{POSITION} + _shift + 1")
    )
    return numbered.drop(BLOCK, POSITION, "_shift")


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based `row_num` in `order_by` order within each group, and keep the first `limit` rows per group.

    Tied rows end up in the same block, so `order_by` should end with a unique key.
    """
    if limit is not None and limit <= SMALL_LIMIT:
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        top_rows = rows.withColumn("row_num", row_number).filter(f"row_num <= {limit}")
        return top_rows.withColumn("row_num", expr("bigint(row_num)"))

    blocks = _range_partition(rows, [*within, *order_by])
    if blocks.rdd.getNumPartitions() > 1:
        numbered = number_blocks(blocks, within)
    else:
        min_position = (
            F.min(POSITION).over(Window.partitionBy(*within)) if within else 0
        )
        numbered = blocks.withColumn("row_num", col(POSITION) - min_position + 1).drop(
            BLOCK, POSITION
        )
    return numbered if limit is None else numbered.filter(f"row_num <= {limit}")


def with_running_sum(
    rows: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add `row_num` and the inclusive `running_sum` of `value_col` in `order_by` order, and the total `whole_sum`."""
    blocks = _range_partition(rows, order_by)
    block_offsets = (
        blocks.groupBy(BLOCK)
        .agg(count("*").alias("size"), F.sum(value_col).alias("sum"))
        .select(
            BLOCK,
            _sum_preceding_blocks("size").alias("_rows_before"),
            _sum_preceding_blocks("sum").alias("_sum_before"),
            F.sum("sum").over(Window.partitionBy()).alias("whole_sum"),
        )
    )
    window = (
        Window.partitionBy(BLOCK)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        "row_num": col("_rows_before") + F.row_number().over(window),
        "running_sum": col("_sum_before") + F.sum(value_col).over(window),
    }
    joined = blocks.join(broadcast(block_offsets), BLOCK)
    return joined.withColumns(running_cols).drop(
        BLOCK, POSITION, "_rows_before", "_sum_before"
    )
