"""Find the intervals that are open when another begins, without enumerating pairs of intervals.

Intervals are partitioned by scope and time block. Each group contains the intervals that begin in its block and
those still open at the start of the block, and is processed in bulk with a few sorts.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from querytoll.operators.timeline import TimeBlocks

# Pickle the UDF and its helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEVER = np.iinfo(np.int64).min


def join_open_intervals(
    intervals: DataFrame, scope: str, blocks: TimeBlocks
) -> DataFrame:
    """Return each waiting interval with a summary of other owners' holding intervals that are open when it begins.

    `intervals` must have the bigint columns `owner`, `begin` and `end` and the boolean columns `waits` and `holds`.
    An interval is open strictly between its endpoints. `open_count` counts the matches in the same `scope`.
    `open_owner` and `open_begin` identify the match that began last, with ties broken by smallest owner, and are null
    if there is no match.
    """
    with_blocks = blocks.assign(
        blocks.assign(intervals.filter("waits OR holds"), "begin", "first"),
        "end",
        "last",
    )
    exploded = (
        with_blocks.withColumn(
            "block", expr("explode(sequence(first, if(holds, last, first)))")
        )
        .withColumn("waits", expr("waits AND block = first"))
        .drop("first", "last")
    )
    schema = f"{exploded.schema.toDDL()}, open_count bigint, open_owner bigint, open_begin bigint"
    return (
        exploded.groupBy("block", scope)
        .applyInArrow(_match_block_intervals, schema)
        .drop("block")
    )


def _match_block_intervals(block: pa.Table) -> pa.Table:
    waiting = block.filter(block["waits"])
    holding = block.filter(block["holds"]).sort_by(
        [("begin", "ascending"), ("owner", "descending")]
    )
    owner, begin, end = (
        holding[column].to_numpy() for column in ("owner", "begin", "end")
    )
    waiter = waiting["owner"].to_numpy()
    wait_begin = waiting["begin"].to_numpy()

    total_count = _count_open(
        np.zeros_like(owner), begin, end, np.zeros_like(waiter), wait_begin
    )
    same_owner_count = _count_open(owner, begin, end, waiter, wait_begin)
    index = _last_open_of_others(owner, begin, end, waiter, wait_begin)
    latest = holding.take(pa.array(index, mask=index < 0))
    return (
        waiting.append_column("open_count", pa.array(total_count - same_owner_count))
        .append_column("open_owner", latest["owner"])
        .append_column("open_begin", latest["begin"])
    )


def _count_open(
    owner: np.ndarray,
    begin: np.ndarray,
    end: np.ndarray,
    waiter: np.ndarray,
    wait_begin: np.ndarray,
) -> np.ndarray:
    """Count each waiter's own open intervals with a sweep line. On ties, ends sort first and begins sort last."""
    deltas = np.repeat([-1, 0, 1], [len(end), len(wait_begin), len(begin)])
    order = np.lexsort(
        (
            np.concatenate([end, wait_begin, begin]),
            np.concatenate([owner, waiter, owner]),
        )
    )
    running_count = np.empty_like(deltas)
    running_count[order] = np.cumsum(deltas[order])
    return running_count[deltas == 0]


def _last_open_of_others(
    owner: np.ndarray,
    begin: np.ndarray,
    end: np.ndarray,
    waiter: np.ndarray,
    wait_begin: np.ndarray,
) -> np.ndarray:
    """Return, for each waiter, the highest index of an open interval with a different owner, or -1.

    Builds a segment tree in which each node at level k covers 2^k intervals and stores their latest end, its owner,
    and the latest end among the other owners. The search is vectorized over all waiters and runs backward from
    `wait_begin`: it ascends the tree, skipping segments with no match, then descends into the first one with a match.
    """
    levels = [(end, owner, np.full_like(end, _NEVER))]
    while num_pairs := len(levels[-1][0]) // 2:
        ends, owners, other_ends = (
            values[: 2 * num_pairs].reshape(num_pairs, 2).T for values in levels[-1]
        )
        runner_up_end = np.where(owners[0] == owners[1], _NEVER, ends.min(axis=0))
        latest_owner = np.where(ends[0] > ends[1], owners[0], owners[1])
        levels.append(
            (
                ends.max(axis=0),
                latest_owner,
                np.maximum(other_ends.max(axis=0), runner_up_end),
            )
        )

    remaining = np.searchsorted(begin, wait_begin)
    level_indices = range(len(levels))
    for level, compare in [
        *((k, np.equal) for k in level_indices),
        *((k, np.greater) for k in reversed(level_indices)),
    ]:
        ends, owners, other_ends = levels[level]
        lowest_bit = remaining & -remaining
        active = np.flatnonzero(compare(lowest_bit, 2**level))
        segment = (remaining[active] >> level) - 1
        latest_end = np.where(
            owners[segment] == waiter[active], other_ends[segment], ends[segment]
        )
        remaining[active[latest_end <= wait_begin[active]]] -= 2**level
    return remaining - 1
