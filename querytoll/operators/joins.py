"""Lookup joins and time range joins for large, possibly skewed tables.

No broadcast hints are used: Spark broadcasts a side whose size is below the broadcast threshold and
shuffles it otherwise.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, explode, expr, xxhash64

from querytoll.operators.sizing import (
    SAMPLE_FRACTION,
    is_small,
    with_accurate_size,
    shuffle_partitions,
)

# Optional column with each row's position in its file. Unlike the data columns, it distinguishes exact duplicates.
ROW_INDEX = "row_index"

_MOST_SALTED_KEYS = 1000
_SALTS_PER_PARTITION = 8

# Range join cell (bin) sizes in days. Each window uses the finest grid in which it spans about `_CELLS` cells or fewer.
_CELL_SIZES_DAYS = (1, 256, 65536)
_CELLS = 256


class HotKeys(NamedTuple):
    """The `hashes` of the most frequent join keys, and a column to salt by, which varies within each of those keys."""

    hashes: tuple[int, ...]
    spread_by: str


def find_hot_keys(
    df: DataFrame,
    key_sets: Sequence[Sequence[str]],
    spread_by: str,
    min_rows: int = 10_000,
) -> HotKeys:
    """Sample `df` to find join key values with about `min_rows` rows or more, for any of the `key_sets`.

    Hot keys only affect partitioning, so false positives and false negatives don't change join results.
    The `ROW_INDEX` column, if present, is used for salting instead of `spread_by`.
    """
    spread_by = ROW_INDEX if ROW_INDEX in df.columns else spread_by
    if is_small(df):
        return HotKeys((), spread_by)
    hashes = explode(array(*(xxhash64(*keys) for keys in key_sets))).alias("key_hash")
    counts = (
        df.sample(SAMPLE_FRACTION, seed=0).select(hashes).groupBy("key_hash").count()
    )
    top_keys = (
        counts.filter(f"count >= {min_rows * SAMPLE_FRACTION}")
        .orderBy(desc("count"))
        .take(_MOST_SALTED_KEYS)
    )
    return HotKeys(tuple(key.key_hash for key in top_keys), spread_by)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df`, which may be skewed on any key, to `lookup_df`, which has at most a few rows per key.

    Rows with `hot` keys are salted across all tasks, and their lookup rows are replicated for each salt. Any other
    skewed key is split by adaptive query execution, which needs both sides to come directly from a shuffle.
    `lookup_df` is usually aggregated on the join keys, so Spark would reuse its partitioning; also joining on the key
    hash prevents that, and gives the sort-merge join a fixed-width leading sort key.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _slot"
    df = df.selectExpr("*", key_hash)
    lookup_df = lookup_df.selectExpr("*", key_hash)
    if hot and hot.hashes:
        num_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
        salts_per_key = (
            f"if(_slot IN ({', '.join(map(str, hot.hashes))}), {num_salts}, 1)"
        )
        # Unlike a random salt, this one is deterministic across task retries.
        salt = f"pmod(xxhash64(spark_partition_id(), {hot.spread_by}), {salts_per_key})"
        df = df.withColumn("_slot", expr(f"_slot ^ {salt}"))
        replicated = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {salts_per_key} - 1)) AS _salt"
        )
        lookup_df = replicated.withColumn("_slot", expr("_slot ^ _salt")).drop("_salt")
    return df.join(lookup_df, ["_slot", *keys], how).drop("_slot")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Detect hot keys in `df`, then run `lookup` with them salted by `spread_by`. `df` must be cheap to read twice."""
    return lookup(df, lookup_df, keys, how, find_hot_keys(df, [keys], spread_by))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so that null keys match as they do in `groupBy`."""
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _cell(time_column: str) -> str:
    return f"unix_date(date({time_column})) div _grid"


def range_join(
    df: DataFrame,
    time: str,
    windows: DataFrame,
    begin: str,
    end: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each row to every window that matches its `keys` and contains its `time`, with both bounds inclusive.

    This is an equi-join on date bins (cells), so each row is compared only with nearby windows. Longer windows use
    coarser grids, so one spanning thousands of years needs no more cells than one spanning several months.
    """
    cases = " ".join(
        f"WHEN datediff({end}, {begin}) < {days * _CELLS} THEN {days}"
        for days in _CELL_SIZES_DAYS[:-1]
    )
    binned_windows = (
        with_accurate_size(windows.filter(f"{begin} <= {end}"))
        .selectExpr("*", f"CASE {cases} ELSE {_CELL_SIZES_DAYS[-1]} END AS _grid")
        .selectExpr("*", f"explode(sequence({_cell(begin)}, {_cell(end)})) AS _cell")
    )
    probes = df.selectExpr(
        "*", f"explode(array{_CELL_SIZES_DAYS}) AS _grid"
    ).selectExpr("*", f"{_cell(time)} AS _cell")
    candidates = probes.join(binned_windows, [*keys, "_grid", "_cell"]).drop(
        "_grid", "_cell"
    )
    return candidates.filter(f"{time} BETWEEN {begin} AND {end}")
