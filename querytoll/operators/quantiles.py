"""Exact percentiles per group, without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from querytoll.operators.joins import null_safe_join

# Log-scale histogram bands per factor of e. Each is 0.4% wide, and fewer than 23,000 cover the bigint range.
_BANDS = 256


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's `row_count` n and, for each named percentile p, the value at rank ceil(p * n / 100).

    Duplicate values are counted map-side. A histogram of narrow bands then locates the band containing
    each target rank, and only those bands are sorted, each independently. Null keys form a group;
    `value_col` must not contain nulls.
    """
    band = expr(
        f"floor(signum({value_col}) * log1p(abs(double({value_col}))) * {_BANDS})"
    )
    ranks = {
        name: f"({percentile} * row_count + 99) div 100"
        for name, percentile in percentiles.items()
    }

    # Both uses of the counts reuse the same shuffle, so `df` is scanned once.
    value_counts = df.groupBy(*keys, value_col).count().withColumn("band", band)
    band_window = Window.partitionBy(*keys).orderBy("band")
    count_cols = {
        "below": zeroifnull(
            F.sum("size").over(band_window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        "row_count": F.sum("size").over(
            band_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    target_bands = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("count").alias("size"))
        .withColumns(count_cols)
        .filter(
            " OR ".join(
                f"{rank} BETWEEN below + 1 AND below + size" for rank in ranks.values()
            )
        )
    )

    value_window = Window.partitionBy("band", *keys).orderBy(value_col)
    return (
        null_safe_join(value_counts, target_bands, ["band", *keys])
        .withColumn("reached", col("below") + F.sum("count").over(value_window))
        .groupBy(*keys, "row_count")
        .agg(
            *(
                expr(f"min(if(reached >= {rank}, {value_col}, NULL)) AS {name}")
                for name, rank in ranks.items()
            )
        )
    )
