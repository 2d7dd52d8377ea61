"""Find a table's frequent values (heavy hitters) without shuffling its long tail of rare values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

_BUCKETS_PER_RESULT = 64
_MAX_ONE_IN = 100_000


def frequent_values(df: DataFrame, keys: Sequence[str], one_in: int) -> DataFrame:
    """Return the `keys` found in at least 1 / `one_in` of the rows, with their exact `count` and the `total` row count.

    The first pass counts rows per hash bucket. A frequent value can only be in a frequent bucket, so the
    second pass counts only the values in those buckets.
    """
    if not 1 <= one_in <= _MAX_ONE_IN:
        raise ValueError(f"one_in must lie between 1 and {_MAX_ONE_IN}, not {one_in}")
    hashed = df.select(
        *keys, pmod(xxhash64(*keys), lit(one_in * _BUCKETS_PER_RESULT)).alias("bucket")
    )
    is_frequent = f"count * {one_in} >= total"
    buckets = hashed.groupBy("bucket").count()
    frequent_buckets = buckets.withColumn(
        "total", buckets.select(F.sum("count")).scalar()
    ).filter(is_frequent)
    # Safe to broadcast: at most `one_in` buckets can reach the threshold.
    candidates = hashed.join(broadcast(frequent_buckets.drop("count")), "bucket")
    return candidates.groupBy(*keys, "total").count().filter(is_frequent)
