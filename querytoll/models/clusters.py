"""Cluster statements into workload classes by duration, CPU, record count and memory."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, log1p, stddev_pop

from querytoll.catalog import query
from querytoll.functions.counters import MAX_VALID_VALUES, executions
from querytoll.functions.operations import is_total
from querytoll.operators.lineage import materialise
from querytoll.sources.tables import read_log

PROFILE_COLUMNS = ("duration_microsec", *MAX_VALID_VALUES)

# Round means to this many decimals so that floating-point summation order can't make equal profiles differ.
_DECIMALS = 9


def statement_profiles(log: DataFrame) -> DataFrame:
    """Return each statement's mean ln(1 + value) of the `PROFILE_COLUMNS`, over executions with valid counters."""
    is_valid = " AND ".join(
        f"{counter} BETWEEN 0 AND {max_value}"
        for counter, max_value in MAX_VALID_VALUES.items()
    )
    return (
        log.filter(is_total())
        .filter(f"statement_hash IS NOT NULL AND duration_microsec >= 0 AND {is_valid}")
        .groupBy("statement_hash")
        .agg(
            executions(),
            *(
                F.round(avg(log1p(counter)), _DECIMALS).alias(counter)
                for counter in PROFILE_COLUMNS
            ),
        )
    )


def cluster_statements(log: DataFrame, classes: int, seed: int = 1) -> DataFrame:
    """Assign statements to `classes` clusters using k-means on their standardized profiles."""
    profiles = materialise(statement_profiles(log))
    stats = profiles.select(
        *(array(avg(counter), stddev_pop(counter)) for counter in PROFILE_COLUMNS)
    ).first()
    if stats[0][0] is None:
        return profiles.selectExpr("statement_hash", "executions", "0 AS cluster_id")
    z_scores = (
        (col(name) - mean) / (std or 1)
        for name, (mean, std) in zip(PROFILE_COLUMNS, stats, strict=True)
    )
    features = profiles.withColumn("features", array_to_vector(array(*z_scores)))
    # The block solver fails if there are fewer distinct points than clusters.
    model = KMeans(
        k=classes,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="cluster_id",
    ).fit(features)
    return model.transform(features).select(
        "statement_hash", "executions", "cluster_id"
    )


@query
def statement_clusters(
    spark: SparkSession, data_dir: str, classes: int = 4
) -> DataFrame:
    """Return each statement's workload class, for planning hosts and limits around a few workload types."""
    return cluster_statements(read_log(spark, data_dir), classes)
