"""Spark session setup for the CLI and tests. The library also works with any other session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of the smaller side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM doesn't JIT-compile longer methods, so skip whole-stage codegen for stages that would exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_OPEN_FILES = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("querytoll").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilisation, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _with_setting(df: DataFrame, key: str, value: str) -> DataFrame:
    """Bind `df` to a cloned session with `key` set; changing the original would break other threads' planned writes."""
    cloned_session = df._jdf.sparkSession().cloneSession()
    cloned_session.conf().set(key, value)
    dataset_class = df.sparkSession._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(cloned_session, df._jdf.logicalPlan()), df.sparkSession
    )


def with_codegen_method_limit(df: DataFrame) -> DataFrame:
    """Keep generated methods for `df` and derived DataFrames small enough to JIT-compile, in any session."""
    key = "spark.sql.codegen.hugeMethodLimit"
    return _with_setting(df, key, SETTINGS[key])


def unsorted_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for a partitioned table where each task writes to only a few partitions.

    Each task keeps one file open per partition instead of sorting. Past the open file limit, it sorts the rest.
    """
    return _with_setting(
        df, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    ).write
