"""Helpers for running checkpointed streaming queries with exactly-once sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from querytoll.operators.lineage import materialise, short_lived_intermediates
from querytoll.sources.schemas import ddl
from querytoll.sources.stored import StoredTable, distinct_values

# Keep state on disk in RocksDB, because a backlog can produce more state in one batch than fits in executor heaps.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size limit for a file stream.

    Attributes:
        every: processing-time trigger interval, e.g. "5 minutes". If None, process the available files and stop.
        files_per_batch: maximum number of files per batch, oldest first. If None, there is no limit.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, data_dir: str, table: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(ddl(table))
    if pace.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # A glob can also match a single file; a plain path would have to be a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, pace: TriggerConfig
) -> StreamingQuery:
    """Start a checkpointed query, applying `_DEFAULT_SETTINGS` for any keys the session has not set.

    A query copies the session config when it starts, so the defaults can be unset right afterwards.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    missing_keys = [
        key for key in _DEFAULT_SETTINGS if spark.conf.get(key, None) is None
    ]
    try:
        for key in missing_keys:
            spark.conf.set(key, _DEFAULT_SETTINGS[key])
        return (
            writer.option("checkpointLocation", f"{path}-checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def append_files(df: DataFrame, path: str, pace: TriggerConfig) -> StreamingQuery:
    """Append a stream to the Parquet directory `path`. Spark's file sink only exposes committed batches to readers."""
    return _start_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        path,
        pace,
    )


def has_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to `table`. Spark replays the in-flight batch on restart."""
    last_batch_id = table.progress.get("batch", -1)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise RuntimeError(
            f"{table.folder.path} is at batch {last_batch_id} but its checkpoint at {batch_id}; restore both"
        )
    return batch_id == last_batch_id


def update_table(
    df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    pace: TriggerConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch(batch, batch_id)` for each batch not yet committed to `table`.

    The callback must write `table` last, passing `batch=batch_id`.
    """

    def process_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            # Force evaluation: stateful operators only commit their state if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            with short_lived_intermediates():
                process_batch(batch, batch_id)

    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode(mode).foreachBatch(process_if_uncommitted),
        table.folder.path,
        pace,
    )


def union_with_stored_dates(df: DataFrame, table: StoredTable) -> DataFrame:
    """Union `df` with the matching date partitions of `table`, so the caller can merge and overwrite them."""
    if not table.paths():
        return df
    df = materialise(df)
    return table.plus(df, distinct_values(df, table.partition_by))


def await_termination(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
