"""Streaming join of executions and their network timings, where either side may arrive first.

Spark's stream-stream join passes every row through the state store and assigns each key to one task, and
message id 0 of a pooled connection is a heavily skewed key. Instead, each batch uses a batch join with hot keys
salted, and only the rows that can still match are buffered for the next batch.

Each stream must arrive in `collected_at` order across batches. Order within a batch does not matter,
and either stream may lag the other by any amount.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from querytoll.catalog import query
from querytoll.functions.clock import HOUR_S, SECOND_US, log_date, microseconds
from querytoll.functions.operations import is_total
from querytoll.operators.joins import find_hot_keys, lookup
from querytoll.operators.lineage import materialise, new_folder
from querytoll.plans.network import MESSAGE_KEY, rename_to_log_keys
from querytoll.sources.stored import StoredTable
from querytoll.sources.tables import with_row_index
from querytoll.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    has_batch,
    read_stream,
    update_table,
    await_termination,
)

# Range join bin size, as a multiple of the time tolerance. Rows are only compared within the same bin (`cell`).
_CELL_DISTANCES = 8


def _union_streams(log: DataFrame, network: DataFrame) -> DataFrame:
    """Union executions and timings, flagged by `is_timing`, with the collection time in microseconds as `at`."""
    collected_us = microseconds("collected_at").alias("at")
    executions = log.filter(is_total()).select(
        *MESSAGE_KEY, collected_us, "start_time", "statement_hash", "duration_microsec"
    )
    timings = rename_to_log_keys(network).select(
        *MESSAGE_KEY, collected_us, "server_duration"
    )
    streams = (
        executions.withColumn("is_timing", lit(False)),
        timings.withColumn("is_timing", lit(True)),
    )
    return DataFrame.unionByName(*streams, allowMissingColumns=True).filter(
        "host IS NOT NULL"
    )


def _find_new_pairs(events: DataFrame, within_us: int) -> DataFrame:
    """Return the matched pairs where at least one side `is_new`; the rest were emitted by an earlier batch."""
    bin_size_us = _CELL_DISTANCES * within_us + 1
    executions = (
        events.filter("NOT is_timing")
        .drop("server_duration")
        .selectExpr("*", f"at div {bin_size_us} AS cell")
    )
    timings = events.filter("is_timing").selectExpr(
        *MESSAGE_KEY,
        f"explode(sequence((at - {within_us}) div {bin_size_us}, (at + {within_us}) div {bin_size_us})) AS cell",
        "server_duration",
        "at AS timed_at",
        "is_new AS is_new_timing",
    )
    join_keys = [*MESSAGE_KEY, "cell"]
    return (
        lookup(
            executions,
            timings,
            join_keys,
            "inner",
            find_hot_keys(executions, [join_keys], spread_by="start_time"),
        )
        .filter(f"abs(timed_at - at) <= {within_us} AND (is_new OR is_new_timing)")
        .select(
            "start_time",
            *MESSAGE_KEY,
            "statement_hash",
            "duration_microsec",
            "server_duration",
        )
        .withColumnRenamed("network_message_id", "message_id")
    )


def _get_pending_rows(events: DataFrame, within_us: int) -> DataFrame:
    """Return the rows that can still match, given the other stream's latest collection time in `events`."""
    log_max_us, network_max_us = events.selectExpr(
        "max(if(is_timing, NULL, at))", "max(if(is_timing, at, NULL))"
    ).first()
    other_max_us = when(col("is_timing"), log_max_us).otherwise(network_max_us)
    return events.filter(
        other_max_us.isNull() | (col("at") + within_us >= other_max_us)
    )


def start_matching(
    log: DataFrame,
    network: DataFrame,
    output_dir: str,
    within_s: int = HOUR_S,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join each execution to every timing of its message collected at most `within_s` apart; append to `pairs/`."""
    pairs = StoredTable(log.sparkSession, f"{output_dir}/pairs", "log_date")
    pending = StoredTable(log.sparkSession, f"{output_dir}/waiting")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events = pending.plus(
            with_row_index(materialise(batch)).withColumn("is_new", lit(True))
        )
        if not has_batch(pairs, batch_id):
            pairs.append(
                _find_new_pairs(events, within_s * SECOND_US).select("*", log_date()),
                batch=batch_id,
            )
        pending.replace(
            _get_pending_rows(events, within_s * SECOND_US).withColumn(
                "is_new", lit(False)
            ),
            batch=batch_id,
        )

    return update_table(_union_streams(log, network), pending, process_batch, pace)


@query
def stream_network_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    within_s: int = HOUR_S,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join executions to the network timings collected within a time tolerance of them, one hour by default."""
    output_dir = output_dir or new_folder(spark, "network-match")
    log, network = (
        read_stream(spark, data_dir, table, pace)
        for table in ("statement_log", "network_io")
    )
    await_termination(start_matching(log, network, output_dir, within_s, pace))
    return StoredTable(spark, f"{output_dir}/pairs").read().drop("log_date")
