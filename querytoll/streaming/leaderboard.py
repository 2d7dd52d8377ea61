"""Streaming leaderboard of the top statements by CPU time, computed over deduplicated log rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import StreamingQuery

from querytoll.catalog import query
from querytoll.functions.clock import log_date
from querytoll.functions.counters import CPU_US, in_ms, sum_columns
from querytoll.functions.fingerprints import FINGERPRINT, fingerprint
from querytoll.functions.operations import is_total
from querytoll.operators.lineage import materialise, new_folder
from querytoll.operators.ordering import number_rows
from querytoll.sources.schemas import STATEMENT_VIEW
from querytoll.sources.stored import StoredTable, distinct_values
from querytoll.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    has_batch,
    read_stream,
    update_table,
    await_termination,
)

_BUCKET = "int(pmod(xxhash64(statement_hash), 16)) AS bucket"


def _select_entries(log: DataFrame) -> DataFrame:
    """Select the columns the leaderboard needs, plus a fingerprint of all source columns for deduplication."""
    entries = (
        log.filter(is_total())
        .filter("statement_hash IS NOT NULL")
        .withColumns(fingerprint(STATEMENT_VIEW))
    )
    return entries.select(
        *FINGERPRINT,
        "statement_hash",
        "start_time",
        expr(f"{CPU_US} AS cpu_us"),
        log_date(),
    )


def _filter_new_entries(entries: DataFrame, seen: StoredTable) -> DataFrame:
    """Deduplicate against `seen`. Duplicates share a start time, so only the batch's date partitions are read."""
    if not seen.paths():
        return entries.distinct()
    entries = materialise(entries.distinct())
    return entries.join(
        seen.read(distinct_values(entries, "log_date")), list(FINGERPRINT), "left_anti"
    )


def _aggregate_totals(parts: DataFrame) -> DataFrame:
    by_statement = parts.groupBy("bucket", "statement_hash")
    return by_statement.agg(
        *sum_columns("executions", "cpu_us"), expr("max(last_start) AS last_start")
    )


def _compute_deltas(entries: DataFrame) -> DataFrame:
    metric_exprs = ("1L AS executions", "double(cpu_us)", "start_time AS last_start")
    return _aggregate_totals(
        entries.selectExpr(_BUCKET, "statement_hash", *metric_exprs)
    )


def _get_leader_candidates(totals: StoredTable, leaders: StoredTable) -> DataFrame:
    """Return totals for the current leaders and the statements updated by the last write.

    Totals never decrease, so no other statement can enter the leaderboard.
    """
    if not leaders.exists:
        return totals.read()
    candidate_keys = (
        totals.read_last_write()
        .select("statement_hash")
        .union(leaders.read().select("statement_hash"))
    )
    partial_totals = totals.read(
        distinct_values(candidate_keys.selectExpr(_BUCKET), "bucket")
    )
    return _aggregate_totals(
        partial_totals.join(candidate_keys, "statement_hash", "left_semi")
    )


def start_leaderboard(
    log: DataFrame, output_dir: str, rows: int = 20, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Refresh the top `rows` statements in `leaders/` on every batch.

    `entries/` stores every entry seen. Each batch appends per-statement deltas to `totals/`, which is compacted one
    bucket at a time. Each table records its last batch id, so a restart recovers from a stop between two writes.
    """
    spark = log.sparkSession
    seen = StoredTable(spark, f"{output_dir}/entries", "log_date")
    totals = StoredTable(spark, f"{output_dir}/totals", "bucket")
    leaders = StoredTable(spark, f"{output_dir}/leaders")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not has_batch(seen, batch_id):
            seen.append(_filter_new_entries(batch, seen), batch=batch_id)
        if not has_batch(totals, batch_id):
            totals.append(
                _compute_deltas(seen.read_last_write()),
                merge=_aggregate_totals,
                batch=batch_id,
            )
        limit_increased = rows > leaders.progress.get("places", rows)
        candidates = (
            _aggregate_totals(totals.read())
            if limit_increased
            else _get_leader_candidates(totals, leaders)
        )
        ranked = number_rows(candidates, [desc("cpu_us"), "statement_hash"], limit=rows)
        leaderboard = ranked.select(
            "row_num", "statement_hash", "executions", in_ms("cpu_us"), "last_start"
        )
        leaders.replace(leaderboard, batch=batch_id, places=rows)

    return update_table(_select_entries(log), leaders, process_batch, pace)


@query
def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int = 20,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Return the top statements by cumulative CPU time, counting duplicate rows once."""
    output_dir = output_dir or new_folder(spark, "leaderboard")
    await_termination(
        start_leaderboard(
            read_stream(spark, data_dir, "statement_log", pace), output_dir, rows, pace
        )
    )
    return StoredTable(spark, f"{output_dir}/leaders").read()
