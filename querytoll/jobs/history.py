"""Maintain a deduplicated history with one row per statement view entry.

Each history row has the log columns from the entry's most recent collection, plus `copies`,
`first_collected` and `log_date`.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from querytoll.catalog import query
from querytoll.jobs.ingest import parse_and_quarantine
from querytoll.jobs.loads import LOADS_PER_COMMIT, FeedFiles, merge_loads
from querytoll.operators.lineage import materialise, new_folder
from querytoll.operators.sieves import SIEVE_CAPACITY, BloomFilter
from querytoll.operators.sizing import has_small_inputs
from querytoll.session import with_codegen_method_limit
from querytoll.sources.schemas import ENTRY_KEY, STATEMENT_VIEW
from querytoll.sources.stored import StoredTable, UnshuffledTable, distinct_values
from querytoll.sources.tables import read_table

# Rank by latest collection time, then by longest duration. The other columns are only tiebreakers,
# which make the result independent of load order.
_RANKING_COLUMNS = ("collected_at", "duration_microsec")
_VERSION_COLUMNS = (
    *_RANKING_COLUMNS,
    *(
        column
        for column in STATEMENT_VIEW
        if column not in (*ENTRY_KEY, *_RANKING_COLUMNS)
    ),
)

# The hash only selects candidate duplicates. Rows are merged on the full key, so collisions are harmless.
_ENTRY_HASH = f"xxhash64({', '.join(ENTRY_KEY)})"
# Keys with fewer rows than this can safely be shuffled to a single task.
_HOT_KEY_THRESHOLD = 1000


def _as_entries(log: DataFrame) -> DataFrame:
    collection_exprs = (
        "collected_at",
        "1L AS copies",
        "collected_at AS first_collected",
    )
    return log.selectExpr(*STATEMENT_VIEW, *collection_exprs, "log_date")


def _merge_entries(entries: DataFrame) -> DataFrame:
    merged = entries.groupBy(*ENTRY_KEY, "log_date").agg(
        expr(f"max(struct({', '.join(_VERSION_COLUMNS)})) AS latest"),
        expr("sum(copies) AS copies"),
        expr("min(first_collected) AS first_collected"),
    )
    return merged.select("*", "latest.*").selectExpr(*entries.columns)


def _merge_by_date(entries: DataFrame) -> DataFrame:
    return _merge_entries(entries).hint("rebalance", "log_date")


def _merge_duplicates(entries: DataFrame) -> DataFrame:
    """Deduplicate like `_merge_entries`, but avoid shuffling unique rows. Each task ends up with only a few dates."""
    if has_small_inputs(entries):
        return _merge_entries(entries)
    # With many files the load filter is a large expression, and every scan below evaluates it.
    entries = with_codegen_method_limit(entries)
    observation = Observation()
    counts = entries.groupBy(expr(f"{_ENTRY_HASH} AS entry_hash")).count()
    counts = counts.observe(
        observation,
        expr("count(*) AS entries"),
        expr("count_if(count > 1) AS repeated"),
    )
    duplicate_hashes = materialise(counts.filter("count > 1"))
    if 2 * observation.get["repeated"] > observation.get["entries"]:
        # Most rows are duplicates, so isolating them would cost more than it saves.
        return _merge_by_date(entries)

    if observation.get["repeated"] <= SIEVE_CAPACITY:
        candidates, remaining = BloomFilter.of(
            duplicate_hashes, [["entry_hash"]]
        ).split(entries, [_ENTRY_HASH])
    else:
        # Only the hot keys fit in the Bloom filter. One shuffle both deduplicates the rest and clusters them by date.
        hot_hashes = duplicate_hashes.filter(f"count >= {_HOT_KEY_THRESHOLD}")
        candidates, remaining = BloomFilter.of(hot_hashes, [["entry_hash"]]).split(
            entries, [_ENTRY_HASH]
        )
        remaining = _merge_entries(remaining.repartitionByRange("log_date", *ENTRY_KEY))
    return _merge_by_date(candidates).unionByName(remaining)


def update_history(
    log: FeedFiles, output_dir: str, loads_per_commit: int = LOADS_PER_COMMIT
) -> StoredTable:
    """Upsert entries from unprocessed log files into `history/`."""
    history = UnshuffledTable(log.spark, f"{output_dir}/history", "log_date")
    return merge_loads(
        log,
        history,
        _as_entries,
        _merge_duplicates,
        loads_per_commit,
        from_elsewhere="copies = 0",
    )


def _find_missing_entries(dumped: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate the `dumped` rows, which have `copies = 0`, and return the entries missing from `existing`.

    Existing keys that may occur in the dumps are unioned in with `copies = 1`, which avoids a join and its shuffles.
    """
    keys = (
        BloomFilter.of(dumped, [ENTRY_KEY])
        .sift(existing, ENTRY_KEY)
        .selectExpr(*ENTRY_KEY, "log_date", "1L AS copies")
    )
    return _merge_entries(dumped.unionByName(keys, allowMissingColumns=True)).filter(
        "copies = 0"
    )


def backfill_history(lines: DataFrame, output_dir: str) -> DataFrame:
    """Insert missing entries from dump `lines` into an existing `history/` and return entry counts per date.

    Backfilled entries have `copies = 0` and null collection times, so a log row that arrives later takes precedence.
    Malformed lines are written to `quarantine/`.
    """
    spark = lines.sparkSession
    history = StoredTable(spark, f"{output_dir}/history", "log_date")
    history_before = history.read()

    accepted = parse_and_quarantine(
        lines, StoredTable(spark, f"{output_dir}/quarantine")
    )
    backfill_rows = accepted.withColumn(
        "collected_at", expr("CAST(NULL AS TIMESTAMP_NTZ)")
    )
    dumped = _as_entries(backfill_rows).withColumn("copies", expr("0L"))
    dates = distinct_values(accepted, "log_date")
    history.append(_find_missing_entries(dumped, history.read(dates)))

    stages = {
        "before": history_before,
        "dumped": _merge_entries(dumped),
        "after": history.read(),
    }
    stage_dfs = (
        df.selectExpr("log_date", f"'{stage}' AS stage") for stage, df in stages.items()
    )
    return (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy("log_date")
        .agg(
            *(
                expr(f"count_if(stage = '{stage}') AS entries_{stage}")
                for stage in stages
            )
        )
        .withColumn("inserted", expr("entries_after - entries_before"))
        .withColumn("already_known", expr("entries_dumped - inserted"))
        .select(
            "log_date", "entries_before", "inserted", "already_known", "entries_after"
        )
    )


@query
def history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all loads and return one row per log entry, with its collection count and first and last collection."""
    history = update_history(
        FeedFiles(spark, data_dir), output_dir or new_folder(spark, "history")
    ).read()
    entries = history.select(
        *ENTRY_KEY, "duration_microsec", "copies", "first_collected", "collected_at"
    )
    return entries.withColumnRenamed("collected_at", "last_collected")


@query
def export_backfill_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the history from the log, backfill it from the text dumps, and count the inserted entries per day."""
    output_dir = output_dir or new_folder(spark, "backfill")
    update_history(FeedFiles(spark, data_dir), output_dir, loads_per_commit=366)
    return backfill_history(read_table(spark, data_dir, "statement_export"), output_dir)
