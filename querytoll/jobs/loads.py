"""Incrementally merge a feed's files into a table. A load is all rows collected on one date.

Hosts deliver out of order and use their own clocks, so a timestamp watermark can't track what has been merged.
The table tracks *load parts* instead: a part is the rows of one load in one file.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    to_date,
)

from querytoll.functions.fingerprints import fingerprint
from querytoll.sources.arrivals import file_path, get_file_signatures, filter_by_files
from querytoll.sources.schemas import TABLES, check_schema, ddl
from querytoll.sources.stored import StoredTable
from querytoll.sources.tables import FEED_TIMES

# Merge a backlog a month at a time, so each date partition is rewritten once or twice instead of once per late load.
LOADS_PER_COMMIT = 31
# The progress to record when a table is written outside `merge_loads`, leaving its rows untracked by any load part.
EMPTY_MERGE_STATE = {"merged": (), "waiting": (), "dates": ()}


class LoadPart(NamedTuple):
    """The rows of one `load` in one `file`, and their partition `dates`. `content` identifies the file."""

    content: str
    load: str
    dates: list[str]
    feed: str
    file: str
    stamp: str

    @property
    def key(self) -> tuple[str, str]:
        """The deduplication key, which is stable across redeliveries of this part."""
        return self.content, self.load


@dataclass(frozen=True)
class FeedFiles:
    """The files of one `source` in a data folder. `skip_copies` deduplicates files that have identical rows."""

    spark: SparkSession
    data_dir: str
    source: str = "statement_log"
    skip_copies: bool = True

    @property
    def path(self) -> str:
        """The path of the feed's file or folder."""
        return f"{self.data_dir.rstrip('/')}/{self.source}.parquet"

    def pieces(self, known_parts: Iterable[LoadPart]) -> list[LoadPart]:
        """List the load parts of all current files, reusing `known_parts` to avoid scanning unchanged files."""
        signatures = get_file_signatures(self.spark, self.path)
        parts = [
            part for part in known_parts if signatures.get(part.file) == part.stamp
        ]
        if not (new_files := signatures.keys() - {part.file for part in parts}):
            return parts
        check_schema(self.spark.read.parquet(self.path), self.source)
        row_hash, _ = fingerprint(TABLES[self.source]).values()
        checksum = F.sum(
            row_hash.cast("decimal(20, 0)") if self.skip_copies else lit(0)
        )
        dates = sort_array(collect_set("log_date")).cast("array<string>")
        part_stats = (
            self._scan(new_files)
            .groupBy(file_path(), "load")
            .agg(dates, checksum)
            .collect()
        )
        checksums = defaultdict(int)
        for file, _, _, part_checksum in part_stats:
            checksums[file] += int(part_checksum)
        for file, load, part_dates, _ in part_stats:
            content_id = (
                str(checksums[file])
                if self.skip_copies
                else f"{file} {signatures[file]}"
            )
            parts.append(
                LoadPart(
                    content_id,
                    load.isoformat(),
                    part_dates,
                    self.path,
                    file,
                    signatures[file],
                )
            )
        return parts

    def rows_of(self, parts: Iterable[LoadPart]) -> DataFrame:
        """Read the rows of `parts` and add a `log_date` column."""
        loads_by_file = defaultdict(set)
        files_by_loads = defaultdict(list)
        for part in parts:
            loads_by_file[part.file].add(part.load)
        for file, loads in loads_by_file.items():
            files_by_loads[frozenset(loads)].append(file)
        predicates = (
            file_path().isin(files) & col("load").isin(sorted(loads))
            for loads, files in files_by_loads.items()
        )
        is_selected = array_contains(array(lit(False), *predicates), True)
        return self._scan(loads_by_file).filter(is_selected).drop("load")

    def _scan(self, files: Collection[str]) -> DataFrame:
        df = filter_by_files(
            self.spark.read.schema(ddl(self.source)).parquet(self.path), files
        )
        return df.withColumns(
            {
                "log_date": to_date(FEED_TIMES[self.source]),
                "load": to_date("collected_at"),
            }
        )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def merge_loads(
    feed: FeedFiles,
    table: StoredTable,
    prepare: Callable[[DataFrame], DataFrame] = _identity,
    merge: Callable[[DataFrame], DataFrame] = _identity,
    loads_per_commit: int = LOADS_PER_COMMIT,
    from_elsewhere: str = "false",
) -> StoredTable:
    """Incrementally merge the files of `feed` into `table`, which is partitioned by `log_date`.

    `prepare` maps feed rows to the table's schema, and `merge` combines prepared rows that share a key. Only new
    files are read and only the affected partitions are rewritten, in the same commit that records their load parts.

    Old files may expire from the feed. However, if a file is removed and a new one contains the same load, as after a
    rewrite or compaction, the new file replaces it: its partitions are rebuilt from the current files, retaining
    only the stored rows that match the SQL predicate `from_elsewhere`.
    """
    merged = {
        part.key: part for part in map(LoadPart._make, table.progress.get("merged", []))
    }
    waiting = map(LoadPart._make, table.progress.get("waiting", []))
    listed = feed.pieces([*merged.values(), *waiting])
    current = {part.key: part for part in reversed(listed)}
    merged |= {key: current[key] for key in merged.keys() & current.keys()}
    removed = [
        part
        for key, part in merged.items()
        if part.feed == feed.path and key not in current
    ]
    pending = [part for key, part in current.items() if key not in merged]

    for loads in batched(sorted({part.load for part in pending}), loads_per_commit):
        new_parts = [part for part in pending if part.load in loads]
        replaced_parts = [
            merged.pop(part.key) for part in removed if part.load in loads
        ]
        tracked_dates = set(table.progress.get("dates", []))
        # An untracked partition was written outside this function and may already contain these rows.
        rebuild_dates = _distinct_dates(replaced_parts) | (
            _distinct_dates(new_parts) - tracked_dates
        )
        affected_dates = _distinct_dates(new_parts) | rebuild_dates
        needs_rebuild = col("log_date").isin(sorted(rebuild_dates))

        input_dfs = [prepare(feed.rows_of(new_parts))]
        if replay_parts := [
            part
            for key, part in merged.items()
            if key in current and rebuild_dates.intersection(part.dates)
        ]:
            input_dfs.append(prepare(feed.rows_of(replay_parts).filter(needs_rebuild)))
        if table.paths(affected_dates):
            input_dfs.append(
                table.read(affected_dates).filter(~needs_rebuild | expr(from_elsewhere))
            )
        merged |= {part.key: part for part in new_parts}
        oldest_load = min(part.load for part in listed)
        table.replace_partitions(
            merge(reduce(DataFrame.unionByName, input_dfs)),
            affected_dates,
            merged=[
                part
                for part in merged.values()
                if part.load >= oldest_load or part.feed != feed.path
            ],
            waiting=[part for part in listed if merged.get(part.key) != part],
            dates=sorted(tracked_dates | affected_dates),
        )
    if not table.exists:
        table.replace(merge(prepare(feed.rows_of([]))))
    return table


def _distinct_dates(parts: Iterable[LoadPart]) -> set[str]:
    return {date for part in parts for date in part.dates}
