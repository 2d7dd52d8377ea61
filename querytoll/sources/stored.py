"""Versioned output tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a job that fails midway loses data, and one that
updates a table would delete its own input. Instead, each write goes to a new folder under `data/`, and a
small manifest in `versions/` then lists the current folders. The manifest also stores the job's progress,
so data and progress are committed atomically. Only one job may write to a table at a time.

A run deletes its own superseded writes, so a stream's storage stays bounded. It never deletes
files from earlier runs; `unused_paths` lists those.
"""

import json
import uuid
from collections import Counter, deque
from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from querytoll.operators.sizing import has_small_inputs
from querytoll.session import unsorted_writer
from querytoll.sources.files import Folder

# Compact a partition once appends have fragmented it into this many folders.
COMPACTION_THRESHOLD = 16


def distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column, such as a date. Expects at most one value per file."""
    return [row[column] for row in rows.select(column).distinct().collect()]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _version_file(version_number: int) -> str:
    return f"versions/{version_number:012d}.json"


class StoredTable:
    """A Parquet table in `path`, optionally partitioned by one non-null column of dates, integers or path-safe strings.

    The last `keep_versions` versions are retained for readers that are still using them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        keep_versions: int = 3,
    ) -> None:
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        self._kept_versions: deque[set[str]] = deque(maxlen=keep_versions)
        self._made: dict[str, set[str]] = {}
        self.spark = spark
        self.partition_by = partition_by
        self.folder = Folder(spark, path)
        self._version = {
            "number": 0,
            "schema": None,
            "folders": [],
            "write": None,
            "progress": {},
        }
        if manifests := self.folder.names("versions"):
            self._version = json.loads(
                self.folder.read_text(f"versions/{manifests[-1]}")
            )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed, even an empty one."""
        return self._version["number"] > 0

    @property
    def progress(self) -> Mapping[str, Any]:
        """The progress metadata accumulated over all commits."""
        return self._version["progress"]

    @property
    def last_write(self) -> str:
        """The output folder of the latest write."""
        return f"{self.folder.path}/{self._version['write']}"

    def partitions(self) -> list[str]:
        """Return the partition values of a partitioned table as strings."""
        return sorted(set(map(_parse_partition_value, self._version["folders"])))

    def paths(self, partitions: Collection | None = None) -> list[str]:
        """Return the data folders of the current version, optionally restricted to `partitions`."""
        requested = None if partitions is None else set(map(str, partitions))
        folders = (
            name
            for name in self._version["folders"]
            if requested is None or _parse_partition_value(name) in requested
        )
        return [f"{self.folder.path}/{name}" for name in folders]

    def unused_paths(self) -> list[str]:
        """Return paths orphaned by superseded or incomplete writes. They are safe to delete while no job is running."""
        write_dirs = [f"data/{write_dir}" for write_dir in self.folder.names("data")]
        candidates = {
            name
            for write_dir in write_dirs
            for name in self._folders_of(write_dir) or [write_dir]
        }
        candidates.update(
            f"versions/{name}" for name in self.folder.names("versions")[:-1]
        )
        return [
            f"{self.folder.path}/{name}"
            for name in sorted(candidates.difference(self._version["folders"]))
        ]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current version, optionally restricted to `partitions`."""
        return self._load(self.paths(partitions))

    def read_last_write(self) -> DataFrame:
        """Read only the rows that the latest write added or replaced."""
        return self._load(
            [path for path in self.paths() if path.startswith(self.last_write)]
        )

    def plus(self, rows: DataFrame, partitions: Collection | None = None) -> DataFrame:
        """Union `rows` with the stored rows, if any, in preparation for a merge."""
        return (
            rows.unionByName(self.read(partitions)) if self.paths(partitions) else rows
        )

    def append(
        self,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        **progress: Any,
    ) -> None:
        """Append `rows` and record `progress` in the same commit.

        The most fragmented partition is compacted first if it has reached the threshold, applying `merge` if given.
        """
        folder_counts = Counter(
            map(_parse_partition_value, self._version["folders"])
            if self.partition_by
            else ()
        )
        if to_compact := [
            partition
            for partition, count in folder_counts.most_common(1)
            if count >= COMPACTION_THRESHOLD
        ]:
            self.replace_partitions(
                merge(self.read(to_compact)) if merge else self.read(to_compact),
                to_compact,
            )
        write_dir, new_folders = self._stage(rows)
        self._publish(rows, write_dir, self._version["folders"] + new_folders, progress)

    def append_missing(self, rows: DataFrame, *key: str, **progress: Any) -> None:
        """Append only the rows whose `key` is not already in their partition, making the append idempotent."""
        if self.paths():
            existing_df = self.read(
                distinct_values(rows, self.partition_by) if self.partition_by else None
            )
            rows = rows.join(existing_df, list(key), "left_anti").select(rows.columns)
        self.append(rows, **progress)

    def replace(self, rows: DataFrame, **progress: Any) -> None:
        """Overwrite the whole table with `rows` and record `progress` in the same commit."""
        self._publish(rows, *self._stage(rows), progress)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection = (), **progress: Any
    ) -> None:
        """Overwrite the partitions present in `rows`, clear any others listed in `partitions`, and keep the rest."""
        write_dir, new_folders = self._stage(rows, partitions)
        replaced_partitions = {
            *map(str, partitions),
            *map(_parse_partition_value, new_folders),
        }
        retained_folders = [
            name
            for name in self._version["folders"]
            if _parse_partition_value(name) not in replaced_partitions
        ]
        self._publish(rows, write_dir, retained_folders + new_folders, progress)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _load(self, paths: list[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        schema = StructType.fromJson(self._version["schema"])
        reader = self._reader().schema(schema)
        if paths:
            reader = reader.option("basePath", f"{self.folder.path}/data")
        return reader.load(paths).selectExpr(*schema.names)

    def _write(self, rows: DataFrame, write_dir: str, partitions: Collection) -> None:
        if self.partition_by and has_small_inputs(rows):
            # Without an explicit repartition, a single task would write all the small files sequentially.
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition_by
            )
        elif self.partition_by:
            # Rebalancing yields few files per partition while still splitting a skewed partition across tasks.
            rows = rows.hint("rebalance", self.partition_by)
        rows.write.parquet(
            f"{self.folder.path}/{write_dir}", partitionBy=self.partition_by
        )

    def _folders_of(self, write_dir: str) -> list[str]:
        names = self.folder.names(write_dir)
        return [f"{write_dir}/{name}" for name in names if "=" in name] or (
            [write_dir] if names else []
        )

    def _stage(
        self, rows: DataFrame, partitions: Collection = ()
    ) -> tuple[str, list[str]]:
        write_dir = f"data/write=v{self._version['number'] + 1}-{uuid.uuid4().hex[:12]}"
        self._write(rows, write_dir, partitions)
        return write_dir, self._folders_of(write_dir)

    def _publish(
        self,
        rows: DataFrame,
        write_dir: str,
        folders: list[str],
        progress: Mapping[str, Any],
    ) -> None:
        version = {
            "number": self._version["number"] + 1,
            "schema": rows.schema.jsonValue(),
            "folders": folders,
            "write": write_dir,
            "progress": {**self.progress, **progress},
        }
        manifest_path = _version_file(version["number"])
        if any(
            f"versions/{manifest}" >= manifest_path
            for manifest in self.folder.names("versions")
        ):
            raise FileExistsError(
                f"another job has written to {self.folder.path} meanwhile"
            )
        self.folder.create_text(manifest_path, json.dumps(version))
        self._version = version
        self._kept_versions.append({manifest_path, *folders})
        self._made |= {
            manifest_path: {manifest_path},
            write_dir: {folder for folder in folders if folder.startswith(write_dir)},
        }
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        """Delete this instance's manifests, write folders and partition folders that no retained version references."""
        referenced_paths = set().union(*self._kept_versions)
        for root_path, tracked_paths in list(self._made.items()):
            for name in (
                tracked_paths - referenced_paths
                if tracked_paths & referenced_paths
                else [root_path]
            ):
                self.folder.remove(name)
            tracked_paths &= referenced_paths
            if not tracked_paths:
                del self._made[root_path]


class UnshuffledTable(StoredTable):
    """A partitioned table that skips the shuffle on large writes, for data where each task holds few partitions."""

    def _write(self, rows: DataFrame, write_dir: str, partitions: Collection) -> None:
        if has_small_inputs(rows):
            super()._write(rows, write_dir, partitions)
        else:
            unsorted_writer(rows).parquet(
                f"{self.folder.path}/{write_dir}", partitionBy=self.partition_by
            )
