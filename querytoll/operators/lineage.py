"""Checkpoint and materialise intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from querytoll.session import unsorted_writer
from querytoll.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_folders: ContextVar[list[Folder] | None] = ContextVar("short_lived", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="querytoll-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def persistent_folder(spark: SparkSession, name: str) -> str:
    """Return a path in the shared directory that is stable across calls."""
    return f"{shared_folder(spark)}/{name}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, preserving its partitioning and ordering."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, divided_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a new Parquet table in the shared directory, kept until the application exits, and read it back.

    Unlike a checkpoint, this loses the ordering, but downstream steps get column pruning and accurate size statistics
    for join planning. The table is partitioned by the `divided_by` columns, so filters on them get partition pruning.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_folder(spark, "intermediate"))
    writer = unsorted_writer(df).partitionBy(*divided_by) if divided_by else df.write
    writer.parquet(folder.path, mode="errorifexists")
    if (temp_folders := _temp_folders.get()) is None:
        folder.file_system.deleteOnExit(folder.hadoop_path())
    else:
        temp_folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """On exit, delete the tables that `materialise` created in this context. Intended for long-running applications."""
    temp_folders: list[Folder] = []
    token = _temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in temp_folders:
            folder.file_system.delete(folder.hadoop_path(), True)
