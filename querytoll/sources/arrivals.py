"""Track which input files a job has processed, without opening them.

A job stores one short signature per file with its progress, comparable to what Spark already holds to plan a scan.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, unix_millis


def file_path() -> Column:
    """Return the full path of each row's source file. Only valid directly on a file scan."""
    return col("_metadata.file_path")


def get_file_signatures(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each file in `path` to a signature (size and modification time) that changes when it is rewritten."""
    files = spark.read.format("binaryFile").load(path)
    return dict(
        files.select(
            file_path(), concat_ws("@", "length", unix_millis("modificationTime"))
        ).collect()
    )


def filter_by_files(scan_df: DataFrame, paths: Collection[str]) -> DataFrame:
    """Restrict a scan to the files in `paths`; Spark prunes the others without opening them."""
    return scan_df.filter(file_path().isin(sorted(paths)))
