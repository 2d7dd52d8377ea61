"""Reports stored as headerless CSV, for people and for tools that can't read Parquet."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, regexp_extract

from querytoll.operators.lineage import checkpoint
from querytoll.operators.ordering import BLOCK, POSITION, number_blocks
from querytoll.sources.stored import StoredTable

# Quote every field and disable trimming so that whitespace, quotes, commas and line breaks survive a round trip.
TEXT_OPTIONS = {
    "header": "false",
    "quoteAll": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_printed(df: DataFrame, path: str) -> None:
    """Write sorted rows of strings as CSV to a new folder. Concatenating the part files in order gives the report."""
    df.write.options(**TEXT_OPTIONS).csv(path)


def read_numbered(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read the CSV report in `path`, adding each record's position as `row_num`."""
    records = spark.read.options(**TEXT_OPTIONS).csv(
        path, ", ".join(f"{field} string" for field in fields)
    )
    # Each part file is read sequentially by a single task, so the id increases in record order.
    positioned_df = records.select(
        *fields,
        regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
        .cast("int")
        .alias(BLOCK),
        monotonically_increasing_id().alias(POSITION),
    )
    return number_blocks(checkpoint(positioned_df.fillna("")))


class PrintedTable(StoredTable):
    """A table that stores one CSV report per partition."""

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("csv").options(**TEXT_OPTIONS)

    def _write(self, rows: DataFrame, write_dir: str, partitions: Collection) -> None:
        writer = rows.write.options(**TEXT_OPTIONS)
        writer.save(
            f"{self.folder.path}/{write_dir}",
            format="csv",
            partitionBy=self.partition_by,
        )
        # Spark skips empty partitions, so create an empty file for each report that has no rows.
        expected_dirs = {f"{self.partition_by}={partition}" for partition in partitions}
        for missing_dir in expected_dirs.difference(self.folder.names(write_dir)):
            self.folder.create_text(f"{write_dir}/{missing_dir}/part-00000.csv", "")
