"""Readers for the input tables, each a Parquet file or folder named `<table>.parquet` in the data folder."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from querytoll.operators.joins import ROW_INDEX
from querytoll.operators.sieves import BloomFilter
from querytoll.operators.sizing import is_small
from querytoll.sources.arrivals import file_path
from querytoll.sources.files import Folder
from querytoll.sources.schemas import LOG_KEYS, check_schema, ddl
from querytoll.sources.stored import distinct_values

# The three monitoring feeds and their timestamp columns.
FEED_TIMES = {
    "statement_log": "start_time",
    "network_io": "collected_at",
    "location_stats": "collected_at",
}
# Optional log column holding the path of each row's source file.
LOG_FILE = "log_file"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return check_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def read_optional_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame with its schema if it doesn't exist."""
    if Folder(spark, data_dir).exists(f"{table}.parquet"):
        return read_table(spark, data_dir, table)
    return spark.createDataFrame([], ddl(table)).limit(0)


def read_log(spark: SparkSession, data_dir: str, indexed: bool = False) -> DataFrame:
    """Read the statement log. If `indexed`, add `ROW_INDEX` so that a join can salt even exact duplicates."""
    log = read_table(spark, data_dir, "statement_log")
    return with_row_index(log) if indexed else log


def with_row_index(scan_df: DataFrame) -> DataFrame:
    """Add `ROW_INDEX` to a DataFrame read directly from Parquet files."""
    return scan_df.selectExpr("*", f"_metadata.row_index AS {ROW_INDEX}")


@dataclass(frozen=True)
class Feeds:
    """The inputs of a report. `locations` may be omitted if the report doesn't show memory per location."""

    log: DataFrame
    network: DataFrame
    locations: DataFrame | None = None

    def __post_init__(self) -> None:
        for table, df in self.by_name().items():
            check_schema(df, table)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, with_locations: bool = True
    ) -> Self:
        """Read the feeds from a data folder."""
        log = read_log(spark, data_dir, indexed=True).withColumn(LOG_FILE, file_path())
        network = read_table(spark, data_dir, "network_io")
        return cls(
            log,
            network,
            read_table(spark, data_dir, "location_stats") if with_locations else None,
        )

    def with_log(self, log: DataFrame) -> Self:
        """Return a copy with a subset of the log, such as a time window, and the other feeds prefiltered to match.

        Parquet data skipping doesn't work on `timestamp_ntz` columns, so a narrow scan first finds the files that
        contain the subset. All later scans, most importantly the SQL text scan, open only those files.
        """
        if LOG_FILE in log.columns and not is_small(self.log):
            log = log.filter(col(LOG_FILE).isin(distinct_values(log, LOG_FILE)))
        return replace(self.sifted_for(log), log=log)

    def sifted_for(self, log: DataFrame) -> Self:
        """Use a Bloom filter at scan time to drop nearly all network timings and location samples unmatched in `log`.

        Filtering is by join key and never by time, because late-arriving rows must still be included.
        """
        bloom_filter = BloomFilter.of(
            log, [list(keys.values()) for keys in LOG_KEYS.values()]
        )
        feeds = self.by_name()
        filtered_feeds = {
            name: bloom_filter.sift(feeds[name], list(LOG_KEYS[name]))
            for name in feeds.keys() & LOG_KEYS.keys()
        }
        return replace(
            self,
            network=filtered_feeds["network_io"],
            locations=filtered_feeds.get("location_stats"),
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the available feeds, keyed by table name."""
        feeds = zip(FEED_TIMES, (self.log, self.network, self.locations))
        return {table: df for table, df in feeds if df is not None}
