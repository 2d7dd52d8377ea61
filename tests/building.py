"""Builders for small test input tables. All hosts, users and statements are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from querytoll.plans.parameters import DEFAULT_CLOCK, DEFAULT_PARAMETERS
from querytoll.sources.schemas import TABLES, ddl
from querytoll.sources.tables import FEED_TIMES, Feeds

# A Wednesday inside the default report window.
NOON = datetime(2024, 4, 3, 12)
MAX_BIGINT = 2**63 - 1

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(**offset: float) -> datetime:
    """Return a timestamp relative to `NOON`, e.g. `at(minutes=-5)`."""
    return NOON + timedelta(**offset)


def logged(start_time: datetime = NOON, **changes: Any) -> dict:
    """Build a valid `statement_log` row for a one-second execution, collected five minutes after it started."""
    return {
        "start_time": start_time,
        "host": "db1",
        "port": 30003,
        "connection_id": 1,
        "network_message_id": 0,
        "statement_execution_id": 0,
        "statement_hash": "h1",
        "operation": "EXECUTE",
        "app_user": "ann",
        "db_user": "APP",
        "application_source": "shop",
        "error_code": 0,
        "error_text": "",
        "parameters": "",
        "duration_microsec": 1_000_000,
        "cpu_time": 500_000,
        "lock_wait_duration": 0,
        "records": 1,
        "memory_size": 2**30,
        "statement_string": "SELECT * FROM T",
        "collected_at": start_time + timedelta(minutes=5),
        **changes,
    }


def make_timing(
    message_id: int, server_duration: int | None = 1000, **changes: Any
) -> dict:
    """Build a `network_io` row with the same default connection as `logged`."""
    message_key = {
        "host": "db1",
        "port": 30003,
        "connection_id": 1,
        "message_id": message_id,
    }
    return {
        **message_key,
        "server_duration": server_duration,
        "collected_at": at(minutes=5),
        **changes,
    }


def sample(
    execution_id: int, host: str | None, port: int, memory_size: int | None
) -> dict:
    """Build a `location_stats` row."""
    return dict(
        zip(
            TABLES["location_stats"],
            (execution_id, host, port, memory_size, NOON),
            strict=True,
        )
    )


def make_definition(report_id: int, **changes: Any) -> dict:
    """Build a `report_definitions` row with default parameters and a time range covering the whole log."""
    defaults = {
        name: value
        for name, value in vars(DEFAULT_PARAMETERS).items()
        if name in TABLES["report_definitions"]
    }
    clock_fields = {
        "as_of": DEFAULT_CLOCK.now,
        "utc_offset_s": DEFAULT_CLOCK.utc_offset_s,
    }
    return {
        **defaults,
        **clock_fields,
        "report_id": report_id,
        "begin_time": "MIN",
        "end_time": "MAX",
        **changes,
    }


def _to_arrow(table: str, rows: Iterable[dict | tuple]) -> pa.Table:
    columns = TABLES[table]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() == columns.keys() for record in records)
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, table: str, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    """Create a DataFrame from `rows` with the declared schema of `table`."""
    return spark.createDataFrame(_to_arrow(table, rows), ddl(table))


def make_log(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a `statement_log` DataFrame."""
    return make_df(spark, "statement_log", rows)


def make_feeds(
    spark: SparkSession, log: Iterable, network: Iterable = (), locations: Iterable = ()
) -> Feeds:
    """Create the three input DataFrames of a report."""
    return Feeds(
        *(
            make_df(spark, table, rows)
            for table, rows in zip(FEED_TIMES, (log, network, locations))
        )
    )


def add_files(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Add one Parquet file to each given table under `data_dir`, simulating the collector."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow(table, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return str(data_dir)
