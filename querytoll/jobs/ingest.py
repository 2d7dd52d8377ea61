"""Load text dumps of the statement view into a typed table."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from querytoll.catalog import query
from querytoll.functions.clock import log_date
from querytoll.operators.lineage import materialise, new_folder
from querytoll.sources.arrivals import get_file_signatures, filter_by_files
from querytoll.sources.dumps import parse_dumps, read_dump_files
from querytoll.sources.schemas import STATEMENT_VIEW
from querytoll.sources.stored import StoredTable
from querytoll.sources.tables import read_table

_LINE_KEY = ("line_id", "file_name")


class IngestTables(NamedTuple):
    """Output tables: valid typed rows partitioned by start date, and malformed lines with their rejection reason."""

    accepted: StoredTable
    quarantine: StoredTable


def parse_and_quarantine(lines: DataFrame, quarantine: StoredTable) -> DataFrame:
    """Parse dump lines once, append the malformed ones to `quarantine`, and return the valid ones as typed rows."""
    parsed = materialise(
        parse_dumps(lines).withColumn(
            "raw_line", expr("if(reason IS NULL, NULL, raw_line)")
        )
    )
    malformed = parsed.filter("reason IS NOT NULL").select(
        "line_id", "file_name", "raw_line", "reason"
    )
    quarantine.append_missing(malformed, *_LINE_KEY)
    return (
        parsed.filter("reason IS NULL")
        .drop("raw_line", "reason")
        .select("*", log_date())
    )


def _open_tables(spark: SparkSession, output_dir: str) -> IngestTables:
    accepted = StoredTable(spark, f"{output_dir}/accepted", "log_date")
    return IngestTables(accepted, StoredTable(spark, f"{output_dir}/quarantine"))


def ingest_dumps(lines: DataFrame, output_dir: str, **progress: Any) -> IngestTables:
    """Idempotently append dump lines to `accepted/` and `quarantine/`, keyed by line ID and file name."""
    tables = _open_tables(lines.sparkSession, output_dir)
    tables.accepted.append_missing(
        parse_and_quarantine(lines, tables.quarantine), *_LINE_KEY, **progress
    )
    return tables


@query
def export_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dump_files: str | None = None,
) -> DataFrame:
    """Ingest dump lines from the data folder or text `dump_files`; return typed values, or nulls for rejected lines."""
    output_dir = output_dir or new_folder(spark, "ingest")
    tables = _open_tables(spark, output_dir)
    signatures = get_file_signatures(
        spark, dump_files or f"{data_dir}/statement_export.parquet"
    )
    new_files = [
        file
        for file, _ in signatures.items()
        - tables.accepted.progress.get("files", {}).items()
    ]
    if new_files or not tables.accepted.exists:
        if dump_files:
            lines = read_dump_files(spark, dump_files, new_files)
        else:
            lines = filter_by_files(
                read_table(spark, data_dir, "statement_export"), new_files
            )
        tables = ingest_dumps(lines, output_dir, files=signatures)
    loaded = tables.accepted.read().unionByName(
        tables.quarantine.read(), allowMissingColumns=True
    )
    return loaded.selectExpr("line_id", "reason IS NULL AS accepted", *STATEMENT_VIEW)
