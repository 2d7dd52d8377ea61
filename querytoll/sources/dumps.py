"""Read and parse text dumps of the statement view.

Each line holds the view's columns, separated by commas. Strings and timestamps are double-quoted, with "" escaping
a quote; numbers are unquoted, and an unquoted ? is null. Spark's CSV reader can't distinguish ? from "?" or 7 from
"7" and silently repairs truncated lines, so the fields are split and validated here.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    when,
    zip_with,
)

from querytoll.operators.lineage import materialise
from querytoll.operators.ordering import BLOCK, POSITION, number_blocks
from querytoll.sources.arrivals import file_path, filter_by_files
from querytoll.sources.schemas import STATEMENT_VIEW, check_schema

NULL_FIELD = "?"
REQUIRED_FIELDS = (
    "start_time",
    "port",
    "connection_id",
    "network_message_id",
    "statement_execution_id",
    "operation",
    "error_code",
    "duration_microsec",
)

# \G anchors each field to the end of the previous match, so splitting stops at the first stray quote.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'
_NUMBER_PATTERN = r"\A-?\d+\z"
_TIMESTAMP_PATTERN = r'\A"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}"\z'


def read_dump_files(
    spark: SparkSession, path: str, files: Collection[str] | None = None
) -> DataFrame:
    """Read the dumps in `path`, optionally restricted to `files`, as a `statement_export` table.

    `file_name` is the full path. `line_id` is a 64-bit hash of the path, line number and line text, so it is stable
    across reads, and only new lines get new ids when a dump is appended to or rewritten.
    """
    lines = (
        spark.read.text(path)
        if files is None
        else filter_by_files(spark.read.text(path), files)
    )
    position_columns = {
        BLOCK: col("_metadata.file_block_start"),
        POSITION: monotonically_increasing_id(),
    }
    positioned_df = materialise(
        lines.withColumns({"file_name": file_path(), **position_columns})
    )
    numbered_df = number_blocks(positioned_df, within=["file_name"])
    return numbered_df.selectExpr(
        "xxhash64(file_name, row_num, value) AS line_id",
        "file_name",
        "value AS raw_line",
    )


def _parse_field(index: int, data_type: str) -> Column:
    """Parse the field at `index` as `data_type`, returning null if its format doesn't match the type."""
    field = f"get(fields, {index})"
    if data_type == "string":
        unquoted = f"substr({field}, 2, length({field}) - 2)"
        return expr(
            f"""if(startswith({field}, '"'), replace({unquoted}, '""', '"'), NULL)"""
        )
    pattern = _TIMESTAMP_PATTERN if data_type == "timestamp_ntz" else _NUMBER_PATTERN
    return expr(
        f"""try_cast(if({field} RLIKE r'{pattern}', btrim({field}, '"'), NULL) AS {data_type})"""
    )


def _field_error(null_column: Column, field: Column) -> Column:
    error_prefix = when(field != NULL_FIELD, "invalid ").when(
        null_column.isin(*REQUIRED_FIELDS), "missing "
    )
    return concat(error_prefix, null_column)


def _first_parse_error() -> Column:
    """Return the first validation error for a line whose fields have already been cast."""
    null_columns = array(
        *(expr(f"if({name} IS NULL, '{name}', NULL)") for name in STATEMENT_VIEW)
    )
    return (
        when(col("raw_line") == "", "empty line")
        .when(array_join("fields", ",") != col("raw_line"), "stray or unclosed quote")
        .when(size("fields") < len(STATEMENT_VIEW), "too few fields")
        .when(size("fields") > len(STATEMENT_VIEW), "too many fields")
        .otherwise(
            get(array_compact(zip_with(null_columns, "fields", _field_error)), 0)
        )
    )


def parse_dumps(lines: DataFrame) -> DataFrame:
    """Add the view's typed columns to dump lines, plus a rejection `reason` that is null only for valid lines."""
    return (
        check_schema(lines, "statement_export")
        .withColumn(
            "fields",
            regexp_extract_all(expr("concat(raw_line, ',')"), lit(_FIELD_PATTERN), 1),
        )
        .withColumns(
            {
                name: _parse_field(index, data_type)
                for index, (name, data_type) in enumerate(STATEMENT_VIEW.items())
            }
        )
        .withColumn("reason", _first_parse_error())
        .drop("fields")
    )
