"""Column expressions and naming helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    transform,
    xxhash64,
)


def sanitize_text(column: str = "text") -> Column:
    """Normalise text for all operators: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key() -> Column:
    """Return a 64-bit hash of `doc_id` and `text` to identify rows whose id may be null or duplicated."""
    return xxhash64("doc_id", "text", isnull("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate `struct_col` once per row and add its fields as columns, replacing any of the same name."""
    name = unique_column_name(df, "result")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark otherwise re-evaluates an expression at every use, including once per element inside an array function.
    """
    return transform(array(value), lambda x: body(x))[0]


def joined_sha256(values: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of an array's comma-joined values."""
    return sha2(concat_ws(",", values.cast("array<string>")), 256)
