"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame

# Schema of the database's statement view, in the column order of its text dumps.
STATEMENT_VIEW = {
    "start_time": "timestamp_ntz",
    "host": "string",
    "port": "int",
    "connection_id": "bigint",
    "network_message_id": "bigint",
    "statement_execution_id": "bigint",
    "statement_hash": "string",
    "operation": "string",
    "app_user": "string",
    "db_user": "string",
    "application_source": "string",
    "error_code": "int",
    "error_text": "string",
    "parameters": "string",
    "duration_microsec": "bigint",
    "cpu_time": "bigint",
    "lock_wait_duration": "bigint",
    "records": "bigint",
    "memory_size": "bigint",
    "statement_string": "string",
}

# Deduplication key: rows that match on these columns are the same view entry, collected more than once.
ENTRY_KEY = (
    "start_time",
    "host",
    "port",
    "connection_id",
    "network_message_id",
    "statement_execution_id",
    "operation",
)

# Join keys between each of the other feeds and the log, as {feed column: log column}.
LOG_KEYS = {
    "network_io": {
        "host": "host",
        "port": "port",
        "connection_id": "connection_id",
        "message_id": "network_message_id",
    },
    "location_stats": {"statement_execution_id": "statement_execution_id"},
}

TABLES = {
    "statement_log": {**STATEMENT_VIEW, "collected_at": "timestamp_ntz"},
    "network_io": {
        "host": "string",
        "port": "int",
        "message_id": "bigint",
        "connection_id": "bigint",
        "server_duration": "bigint",
        "collected_at": "timestamp_ntz",
    },
    "location_stats": {
        "statement_execution_id": "bigint",
        "execution_host": "string",
        "execution_port": "int",
        "memory_size": "bigint",
        "collected_at": "timestamp_ntz",
    },
    "statement_export": {
        "line_id": "bigint",
        "file_name": "string",
        "raw_line": "string",
    },
    "report_definitions": {
        "report_id": "bigint",
        "as_of": "timestamp_ntz",
        "utc_offset_s": "int",
        "begin_time": "string",
        "end_time": "string",
        "timezone": "string",
        "host": "string",
        "conn_id": "bigint",
        "statement_hash": "string",
        "app_user": "string",
        "db_user": "string",
        "sql_pattern": "string",
        "app_source": "string",
        "error_code": "int",
        "error_text": "string",
        "only_errors": "string",
        "sql_text_output_length": "int",
        "min_mem_gb": "double",
        "max_mem_gb": "double",
        "min_duration_s": "double",
        "min_sql_text_length": "int",
        "operations": "string",
        "aggregate_by": "string",
        "time_aggregate_by": "string",
        "order_by": "string",
        "result_rows": "int",
    },
    "database_status": {
        "system_id": "string",
        "checked_at": "timestamp_ntz",
        "active_status": "string",
    },
    "run_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "arguments": "array<string>",
    },
    "system_hosts": {"host": "string", "system_id": "string", "zone_name": "string"},
    "table_columns": {
        "column_id": "bigint",
        "table_name": "string",
        "column_name": "string",
        "column_position": "int",
    },
    "table_indexes": {
        "index_id": "bigint",
        "table_name": "string",
        "index_name": "string",
        "column_names": "array<string>",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def ddl(table: str) -> str:
    """Return the declared schema of `table` as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[table].items()
    )


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate `df` against the declared schema of `table` and return it. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{column} is {actual_types[column]}, not {expected_type}"
            if column in actual_types
            else f"{column} is missing"
        )
        for column, expected_type in TABLES[table].items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df
