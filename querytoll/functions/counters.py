"""Valid ranges and aggregate expressions for counters.

Counters are summed as doubles. Integer sums are exact up to 2^53 (285 years in microseconds) and only lose
precision beyond that, whereas a bigint sum could overflow on just two corrupt values.
Units are converted once, after aggregation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MIB = 2**20
GIB = 2**30

# The maximum valid value of each counter; anything larger is corrupt data from the source database.
MAX_VALID_VALUES = {
    "cpu_time": 10**6 * GIB,
    "records": 10**11,
    "memory_size": 10**6 * GIB - 1,
}

# Counter expressions that replace invalid values with zero. Null and negative memory values are preserved.
CPU_US = f"if(cpu_time BETWEEN 0 AND {MAX_VALID_VALUES['cpu_time']}, cpu_time, 0)"
RECORDS = f"if(records BETWEEN 0 AND {MAX_VALID_VALUES['records']}, records, 0)"
MEMORY_BYTES = f"if(memory_size > {MAX_VALID_VALUES['memory_size']}, 0, memory_size)"


def total(expression: str) -> Column:
    """Sum a SQL expression as a double to avoid overflow."""
    return expr(f"sum(double({expression}))")


def executions() -> Column:
    """Count rows as `executions`."""
    return expr("count(*) AS executions")


def failures() -> Column:
    """Count rows with a non-zero error code."""
    return expr("count_if(error_code != 0) AS failures")


def elapsed_us() -> Column:
    """Sum elapsed time in microseconds, for totals that will be compared or re-aggregated."""
    return total("duration_microsec").alias("elapsed_us")


def elapsed_ms(microseconds_column: str = "duration_microsec") -> Column:
    """Sum a column of microseconds (default: the log duration) and convert the total to milliseconds."""
    return (total(microseconds_column) / 1000).alias("elapsed_ms")


def cpu_us() -> Column:
    """Sum CPU time in microseconds, treating invalid values as zero."""
    return total(CPU_US).alias("cpu_us")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column under its original name, for merging partial aggregates."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def in_ms(column: str) -> Column:
    """Convert the column `<name>_us` to milliseconds, aliased as `<name>_ms`."""
    return expr(f"{column} / 1000 AS {column.removesuffix('_us')}_ms")
