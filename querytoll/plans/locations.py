"""Memory usage per execution and location. A location is the host and port where samples were taken."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from querytoll.functions.counters import MIB
from querytoll.operators.joins import HotKeys, lookup
from querytoll.plans.texts import VARIOUS

EXECUTION_ID = "statement_execution_id"

# Round to whole megabytes, half away from zero. Integer arithmetic avoids overflow and precision loss.
_MEGABYTES = f"peak div {MIB} + (peak % {MIB}) div {MIB // 2}"
_LABEL = f"concat({_MEGABYTES}, ' MB (', execution_host, ':', execution_port, ')')"


def location_peaks(samples: DataFrame) -> DataFrame:
    """Return the `peak` memory in bytes per execution and location. The id 0 means "no execution"."""
    return (
        samples.filter(f"{EXECUTION_ID} != 0")
        .groupBy(EXECUTION_ID, "execution_host", "execution_port")
        .agg(expr("max(memory_size) AS peak"))
    )


def location_lists(samples: DataFrame) -> DataFrame:
    """Return each execution's location count, highest peak, and formatted list of peaks in descending order.

    Samples are aggregated to peaks first, so a list has one entry per service regardless of the sample count.
    """
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    sorted_peaks = f"sort_array(collect_list(struct(~peak, execution_host, execution_port, {_LABEL} AS label)))"
    return (
        location_peaks(samples)
        .groupBy(EXECUTION_ID)
        .agg(
            expr("count(*) AS locations"),
            expr("max(peak) AS peak_bytes"),
            expr(
                f"nullif(array_join({sorted_peaks}.label, ';'), '') AS location_statistics"
            ),
        )
    )


def with_location_list(df: DataFrame, locations: DataFrame, hot: HotKeys) -> DataFrame:
    """Add the execution's `location_statistics` to each log row, or null if it has none."""
    return lookup(
        df,
        locations.select(EXECUTION_ID, "location_statistics"),
        [EXECUTION_ID],
        hot=hot,
    )


def merge_locations() -> Column:
    """Aggregate to a group's only location list, `various` if several, or null. The result can be re-aggregated."""
    min_value = F.min("location_statistics")
    max_value = F.max("location_statistics")
    return (
        when(min_value != max_value, VARIOUS)
        .otherwise(min_value)
        .alias("location_statistics")
    )
