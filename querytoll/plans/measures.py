"""Report measures. Each is derived from an additive total, so partial aggregates can be merged in any order."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from querytoll.functions.counters import CPU_US, GIB, MEMORY_BYTES, RECORDS, sum_columns
from querytoll.operators.joins import HotKeys, find_hot_keys
from querytoll.plans.locations import EXECUTION_ID, merge_locations, with_location_list
from querytoll.plans.network import MESSAGE_KEY, with_network_timings
from querytoll.plans.texts import merge_texts, with_display_text


class _Summand(NamedTuple):
    """The source log `column` of a total and the SQL expression for its per-execution `value`."""

    column: str
    value: str


_SUMMANDS = {
    "elapsed_us": _Summand("duration_microsec", "duration_microsec"),
    "cpu_us": _Summand("cpu_time", CPU_US),
    "lock_us": _Summand("lock_wait_duration", "lock_wait_duration"),
    "record_count": _Summand("records", RECORDS),
    "memory_bytes": _Summand("memory_size", MEMORY_BYTES),
    "text_characters": _Summand("statement_string", "length(statement_string)"),
}


class Measure(NamedTuple):
    """A `total` divided by a `unit` and, for a mean, by the execution count, including executions with null values."""

    total: str
    unit: int
    per_execution: bool

    def shared_by(self) -> str:
        """Return the SQL divisor for the total: the execution count for a mean, otherwise 1."""
        return "executions" if self.per_execution else "1L"

    def value(self) -> Column:
        """Return the measure as a double. Averaging before unit conversion ensures equal means give equal doubles."""
        return expr(f"double({self.total}) / {self.shared_by()} / {self.unit}")


MEASURES = {
    "elapsed_ms": Measure("elapsed_us", 1000, per_execution=False),
    "cpu_ms": Measure("cpu_us", 1000, per_execution=False),
    "ela_per_exec_ms": Measure("elapsed_us", 1000, per_execution=True),
    "srv_per_exec_ms": Measure("server_us", 1000, per_execution=True),
    "rec_per_exec": Measure("record_count", 1, per_execution=True),
    "lock_per_exec_ms": Measure("lock_us", 1000, per_execution=True),
    "cpu_per_exec_ms": Measure("cpu_us", 1000, per_execution=True),
    "mem_used_gb": Measure("memory_bytes", GIB, per_execution=False),
    "mem_per_exec_gb": Measure("memory_bytes", GIB, per_execution=True),
    "sql_len": Measure("text_characters", 1, per_execution=True),
}


def hot_join_keys(log_df: DataFrame) -> HotKeys:
    """Find skewed message and execution join keys, such as the placeholder 0 used for a missing ID."""
    return find_hot_keys(log_df, [MESSAGE_KEY, [EXECUTION_ID]], spread_by="start_time")


@dataclass(frozen=True)
class CostPlan:
    """Computes the requested report `columns` from log rows, skipping unnecessary reads and joins.

    Attributes:
        columns: the report columns to compute.
        text_length: the maximum length of `sql_text`, in characters.
        whole_texts: compare and display full statements.
        exact: sum as decimals rather than doubles, which is slower but preserves full precision.
    """

    columns: Collection[str]
    text_length: int = 0
    whole_texts: bool = False
    exact: bool = False

    @property
    def totals(self) -> list[str]:
        """The columns that are summed when rows are merged."""
        return [
            "executions",
            *dict.fromkeys(measure.total for measure in self._measures().values()),
        ]

    @property
    def descriptions(self) -> list[str]:
        """The descriptive columns, whose values are kept only if they match across all merged rows."""
        dependencies = {
            "sql_text": ["text_hash", "sql_text"],
            "location_statistics": ["location_statistics"],
        }
        return [
            name
            for column in dependencies
            if column in self.columns
            for name in dependencies[column]
        ]

    @property
    def log_columns(self) -> list[str]:
        """The log columns that `per_row` reads."""
        source_columns = {
            _SUMMANDS[total].column for total in self.totals if total in _SUMMANDS
        }
        if "sql_text" in self.columns:
            source_columns.add("statement_string")
        return ["start_time", *MESSAGE_KEY, EXECUTION_ID, *sorted(source_columns)]

    def per_row(
        self,
        df: DataFrame,
        network_df: DataFrame | None,
        hot_keys: HotKeys,
        locations_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add the `totals` and `descriptions` columns, treating each log row as a single-row group.

        `locations_df` is the output of `location_lists`, required only for `location_statistics`. `df` may contain a
        precomputed total instead of its source column. `network_df` can be None for rows known to have no timings.
        """
        numeric_type = "decimal(19, 0)" if self.exact else "double"
        log_totals = [name for name in self.totals if name in _SUMMANDS]
        values = {
            name: expr(_SUMMANDS[name].value)
            for name in log_totals
            if _SUMMANDS[name].column in df.columns
        }
        if "sql_text" in self.columns:
            df = with_display_text(df, self.text_length, self.whole_texts)
        server_us_type = numeric_type if "server_us" in self.totals else None
        df = with_network_timings(
            df.withColumns(values), network_df, hot_keys, server_us_type
        )
        if "location_statistics" in self.columns:
            if locations_df is None:
                raise ValueError("location_statistics needs the location_stats feed")
            df = with_location_list(df, locations_df, hot_keys)
        return df.withColumns(
            {
                name: expr(f"CAST({name} AS {numeric_type}) * executions")
                for name in log_totals
            }
        )

    def merge(
        self, partials_df: DataFrame, keys: Sequence[str], few_groups: bool = True
    ) -> DataFrame:
        """Aggregate the output of `per_row`, or of an earlier merge, into one row per value of `keys`.

        Aggregating strings makes Spark sort all rows. With `few_groups`, rows with identical descriptions are
        pre-aggregated using hash aggregation to reduce the input to that sort.
        """
        aggregates = sum_columns(*self.totals)
        if self.descriptions and few_groups:
            partials_df = partials_df.groupBy(*keys, *self.descriptions).agg(
                *aggregates
            )
        if "sql_text" in self.columns:
            aggregates += merge_texts(self.text_length)
        if "location_statistics" in self.columns:
            aggregates.append(merge_locations())
        groups_df = partials_df.groupBy(*keys).agg(*aggregates)
        # A global aggregation returns one row even when the input is empty.
        return groups_df if keys else groups_df.filter("executions > 0")

    def finish(self, groups_df: DataFrame) -> DataFrame:
        """Add the requested measures to the aggregated groups."""
        output_columns = {
            name: measure.value() for name, measure in self._measures().items()
        }
        if "location_statistics" in self.columns:
            output_columns["location_statistics"] = expr(
                "coalesce(location_statistics, '')"
            )
        return groups_df.withColumns(output_columns)

    def _measures(self) -> dict[str, Measure]:
        return {
            name: measure for name, measure in MEASURES.items() if name in self.columns
        }
