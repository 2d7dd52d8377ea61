"""Report parameters and the reference clock for a report run."""

import re
from dataclasses import asdict, dataclass, fields
from datetime import datetime
from typing import Self
from zoneinfo import available_timezones

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from querytoll.functions.clock import DAY_S, LONGEST_SPAN_S
from querytoll.functions.operations import TOTAL_OPERATIONS
from querytoll.functions.patterns import MATCH_ALL
from querytoll.functions.time_labels import GRAIN_PATTERNS, PATTERN_FIELDS
from querytoll.plans.dimensions import DIMENSIONS, ALL_DIMENSIONS, Dimension
from querytoll.plans.selection import ALL_OUTCOMES, TOTALS_ONLY, UNSET, apply_filters

# Maps each `order_by` value to the report column it sorts by, in descending order.
ORDER_COLUMNS = {
    "TIME": "start_time",
    "DURATION": "elapsed_ms",
    "MEMORY": "mem_used_gb",
    "CPU": "cpu_ms",
    "EXECUTIONS": "executions",
    "LENGTH": "sql_len",
}
# Maximum number of characters displayed when `sql_text_output_length` is unset.
FULL_TEXT_LENGTH = 9999
SLICE_PREFIX = "TS"

_AMOUNTS = (
    "sql_text_output_length",
    "min_mem_gb",
    "max_mem_gb",
    "min_duration_s",
    "min_sql_text_length",
    "result_rows",
)


@dataclass(frozen=True)
class Clock:
    """The server's wall-clock time for a run and the settings for converting log timestamps to UTC.

    UTC reports subtract `utc_offset_s` from every start time. If `zone_name` is set, they use the offset in effect
    at each row's start time instead, which stays correct across daylight saving time transitions.
    """

    now: datetime
    utc_offset_s: int = 0
    zone_name: str | None = None

    def __post_init__(self) -> None:
        if self.now.tzinfo is not None:
            raise ValueError("now must be a wall-clock time without a zone")
        if abs(self.utc_offset_s) >= DAY_S:
            raise ValueError(
                f"utc_offset_s must be less than a day, not {self.utc_offset_s}"
            )
        if self.zone_name is not None and self.zone_name not in available_timezones():
            raise ValueError(f"zone_name must be an IANA zone, not {self.zone_name!r}")

    @classmethod
    def of_machine(cls) -> Self:
        """Create a clock from the system's local time and UTC offset."""
        now = datetime.now().astimezone()
        return cls(
            now.replace(tzinfo=None, microsecond=0),
            int(now.utcoffset().total_seconds()),
        )


# Time-dependent built-in reports take a clock; this fixed default makes them reproducible.
DEFAULT_CLOCK = Clock(datetime(2024, 4, 5, 9, 30), utc_offset_s=7200)


@dataclass(frozen=True)
class ReportParameters:
    """Filtering, grouping, sorting and output settings for a report.

    Names and values match a row of `report_definitions`: `%` and -1 disable a filter or limit,
    and None uses the default. The defaults list each execution from the two days before today.

    Attributes:
        begin_time, end_time: inclusive time window bounds; see `querytoll.plans.windows`.
        timezone: SERVER or UTC, for the window and the time labels.
        host, statement_hash, app_user, db_user, app_source, error_text: case-sensitive patterns.
        sql_pattern: a case-insensitive pattern for the statement text.
        conn_id, error_code: exact-match filters.
        only_errors: True, or any string other than a single space, keeps only failed executions.
        min_mem_gb, max_mem_gb, min_duration_s: inclusive bounds on individual log rows.
        min_sql_text_length: the minimum mean text length of a group.
        sql_text_output_length: the maximum number of statement characters to display.
        operations: TOTAL for whole executions, % for all rows, or a list that contains the operation's name.
        aggregate_by: the dimensions to group by, such as "HOST,HASH"; NONE groups by all ten.
        time_aggregate_by: NONE, HOUR, DAY, HOUR_OF_DAY, TS<seconds>, or a pattern such as "DY HH24".
        order_by: TIME, DURATION, MEMORY, CPU, EXECUTIONS or LENGTH.
        result_rows: the maximum number of rows to return.
        exact_operations: match names in `operations` exactly, so that EXECUTE_DDL doesn't select EXECUTE.
        whole_texts: search, compare and abbreviate full statements rather than their first 5000 characters.
    """

    begin_time: str | None = None
    end_time: str | None = None
    timezone: str = "SERVER"
    host: str = MATCH_ALL
    conn_id: int = UNSET
    statement_hash: str = MATCH_ALL
    app_user: str = MATCH_ALL
    db_user: str = MATCH_ALL
    sql_pattern: str = MATCH_ALL
    app_source: str = MATCH_ALL
    error_code: int = UNSET
    error_text: str = MATCH_ALL
    only_errors: bool | str = ALL_OUTCOMES
    sql_text_output_length: int = 40
    min_mem_gb: float | int = UNSET
    max_mem_gb: float | int = UNSET
    min_duration_s: float | int = UNSET
    min_sql_text_length: int = UNSET
    operations: str = TOTALS_ONLY
    aggregate_by: str = ALL_DIMENSIONS
    time_aggregate_by: str = "NONE"
    order_by: str = "LENGTH"
    result_rows: int = UNSET
    exact_operations: bool = False
    whole_texts: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if value is None:
                object.__setattr__(self, field.name, field.default)
            elif not isinstance(value, field.type):
                raise ValueError(
                    f"{field.name} must be {getattr(field.type, '__name__', field.type)}, not {value!r}"
                )
        if isinstance(self.only_errors, bool):
            object.__setattr__(
                self, "only_errors", "X" if self.only_errors else ALL_OUTCOMES
            )
        if errors := self._problems():
            raise ValueError("; ".join(errors))

    def _problems(self) -> list[str]:
        valid_tokens = [dimension.token for dimension in DIMENSIONS]
        requested_tokens = _words(self.aggregate_by)
        checks = {
            "timezone": (self.timezone in ("SERVER", "UTC"), "SERVER or UTC"),
            "order_by": (
                self.order_by in ORDER_COLUMNS,
                f"one of {', '.join(ORDER_COLUMNS)}",
            ),
            "aggregate_by": (
                self.aggregate_by == ALL_DIMENSIONS
                or (requested_tokens and set(requested_tokens) <= set(valid_tokens)),
                f"{ALL_DIMENSIONS} or a list of {', '.join(valid_tokens)}",
            ),
            "time_aggregate_by": (
                self._has_valid_grain(),
                f"{', '.join(GRAIN_PATTERNS)}, {SLICE_PREFIX}<seconds> or a pattern of {', '.join(PATTERN_FIELDS)}",
            ),
        }
        for name in _AMOUNTS:
            value = getattr(self, name)
            checks[name] = (
                value == UNSET or 0 <= value < 2**31,
                f"{UNSET} or from 0 to below 2^31",
            )
        return [
            f"{name} must be {rule}, not {getattr(self, name)!r}"
            for name, (ok, rule) in checks.items()
            if not ok
        ]

    def _has_valid_grain(self) -> bool:
        if self.time_aggregate_by.startswith(SLICE_PREFIX):
            return 0 < (self.slice_seconds or 0) <= LONGEST_SPAN_S
        return any(field in self.time_pattern for field in PATTERN_FIELDS)

    @property
    def slice_seconds(self) -> int | None:
        """The time bucket size in seconds, or None if time is grouped by a pattern."""
        match = re.fullmatch(f"{SLICE_PREFIX}([0-9]+)", self.time_aggregate_by)
        return int(match[1]) if match else None

    @property
    def time_pattern(self) -> str:
        """The format pattern for start times."""
        grain = "NONE" if self.slice_seconds else self.time_aggregate_by
        return GRAIN_PATTERNS.get(grain, grain)

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        """The dimensions that the report groups by."""
        keep_all = self.aggregate_by == ALL_DIMENSIONS
        requested_tokens = _words(self.aggregate_by)
        return tuple(
            dimension
            for dimension in DIMENSIONS
            if keep_all or dimension.token in requested_tokens
        )

    @property
    def text_length(self) -> int:
        """The maximum number of statement characters to display."""
        return (
            FULL_TEXT_LENGTH
            if self.sql_text_output_length == UNSET
            else self.sql_text_output_length
        )

    @property
    def row_limit(self) -> int | None:
        """The maximum number of rows to return, or None for no limit."""
        return None if self.result_rows == UNSET else self.result_rows

    def require_no_window(self) -> None:
        """Raise ValueError if a window bound or non-default time zone is set. For jobs that set their own windows."""
        if (self.begin_time, self.end_time, self.timezone) != (None, None, "SERVER"):
            raise ValueError(
                "this job takes a look-back on the server's clock, not begin_time, end_time or timezone"
            )

    def select(self, log_df: DataFrame) -> DataFrame:
        """Apply every filter except the time window to a batch or streaming log DataFrame."""
        if self.operations == TOTALS_ONLY:
            names = TOTAL_OPERATIONS
        elif self.exact_operations and self.operations != MATCH_ALL:
            names = _words(self.operations)
        else:
            return apply_filters(log_df, asdict(self))
        return apply_filters(
            log_df.filter(col("operation").isin(*names)),
            {**asdict(self), "operations": MATCH_ALL},
        )


def _words(text: str) -> list[str]:
    return re.findall(r"\w+", text)


DEFAULT_PARAMETERS = ReportParameters()
