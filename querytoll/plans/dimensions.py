"""The ten dimensions that a report can be grouped by."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nullif

from querytoll.functions.time_labels import time_label
from querytoll.plans.selection import FILTERS

# The `aggregate_by` value that groups by every dimension, collapsing none.
ALL_DIMENSIONS = "NONE"
# Label for a dimension that is neither grouped by nor filtered.
ANY_VALUE = "any"


class Dimension(NamedTuple):
    """A report `column`, its `aggregate_by` `token`, its SQL `value`, and the `filter` that labels it if collapsed."""

    column: str
    token: str
    value: str
    filter: str | None = None

    @property
    def key(self) -> str:
        """The name of the group key column that holds `value` during aggregation."""
        return f"{self.column}_key"

    def is_kept(self, aggregate_by: Column) -> Column:
        """Return whether a definition's `aggregate_by` groups by this dimension."""
        return (aggregate_by == ALL_DIMENSIONS) | aggregate_by.contains(self.token)

    def kept_label(self) -> Column:
        """Return the label for a group's `key`. The time dimension also requires the `time_pattern` column."""
        return (
            time_label(self.key, "time_pattern")
            if self is TIME
            else expr(f"string({self.key})")
        )

    def collapsed_label(self, get_parameter: Callable[[str], Column]) -> Column:
        """Return the label when collapsed: the filter value from `get_parameter` if set, otherwise `ANY_VALUE`."""
        if self.filter is None:
            return lit(ANY_VALUE)
        filter_value = nullif(get_parameter(self.filter), lit(FILTERS[self.filter].off))
        return coalesce(filter_value.cast("string"), lit(ANY_VALUE))


_ERROR_LABEL = (
    "if(error_text = '', string(error_code), concat(error_code, ' (', error_text, ')'))"
)

TIME = Dimension("start_time", "TIME", "time_code")

# Listed in the order used to break ties between report rows.
DIMENSIONS = (
    TIME,
    Dimension("host", "HOST", "host", "host"),
    Dimension("conn_id", "CONN_ID", "connection_id", "conn_id"),
    Dimension("statement_hash", "HASH", "statement_hash", "statement_hash"),
    Dimension("operation", "OPERATION", "operation", "operations"),
    Dimension("app_source", "SOURCE", "application_source", "app_source"),
    Dimension("app_user", "APP_USER", "app_user", "app_user"),
    Dimension("db_user", "DB_USER", "db_user", "db_user"),
    Dimension("error", "ERROR", _ERROR_LABEL),
    Dimension("bind_values", "BINDS", "parameters"),
)
