"""Timestamp formatting with patterns such as "YYYY/MM/DD HH24".

Formatting is slow and strings make wide grouping keys, so rows are grouped by a time code, a bit-packed integer
of just the pattern's fields, and formatted after aggregation. The pattern is a column; if it is a literal, Spark
optimizes away the unused fields.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The format pattern for each named time grain.
GRAIN_PATTERNS = {
    "NONE": "YYYY/MM/DD HH24:MI:SS",
    "HOUR": "YYYY/MM/DD HH24",
    "DAY": "YYYY/MM/DD (DY)",
    "HOUR_OF_DAY": "HH24",
}


class _Field(NamedTuple):
    """A time code field: SQL to extract it (`number`) and format it (`text`), its offset (`bit`) and width (`bits`)."""

    number: str
    bit: int
    bits: int = 6
    text: str = "lpad({}, 2, '0')"


# Order matters: HH24 is substituted first and DY last, so substituted text is never matched as part of another token.
PATTERN_FIELDS = {
    "HH24": _Field("hour({})", bit=12),
    "YYYY": _Field("year(date({}))", bit=36, bits=14, text="lpad({}, 4, '0')"),
    "MM": _Field("month(date({}))", bit=30),
    "DD": _Field("day(date({}))", bit=24),
    "MI": _Field("minute({})", bit=6),
    "SS": _Field("second({})", bit=0),
    "DY": _Field(
        "weekday(date({}))",
        bit=18,
        text="array('MON', 'TUE', 'WED', 'THU', 'FRI', 'SAT', 'SUN')[{}]",
    ),
}


def pattern_fields(pattern_column: str) -> Column:
    """Return a bitmask of the fields used in `pattern_column`, setting each field's lowest time code bit.

    Tokens are consumed in the same order as in `time_label`, so no character is matched by more than one field.
    """
    bit_exprs, remaining_pattern = [], pattern_column
    for token, field in PATTERN_FIELDS.items():
        bit_exprs.append(
            f"if(contains({remaining_pattern}, '{token}'), {1 << field.bit}L, 0)"
        )
        remaining_pattern = f"replace({remaining_pattern}, '{token}', '0')"
    return expr(" + ".join(bit_exprs))


def time_code(time_column: str, field_mask: str) -> Column:
    """Pack the fields of `time_column` selected by `field_mask` (see `pattern_fields`) into a bigint grouping key."""
    field_exprs = (
        f"if({field_mask} & {1 << field.bit} != 0, shiftleft(bigint({field.number.format(time_column)}), {field.bit}), 0)"
        for field in PATTERN_FIELDS.values()
    )
    return expr(" + ".join(field_exprs))


def time_label(code_column: str, pattern_column: str) -> Column:
    """Format the time codes in `code_column`. Pattern characters that are not part of a token are left unchanged."""
    label = pattern_column
    for token, field in PATTERN_FIELDS.items():
        text = field.text.format(
            f"shiftright({code_column}, {field.bit}) & {2**field.bits - 1}"
        )
        label = f"replace({label}, '{token}', {text})"
    return expr(label)
