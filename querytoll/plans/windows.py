"""Parse and resolve report time windows.

A bound is one of:

    yyyy/MM/dd HH:mm:ss   a literal timestamp
    C, C-<unit><n>        the report's run time, or n units before it
    E-<unit><n>, MIN      begin only: n units before a literal end, or unbounded
    B+<unit><n>, MAX      end only: n units after a literal begin, or unbounded

A single report resolves its bounds in Python, so they are pushed down as literals and invalid bounds raise an
error. A definitions table resolves them as column expressions, where invalid bounds become null without failing.
"""

import re
from datetime import datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from querytoll.functions.clock import DAY_S, HOUR_S, LONGEST_SPAN_S, MINUTE_S, WEEK_S

# Default lookback in days, ending at the most recent midnight.
DEFAULT_DAYS = 2
# Weekly report schedule.
RUN_WEEKDAY, RUN_TIME = "MON", time(2)

UNIT_SECONDS = {"S": 1, "M": MINUTE_S, "H": HOUR_S, "D": DAY_S, "W": WEEK_S}
FIRST_YEAR, LAST_YEAR = 1000, 9999

_LITERAL_PATTERN = "[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_LITERAL_FORMAT = "%Y/%m/%d %H:%M:%S"
_OFFSET_PATTERN = f"[{''.join(UNIT_SECONDS)}][0-9]+"


class _BoundSpec(NamedTuple):
    """Parsing rules for the begin or end bound of a window."""

    name: str
    other: str
    open_token: str
    open_time: datetime
    from_other: str
    direction: int


_BEGIN = _BoundSpec(
    "begin_time", "end_time", "MIN", datetime(FIRST_YEAR, 1, 1), "E-", -1
)
_END = _BoundSpec("end_time", "begin_time", "MAX", datetime(LAST_YEAR, 12, 31), "B+", 1)
ALL_TIME = (_BEGIN.open_time, _END.open_time)


def covering_runs(days: int = DEFAULT_DAYS) -> Column:
    """Return the weekly run dates whose lookback of `days` includes a row's `start_time`, or null if there are none."""
    first_run = (
        f"next_day(CAST(start_time - INTERVAL 1 MICROSECOND AS DATE), '{RUN_WEEKDAY}')"
    )
    cutoff_date = f"CAST(start_time AS DATE) + {validate_lookback(days)}"
    run_dates = f"transform(sequence(0, datediff({cutoff_date}, {first_run}), 7), later -> {first_run} + later)"
    return expr(
        f"if({first_run} <= {cutoff_date}, {run_dates if days >= 7 else f'array({first_run})'}, NULL)"
    )


def validate_lookback(days: int) -> int:
    """Return the lookback `days` unchanged, or raise ValueError if it is negative."""
    if days < 0:
        raise ValueError(f"the look-back must be 0 days or more, not {days}")
    return days


def days_back(now: datetime, days: int) -> str:
    """Return a literal bound for `days` days before the most recent midnight."""
    return (
        datetime.combine(now.date(), time.min) - timedelta(validate_lookback(days))
    ).strftime(_LITERAL_FORMAT)


def resolve_window(
    begin_time: str | None, end_time: str | None, now: datetime
) -> tuple[datetime, datetime]:
    """Return the inclusive begin and end timestamps of a window. A bound that is None uses its default."""
    begin_token = days_back(now, DEFAULT_DAYS) if begin_time is None else begin_time
    end_token = days_back(now, 0) if end_time is None else end_time
    begin = _resolve_bound(_BEGIN, begin_token, end_token, now)
    end = _resolve_bound(_END, end_token, begin_token, now)
    if begin > end:
        raise ValueError(f"the window begins at {begin}, after its end at {end}")
    return begin, end


def _parse_literal(text: str) -> datetime:
    if not re.fullmatch(_LITERAL_PATTERN, text):
        raise ValueError(f"{text!r} is not written yyyy/MM/dd HH:mm:ss")
    return datetime.strptime(text, _LITERAL_FORMAT)


def _resolve_bound(
    spec: _BoundSpec, token: str, other_token: str, now: datetime
) -> datetime:
    anchor, offset = token[:2], token[2:]
    try:
        if anchor in ("C-", spec.from_other) and re.fullmatch(_OFFSET_PATTERN, offset):
            delta = timedelta(seconds=UNIT_SECONDS[offset[0]] * int(offset[1:]))
            bound = (
                now - delta
                if anchor == "C-"
                else _parse_literal(other_token) + spec.direction * delta
            )
        else:
            bound = {"C": now, spec.open_token: spec.open_time}.get(
                token
            ) or _parse_literal(token)
    except (ValueError, OverflowError) as error:
        raise ValueError(f"{spec.name} {token!r} is invalid: {error}") from None
    if bound.year < FIRST_YEAR:
        raise ValueError(f"{spec.name} {token!r} lies before the year {FIRST_YEAR}")
    return bound


def _literal_sql(column: str) -> str:
    return rf"try_cast(translate(regexp_substr({column}, r'\A{_LITERAL_PATTERN}\z'), '/', '-') AS TIMESTAMP_NTZ)"


def _bound_column(spec: _BoundSpec) -> Column:
    column = spec.name
    unit_cases = " ".join(
        f"WHEN '{unit}' THEN {seconds}" for unit, seconds in UNIT_SECONDS.items()
    )
    offset_s = f"try_multiply(try_cast(substr({column}, 4) AS BIGINT), CASE substr({column}, 3, 1) {unit_cases} END)"
    is_valid_offset = rf"substr({column}, 3) RLIKE r'\A{_OFFSET_PATTERN}\z' AND {offset_s} <= {LONGEST_SPAN_S}"
    return expr(f"""
        CASE WHEN {column} = 'C' THEN as_of
             WHEN {column} = '{spec.open_token}' THEN TIMESTAMP_NTZ '{spec.open_time}'
             WHEN {is_valid_offset} THEN
                 CASE left({column}, 2)
                     WHEN 'C-' THEN timestampadd(SECOND, -{offset_s}, as_of)
                     WHEN '{spec.from_other}'
                         THEN timestampadd(SECOND, {spec.direction} * {offset_s}, {_literal_sql(spec.other)})
                 END
             ELSE {_literal_sql(column)}
        END""")


def with_windows(definitions_df: DataFrame) -> DataFrame:
    """Add `window_begin`, `window_end`, their validation `status`, and `shift_s` (log time minus report time)."""
    bounds = {"window_begin": _bound_column(_BEGIN), "window_end": _bound_column(_END)}
    in_range = {
        name: expr(
            f"if(year({name}) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}, {name}, NULL)"
        )
        for name in bounds
    }
    status = "CASE window_begin <= window_end WHEN true THEN 'ok' WHEN false THEN 'reversed' ELSE 'invalid' END"
    resolved_df = definitions_df.withColumns(bounds).withColumns(in_range)
    return resolved_df.selectExpr(
        "*", f"{status} AS status", "if(timezone = 'UTC', utc_offset_s, 0) AS shift_s"
    )
