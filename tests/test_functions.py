"""Tests for column expressions, using Python reference implementations and known examples."""

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import array, col, explode, lit

from querytoll.functions.clock import slice_start
from querytoll.functions.fingerprints import FINGERPRINT, fingerprint
from querytoll.functions.patterns import matches
from querytoll.functions.sql_text import literal_family, table_names
from querytoll.functions.time_labels import (
    GRAIN_PATTERNS,
    pattern_fields,
    time_code,
    time_label,
)
from querytoll.plans.texts import with_short_text
from tests.building import make_log, logged
from tests.comparing import rows_of


def _matches_like_pattern(value: str, pattern: str) -> bool:
    if not pattern:
        return not value
    if pattern[0] == "%":
        return any(
            _matches_like_pattern(value[offset:], pattern[1:])
            for offset in range(len(value) + 1)
        )
    return (
        bool(value)
        and pattern[0] in ("_", value[0])
        and _matches_like_pattern(value[1:], pattern[1:])
    )


def _words(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(word)
        for length in range(max_length + 1)
        for word in product(alphabet, repeat=length)
    ]


def _apply_to_text(spark, function, text):
    return (
        spark.createDataFrame([(text,)], "text string")
        .select(function("text"))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("values", "patterns"),
    [
        (
            _words("ab", 4),
            [*_words("a%_", 4), "%a%b%", "%ab%ba", "a%b%a", "%a_%a%", "%b%b%b"],
        ),
        (_words("\\.\n😀[", 2), _words("\\.\n😀[_%", 2)),
    ],
    ids=["wildcards", "special characters"],
)
def test_like_matching_agrees_with_brute_force(spark, values, patterns):
    match_flags = array(*(matches(col("value"), pattern) for pattern in patterns))
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value string")
    actual = dict(rows_of(df.select("value", match_flags)))
    assert not any(actual.pop(None))
    assert actual == {
        value: [_matches_like_pattern(value, pattern) for pattern in patterns]
        for value in values
    }


def test_pattern_with_many_wildcards_does_not_backtrack(spark):
    assert not _apply_to_text(
        spark, lambda column: matches(col(column), "%aa" * 30 + "%b"), "a" * 5000
    )


@pytest.mark.parametrize(
    ("time", "seconds", "expected"),
    [
        (datetime(2024, 1, 5, 13, 2, 3, 900000), 7000, datetime(2024, 1, 5, 12, 40)),
        (datetime(1998, 1, 5, 13, 2, 3), 7000, datetime(1998, 1, 5, 12, 13, 20)),
        (
            datetime(1969, 12, 31, 23, 59, 59, 999999),
            900,
            datetime(1969, 12, 31, 23, 45),
        ),
        (datetime(2024, 3, 31, 2, 44), 900, datetime(2024, 3, 31, 2, 30)),
        (datetime(2024, 1, 5, 13), 3600, datetime(2024, 1, 5, 13)),
    ],
)
def test_timestamps_are_floored_to_slice_start(spark, time, seconds, expected):
    assert rows_of(
        make_log(spark, logged(time)).select(slice_start("start_time", seconds))
    ) == [(expected,)]


def _with_time_codes(df):
    return df.withColumn("fields", pattern_fields("pattern")).withColumn(
        "code", time_code("start_time", "fields")
    )


def test_time_patterns_format_timestamp_in_session_dst_gap(spark):
    labels = {
        GRAIN_PATTERNS["NONE"]: "2024/03/31 02:04:05",
        GRAIN_PATTERNS["HOUR"]: "2024/03/31 02",
        GRAIN_PATTERNS["DAY"]: "2024/03/31 (SUN)",
        GRAIN_PATTERNS["HOUR_OF_DAY"]: "02",
        "YYYYMMDDHH24MISSDY": "20240331020405SUN",
        "SDY 'mm' HH": "SSUN 'mm' HH",
    }
    log_df = make_log(spark, logged(datetime(2024, 3, 31, 2, 4, 5, 999999)))
    df = log_df.withColumn("pattern", explode(lit(list(labels))))
    assert (
        dict(
            rows_of(
                _with_time_codes(df).select("pattern", time_label("code", "pattern"))
            )
        )
        == labels
    )


def test_overlapping_pattern_fields_produce_one_code_per_label(spark):
    times = [
        datetime(2024, 3, 5, 1, 2),
        datetime(2024, 3, 5, 1, 3),
        datetime(2024, 4, 5),
    ]
    df = make_log(spark, *map(logged, times)).withColumn(
        "pattern", explode(lit(["DDYYYY", "MMI"]))
    )
    groups_df = _with_time_codes(df).select("pattern", "code").distinct()
    assert rows_of(groups_df.select(time_label("code", "pattern"))) == [
        ("03I",),
        ("04I",),
        ("052024",),
    ]


def test_long_column_lists_are_abbreviated(spark):
    expected = {
        "SELECT * FROM T": "SELECT * FROM T",
        "CALL PROC_A(?, ?, ?, ?)": "CALL PROC_A(?, ?, ?, ?)",
        "CALL PRÖC_A(?, ?, ?, ?)": "CALL PRÖC_A(?, ?, ?, ?)",
        "SELECT aa, bb FROM T": "SELECT aa, bb FROM T",
        "SELECT aa, bbb FROM T": "SELECT ... FROM T",
        "        select a from t": "select a from t",
        "\tselect a, valid_from from t": "\tselect ..._from from t",
        "NOBLANKBEFORETHEFROMKEYWORD": "...EFROMKEYWORD",
        "SELECT 😀😀😀😀😀😀 FROM T": "SELECT 😀😀😀😀😀😀 FROM T",
        "SELECT 😀😀😀ßßßß FROM T": "SELECT ... FROM T",
        "": "",
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(rows_of(with_short_text(texts_df, "text"))) == expected


@pytest.mark.parametrize(
    ("text", "family"),
    [
        (
            "select a1 from t where x = 'it''s' and y in (1, 2.5 ,3)",
            "SELECT A1 FROM T WHERE X = ? AND Y IN (?)",
        ),
        (" update\tü\nset a = 'open ", "UPDATE ü SET A = 'OPEN"),
        ("in (" + "7," * 100_000 + "7) and tail", "IN (?) AND TAIL"),
    ],
    ids=["literals", "unpaired quote", "huge list"],
)
def test_literal_family_replaces_literals_with_placeholders(spark, text, family):
    assert _apply_to_text(spark, literal_family, text) == family


def test_table_names_scans_full_text_and_ignores_comments_and_literals(spark):
    text = (
        "select valid_from x, 'from a' /* join b */ "
        + "c, " * 50_000
        + 'c from "s"."t" join u join U -- into v'
    )
    assert _apply_to_text(spark, table_names, text) == ["S.T", "U"]


def test_fingerprints_distinguish_null_positions_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = spark.createDataFrame(pairs * 2, "one string, other string").withColumns(
        fingerprint(["one", "other"])
    )
    assert len(set(rows_of(df, *FINGERPRINT))) == len(pairs)
