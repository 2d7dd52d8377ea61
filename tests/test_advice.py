"""Test index candidate ranking and slowdown root cause analysis on logs with known results."""

from itertools import product

import pytest

from querytoll.analysis.indexes import (
    PREDICATE_TYPES,
    extract_predicate_columns,
    rank_index_candidates,
)
from querytoll.analysis.slowdowns import ATTRIBUTES, explain_slowdown
from tests.building import at, make_df, make_log, logged
from tests.comparing import rows_of


def test_predicate_columns_resolve_to_their_tables(spark):
    # Expected values are TABLE.COLUMN, followed by = for equality, < for a range or & for a join.
    expected_by_sql = {
        "select a from s.t where b = ? and (c >= 3 or d in (1, 2)) order by e": "S.T.B= S.T.C< S.T.D=",
        'SELECT * FROM "A" x\nLEFT JOIN b AS y ON y.k = x."ID" WHERE y.v LIKE ?': "A.ID& B.K& B.V<",
        "select 1 from s.a, b z where a.id = z.id and unclear = 1": "S.A.ID& B.ID&",
        "update t set a = 1, b = 2 where c is null and d between 1 and 2": "T.C= T.D<",
        "delete from t where a = 'and b = 1' and c = current_date -- and d = 1": "T.A= T.C=",
        "select 1 from t where a <> 1 and upper(b) = 'X' and c + 1 = 2 and d not in (1) and not e = 1": "",
        "select 1 from t where a in (select k from u where f(x) = 1 and b = 2) and c < 3": "T.A= U.B= T.C<",
        "select 1 from t where a = 1 union all select 1 from u where b = 1 for update nowait": "T.A= U.B=",
        "insert into t select a from u where b = 1 group by c having d > 1": "U.B=",
        "select 1 from t where a in ("
        + "1, " * 60_000
        + "1) and last = 1": "T.A= T.LAST=",
        "select 1 from t where a in (select k from u where ((x = 1 or y = 2) and z = 3)) and c = 3": (
            "T.A= U.X= U.Y= U.Z= T.C="
        ),
        "".join(f"select 1 from t{level} where a in (" for level in range(6))
        + "1"
        + ") and b > 1"
        * 6: (" ".join(f"T{level}.A= T{level}.B<" for level in range(6))),
        "with q as (select k from u where b = 1), r (k) as (select 1) select 1 from q, r where q.k = 2": "U.B=",
        "select 1 from (select k from u where b = 1) x join t on x.k = t.k where unclear = 1": "U.B= T.K&",
        "select 1 from s.a, b where only_in_a = 1 and in_both = 2": "S.A.ONLY_IN_A=",
        "select 1 from t where a = 1) and b in (select k from u where cut = 1": "T.A= T.B= U.CUT=",
        "call p(1) where a = 1": "",
        None: "",
    }
    statements_df = spark.createDataFrame(
        list(enumerate(expected_by_sql)), "number int, statement_string string"
    )
    actual = [set() for _ in expected_by_sql]
    symbols = dict(zip(PREDICATE_TYPES, "=<&", strict=True))
    columns = [(1, 's."A"', "only_in_a", 1), (2, "S.A", "ONLY_IN_A", 1)]
    columns += [(3, "S.A", "IN_BOTH", 2), (4, "B", "IN_BOTH", 1)]
    for i, table, column, predicate_type in rows_of(
        extract_predicate_columns(
            statements_df, make_df(spark, "table_columns", columns)
        )
    ):
        actual[i].add(f"{table}.{column}{symbols[predicate_type]}")
    assert actual == [set(expected.split()) for expected in expected_by_sql.values()]


def test_index_candidates_are_ranked_by_total_execution_time(spark):
    mixed_predicate_row = logged(
        statement_string="select 1 from t where a = 1 or a = 2 or a > 9"
    )
    log_df = make_log(
        spark,
        mixed_predicate_row,
        mixed_predicate_row,
        {**mixed_predicate_row, "operation": "FETCH"},
        logged(
            statement_hash=None,
            statement_string="delete from t where b<? and a=?",
            duration_microsec=5_000_000,
        ),
        logged(statement_string=None),
    )
    assert rows_of(
        rank_index_candidates(
            log_df, make_df(spark, "table_columns"), make_df(spark, "table_indexes")
        )
    ) == [
        ("T", "A", 1, 3, 7000.0, 7000.0, 2000.0, 0.0, False, 1),
        ("T", "B", 0, 1, 5000.0, 0.0, 5000.0, 0.0, False, 2),
    ]
    indexes_df = make_df(
        spark,
        "table_indexes",
        [(1, "t", "i", ['"a"', "B"]), (2, "T", "j", ["A"]), (3, "T", None, None)],
    )
    ranked_df = rank_index_candidates(
        log_df, make_df(spark, "table_columns"), indexes_df
    )
    assert rows_of(ranked_df, "row_num", "column_name", "indexed") == [
        (1, "B", False),
        (2, "A", True),
    ]


def _create_two_week_history(spark, duration_fn):
    """Build a two-week log with one execution per attribute combination per week.

    Executions take one second in the first week; `duration_fn` returns their duration in seconds for the second week.
    """
    log = []
    for host, user, statement, binds in product(
        ["db1", "db2", None], "abc", ["h1", "h2", "h3", "h4"], "123"
    ):
        row = {
            "host": host,
            "app_user": user,
            "statement_hash": statement,
            "parameters": binds,
        }
        log += [
            logged(at(days=-7), **row),
            logged(**row, duration_microsec=int(duration_fn(**row) * 10**6)),
        ]
    return make_log(spark, *log, logged(at(days=-14), duration_microsec=10**12))


def test_injected_causes_are_reported_with_minimal_attributes(spark):
    def get_duration_seconds(host, app_user, statement_hash, parameters):
        return (
            30
            if (statement_hash, parameters) == ("h2", "3")
            else 5 if (host, app_user) == (None, "b") else 1
        )

    causes_df = explain_slowdown(_create_two_week_history(spark, get_duration_seconds))
    assert rows_of(
        causes_df, "row_num", "attributes", *ATTRIBUTES, "executions_after", "rise_ms"
    ) == [
        (1, "statement_hash,bind_values", "any", "any", "any", "h2", "3", 9, 261_000.0),
        (2, "host,app_user", None, "b", "any", "any", "any", 11, 44_000.0),
        (3, "remainder", "any", "any", "any", "any", "any", 88, 0.0),
    ]
    assert sum(share for (share,) in rows_of(causes_df, "rise_share")) == pytest.approx(
        1
    )


def test_no_causes_are_reported_without_slowdown(spark):
    causes_df = explain_slowdown(_create_two_week_history(spark, lambda **_: 0.9))
    assert rows_of(causes_df, "attributes", "rise_ms", "rise_share") == [
        ("remainder", -10_800.0, None)
    ]


@pytest.mark.parametrize(
    ("limits", "left_out_ms"),
    [
        ({"causes": 1}, 24_000),
        ({"min_share": 0.9}, 108_000),
        ({"max_attributes": 1}, 0),
    ],
)
def test_causes_and_remainder_sum_to_total_increase_regardless_of_limits(
    spark, limits, left_out_ms
):
    log_df = _create_two_week_history(
        spark,
        lambda host, parameters, **_: 1 + 2 * (host == "db1") + (parameters == "2"),
    )
    causes = rows_of(
        explain_slowdown(log_df, **limits), "row_num", "attributes", "rise_ms"
    )
    assert sum(rise_ms for _, _, rise_ms in causes) == 108_000
    assert causes[-1][1:] == ("remainder", left_out_ms)
