"""Synthetic edge-case data: ties, boundary values, nulls, duplicates, malformed records and unusual text."""

import random
from datetime import datetime, timedelta

from querytoll.functions.counters import GIB, MIB
from querytoll.sources.schemas import STATEMENT_VIEW
from tests.building import (
    MAX_BIGINT,
    NOON,
    at,
    make_definition,
    logged,
    sample,
    make_timing,
)

_HOSTS = [
    "kv1db01",
    "kv1db01",
    "kv1db01",
    "kv1db02",
    "ny1",
    "offset",
    "unknown",
    "",
    None,
]
_USERS = [
    "ann",
    "ann",
    "Ann",
    "ann ",
    "",
    "CORP\\u1",
    "100%",
    "倉庫",
    "😀",
    "\uffee",
    None,
]
_DB_USERS = ["ETL_LOAD", "ETLXLOAD", "ETL", "etl_load", "APP", "APP", "APP", None]
_SOURCES = [
    "APP:FIN",
    "APP:",
    "app:x",
    "D:\\tools\\a.exe",
    'say "hi", twice',
    "line\r\nbreak",
    "",
    None,
]
_BINDS = [
    "1",
    "1",
    "1",
    "2",
    "'a', 'b'",
    '""',
    '"',
    " padded ",
    "\\",
    "a\rb",
    "#",
    "any",
    "",
    None,
]
_ERRORS = [(0, "")] * 6 + [
    (0, None),
    (0, "warning"),
    (4101, "lock wait"),
    (4101, "Lock"),
    (4101, None),
    (-7, ""),
]
_TEXTS = [
    "SELECT * FROM T",
    'SELECT a, b, c FROM fin.ledger_x JOIN "S"."B" ON 1 = 1',
    "SELECT aa, bb FROM t2",
    "   select aaaa, bbbb, cccc\nfrom\tledger\n where x in (1, 2.5,3) and y = 'it''s from z'",
    "\tSELECT\n😀😀😀😀😀😀 FROM E",
    "/* 😀 from hidden */ SELECT äöü, valid_from FROM übersicht",
    "NOBLANKBEFORETHEFROMKEYWORD then a blank",
    "UPDATE t2 SET a1 = 10, b = 'open -- FROM nowhere",
    "INSERT INTO S.B SELECT * FROM C -- JOIN D",
    "CALL P(?,?, ? , 1.2.3)",
    "SELECT " + "c, " * 2000 + "c FROM ledger_late",
    "SELECT c FROM big WHERE x = '" + "x" * 5000 + "1'",
    "SELECT c FROM big WHERE x = '" + "x" * 5000 + "2'",
    "various",
    "",
]
# Window boundaries, a weekend, a Monday midnight, both DST transitions and the models' cutoff.
_TIMESTAMPS = [
    datetime(2024, 4, 3),
    datetime(2024, 4, 3, 12),
    datetime(2024, 4, 3, 12),
    datetime(2024, 4, 5),
    datetime(2024, 4, 1),
    datetime(2024, 3, 30),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 3, 29, 11, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 10, 29, 2, 30),
]
_STEPS_US = [
    0,
    0,
    1,
    -1,
    10**6,
    2 * 10**6,
    60 * 10**6,
    600 * 10**6,
    600 * 10**6 + 1,
    1800 * 10**6,
    -1800 * 10**6 - 1,
]
_DURATIONS = [10**6] * 8 + [
    0,
    -5,
    1,
    290,
    2 * 10**6,
    10**7,
    10**7 + 1,
    6 * 10**7,
    9 * 10**8,
    10**11,
]
_LAGS_S = [300, 300, 300, 0, -4000, 3600, 7200, 7201, 26 * 3600, 5 * 86400]


def _random_log_row(rng: random.Random) -> dict:
    start_time = rng.choice(_TIMESTAMPS) + timedelta(microseconds=rng.choice(_STEPS_US))
    text_index = rng.choice([0] * 7 + list(range(len(_TEXTS))))
    error_code, error_text = rng.choice(_ERRORS)
    return logged(
        start_time,
        host=rng.choice(_HOSTS),
        port=rng.choice([30003, 30003, 30040]),
        connection_id=rng.choice([1, 1, 2, 10, 12345678901]),
        network_message_id=rng.randrange(5),
        statement_execution_id=rng.choice(
            [0, text_index + 1, text_index + 1, rng.randrange(40)]
        ),
        statement_hash=(
            None
            if rng.random() < 0.03
            else f"h{min(text_index, 11) if text_index < 13 else 13}"
        ),
        operation=rng.choice(
            [
                "EXECUTE",
                "UPDATE",
                "UPDATE",
                "CALL",
                "EXECUTE_DDL",
                "COMPILE",
                "FETCH",
                "OPEN",
                "",
            ]
        ),
        app_user=rng.choice(_USERS),
        db_user=rng.choice(_DB_USERS),
        application_source=rng.choice(_SOURCES),
        error_code=error_code,
        error_text=error_text,
        parameters=rng.choice(_BINDS),
        duration_microsec=rng.choice(_DURATIONS),
        cpu_time=rng.choice(
            [0, 10, 123456789012, 10**6 * GIB, 10**6 * GIB + 1, -1, MAX_BIGINT, None]
        ),
        lock_wait_duration=rng.choice([0, 0, 5, 1000, -3, MAX_BIGINT, None]),
        records=rng.choice([0, 7, 10**11, 10**11 + 1, -1, None]),
        memory_size=rng.choice(
            [GIB, GIB - 1, 16 * GIB, 16 * GIB + 1, -1, -3 * GIB, 10**6 * GIB, None]
        ),
        statement_string=None if rng.random() < 0.03 else _TEXTS[text_index],
        collected_at=start_time + timedelta(seconds=rng.choice(_LAGS_S)),
    )


def dump_line(row: dict) -> str:
    """Serialise a log row as one line of a text dump."""

    def format_field(value: object) -> str:
        if isinstance(value, datetime):
            value = value.isoformat(" ", "microseconds")
        return (
            "?"
            if value is None
            else (
                '"' + value.replace('"', '""') + '"'
                if isinstance(value, str)
                else str(value)
            )
        )

    return ",".join(format_field(row[column]) for column in STATEMENT_VIEW)


def _make_dump_lines(rng: random.Random, log: list[dict]) -> list[tuple]:
    valid_lines = [
        dump_line(row) for row in log[:20] + [_random_log_row(rng) for _ in range(40)]
    ]
    # Corrupt copies of the valid lines by dropping or replacing one character.
    corrupted_lines = []
    for line in valid_lines * 3:
        position = rng.randrange(min(len(line), 200))
        corrupted_lines.append(
            line[:position]
            + rng.choice(["", '"', ",", "?", " ", "9", "-"])
            + line[position + 1 :]
        )
    lines = [
        *valid_lines,
        *valid_lines[:5],
        *corrupted_lines,
        "",
        "START_TIME,HOST",
        "60 rows selected",
    ]
    return [
        (line_number, f"dump{line_number % 3}.txt", line)
        for line_number, line in enumerate(lines)
    ]


def _make_definitions() -> list[dict]:
    cases = [
        {},
        {
            "begin_time": "2024/04/03 00:00:00",
            "end_time": "B+D2",
            "order_by": "TIME",
            "sql_text_output_length": -1,
        },
        {
            "begin_time": "E-H1",
            "end_time": "2024/03/31 00:30:00",
            "timezone": "UTC",
            "order_by": "MEMORY",
        },
        {
            "aggregate_by": "TIME",
            "time_aggregate_by": "TS7000",
            "timezone": "UTC",
            "utc_offset_s": -14400,
        },
        {
            "aggregate_by": "TIME;HOST",
            "time_aggregate_by": "DY 'at' HH24.MI %",
            "order_by": "TIME",
            "result_rows": 9,
        },
        {"aggregate_by": "TIME", "time_aggregate_by": "TS0"},
        {"aggregate_by": "TIME", "time_aggregate_by": "TS-5"},
        {"aggregate_by": "TIME", "time_aggregate_by": "hour"},
        {
            "aggregate_by": "TIME,ERROR",
            "time_aggregate_by": "DAY",
            "only_errors": "",
            "order_by": "EXECUTIONS",
        },
        {
            "aggregate_by": "HASH",
            "min_sql_text_length": 50,
            "sql_text_output_length": 3,
            "order_by": "CPU",
        },
        {
            "aggregate_by": "HASH",
            "sql_pattern": "%from_ledger_%",
            "sql_text_output_length": -2,
        },
        {"aggregate_by": "BINDS", "sql_pattern": "%ÜBERSICHT", "order_by": "DURATION"},
        {
            "aggregate_by": "host",
            "app_user": "CORP\\u_",
            "db_user": "ETL_%",
            "conn_id": 1,
            "operations": "%",
        },
        {"aggregate_by": "", "app_user": "_", "app_source": "", "error_text": ""},
        {
            "aggregate_by": "SOURCE",
            "app_source": "%e__b%",
            "operations": "FETCH EXECUTE_DDL",
        },
        {
            "aggregate_by": "APP_USER",
            "min_mem_gb": 1.0,
            "max_mem_gb": 16.0,
            "order_by": "COST",
            "result_rows": 7,
        },
        {
            "aggregate_by": "CONN_ID",
            "max_mem_gb": -2.0,
            "min_duration_s": 0.00029,
            "error_code": 0,
        },
        {
            "aggregate_by": "OPERATION",
            "host": "kv1db0_",
            "statement_hash": "h1%",
            "conn_id": 12345678901,
        },
        {"result_rows": 0},
        {"result_rows": -2},
        {"begin_time": "C", "end_time": "C-S1"},
        {"begin_time": "C-W99999999999999999999"},
        {"begin_time": "C-W60000", "end_time": "C "},
    ]
    return [
        make_definition(report_id, **overrides)
        for report_id, overrides in enumerate(cases)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    log = [_random_log_row(rng) for _ in range(1500)]
    log += [
        logged(at(seconds=second), host="ny1", connection_id=77) for second in range(7)
    ]
    log += [
        {**row, "collected_at": row["collected_at"] + timedelta(days=1)}
        for row in log[:80]
    ] + log[60:120]
    network = [
        make_timing(
            row["network_message_id"],
            rng.choice([1500, 20, 0, MAX_BIGINT, None]),
            **{column: row[column] for column in ("host", "port", "connection_id")},
            collected_at=row["collected_at"]
            + timedelta(seconds=rng.choice([0, 3600, -3600, 3600.000001])),
        )
        for row in rng.choices(log, k=150)
    ]
    memory_sizes = [
        MIB // 2,
        MIB // 2 - 1,
        -MIB // 2,
        -1,
        3 * MIB,
        3 * MIB + 1,
        MAX_BIGINT,
        None,
    ]
    locations = [
        sample(
            rng.randrange(50),
            rng.choice(["a", "B", None]),
            rng.choice([9, 10]),
            rng.choice(memory_sizes),
        )
        for _ in range(90)
    ]
    status_values = ["YES"] * 8 + ["NO", "yes", None]
    status_rows = [
        (system, timestamp + timedelta(minutes=minutes), rng.choice(status_values))
        for system in ("KV1", "NY1", "GONE")
        for timestamp in _TIMESTAMPS
        for minutes in (0, 30, 60)
    ]
    well_formed_args = [
        ["KV1", "x"],
        ["kv1", "x"],
        ["NY1", ""],
        ["IDLE", "x"],
        ["GONE", "x"],
        [" KV1", "x"],
    ]
    rejected_args = [
        None,
        [],
        ["-h"],
        ["-v", "x"],
        ["KV1"],
        ["KV1", None],
        [None, "-h"],
        ["KV1", "x", "y"],
    ]
    requests = [
        (timestamp, args)
        for timestamp in (_TIMESTAMPS[3], _TIMESTAMPS[4], datetime(2020, 1, 1))
        for args in well_formed_args
    ]
    requests += [(NOON, args) for args in rejected_args]
    return {
        "statement_log": log,
        "network_io": network,
        "location_stats": locations,
        "statement_export": _make_dump_lines(rng, log),
        "report_definitions": _make_definitions(),
        "database_status": [*status_rows, ("IDLE", _TIMESTAMPS[-1], "YES")],
        "run_requests": [
            (request_id, *request) for request_id, request in enumerate(requests)
        ],
        "system_hosts": [
            ("kv1db01", "KV1", "Europe/Berlin"),
            ("kv1db02", "KV1", "Asia/Kolkata"),
            ("ny1", "NY1", "America/New_York"),
            ("offset", "NY1", "+02:00"),
            ("", "NY1", "Mars/Olympus"),
            ("idle", "IDLE", "UTC"),
        ],
    }
