"""Generate small versions of the service's tables, covering the edge cases their schemas allow.

All data is synthetic, including the malformed bodies and SQL injection attempts. One tenant owns
over a third of the rows, one record is heavily duplicated, timestamps tie and span a
daylight-saving transition, and most columns contain nulls.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from lakeferry.queries.dry_run import NOW
from lakeferry.queries.scans import LARGEST_TENANT
from lakeferry.queries.shared_sql import BUSINESS_COLUMNS

TENANTS = [LARGEST_TENANT] * 8 + ["a-1", "A-1", "a-1 ", "b", "c", "d", "", "null", "*"]
TEXTS = [
    None,
    "",
    "null",
    "a",
    "B",
    "a ",
    "12",
    'q"\\',
    "l\r\n\t",
    "é",
    "é",
    "￿",
    "🥝",
]
STATUSES = [None, 200, 204, 299, 301, 400, 429, 429, 500, 503]
TIMESTAMP_TYPE = pa.timestamp("us")

_REQUESTED_TENANTS = [
    LARGEST_TENANT,
    "a-1",
    "A-1",
    "b",
    "b",
    "b",
    "c",
    "null",
    "gone",
    "a_1",
]
_BASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 1, 59, 59),
    NOW - timedelta(days=7),
]
_OFFSETS_MICROS = [
    0,
    0,
    1,
    -1,
    999_999,
    1_000_000,
    60_000_000,
    120_000_001,
    3_600_000_000,
]
_BAD_BODIES = [
    None,
    "",
    "{",
    "[]",
    "null",
    "{}",
    '{"query": 5}',
    '{"Query": "x"}',
    '{"query": ""}',
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = Random(seed)
    for name, (columns, rows) in {
        "businesses": _generate_businesses(rng),
        "legacy_businesses": _generate_legacy_businesses(rng),
        "export_requests": _requests(rng),
        "tenant_activations": _generate_activations(rng),
        "endpoint_replies": _generate_replies(rng),
        "delivery_log": _generate_delivery_log(rng),
        "payload_rows": _generate_payload_rows(rng),
    }.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice([*_BASE_TIMESTAMPS, NOW]) + timedelta(
        microseconds=rng.choice(_OFFSETS_MICROS)
    )


def _generate_businesses(rng: Random) -> tuple[dict, list]:
    types = (
        [pa.int64()] * 2
        + [pa.string()] * 4
        + [pa.int32(), pa.int64(), pa.bool_(), pa.string()]
    )
    rows = [
        (
            record_id,
            rng.choice([None, *range(12)]),
            rng.choice([None, *TENANTS]),
            *rng.choices(TEXTS, k=3),
            rng.choice([None, 0, 7, -3, 2**31 - 1]),
            rng.choice([None, 0, -5, 11, 2**62, 2**63 - 1, -(2**63)]),
            rng.choice([None, True, False]),
            rng.choice(TEXTS),
            rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
            _random_timestamp(rng),
        )
        for record_id in range(-20, 400)
    ]
    hot_row = next(row for row in rows if row[2] == LARGEST_TENANT)
    duplicates = rng.choices(rows, k=30) + [hot_row] * 230
    return (
        dict(zip(BUSINESS_COLUMNS, [*types, TIMESTAMP_TYPE, TIMESTAMP_TYPE])),
        rows + duplicates,
    )


def _generate_legacy_businesses(rng: Random) -> tuple[dict, list]:
    address_fields = ("street", "city", "postcode")
    columns = {
        "record_id": pa.int64(),
        "tenant_id": pa.int64(),
        "business_name": pa.string(),
        "balance": pa.decimal128(18, 2),
        "rating": pa.float64(),
        "founded_on": pa.date32(),
        "logo": pa.binary(),
        "address": pa.struct(dict.fromkeys(address_fields, pa.string())),
        "tags": pa.list_(pa.string()),
        "prefs": pa.map_(pa.string(), pa.string()),
        "updated_at": TIMESTAMP_TYPE,
    }
    rows = [
        (
            record_id,
            rng.choice([None, 0, 7, 7, 7, 7, -7, 2**63 - 1]),
            rng.choice([*TEXTS, "\x00\x1f "]),
            rng.choice([None, Decimal("0.00"), Decimal("-9999999999999999.99")]),
            rng.choice([None, math.nan, math.inf, -math.inf, -0.0, 0.1, 5e-324, 1e21]),
            rng.choice([None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]),
            rng.choice([None, b"", bytes(range(256))]),
            rng.choice([None, dict(zip(address_fields, rng.choices(TEXTS[:3], k=3)))]),
            rng.choice([None, [], [None], rng.choices(TEXTS, k=3)]),
            rng.choice([None, [], [("k", None), ("K", ""), ("", "é")]]),
            rng.choice([None, datetime(1, 1, 1), _random_timestamp(rng)]),
        )
        for record_id in range(260)
    ]
    return columns, rows + rng.choices(rows, k=10)


def _random_query(rng: Random) -> str:
    def sample_columns(max_columns: int) -> list[str]:
        sampled = rng.sample(BUSINESS_COLUMNS, rng.randint(1, max_columns))
        return [rng.choice([name, name.upper()]) for name in sampled]

    comma = rng.choice([",", ", ", " ,\n"])
    tenant = rng.choice(_REQUESTED_TENANTS)
    sort_keys = [
        name + rng.choice(["", " asc", "\tDESC"]) for name in sample_columns(3) * 2
    ]
    order_by = rng.choice(
        ["", f" ORDER BY {comma.join(sort_keys[: rng.randint(1, 4)])}"]
    )
    limit = rng.choice(
        ["", "", *(f" LIMIT {n}" for n in (0, 1, 4, 5, "017", 2000, 10**9))]
    )
    aggregates = [
        f"{rng.choice(['COUNT', 'min', 'Max'])}({name})" for name in sample_columns(3)
    ]
    aggregates += rng.sample(["COUNT(*)", "sum(amount_cents)", "AVG(amount_cents)"], 2)
    select_list = rng.choice(["*", comma.join(sample_columns(5))])
    tenant_clause = f"FROM lake.businesses WHERE tenant_id = '{tenant}'"
    recent_clause = (
        "FROM lake.businesses WHERE (updated_at >= CURRENT_TIMESTAMP - INTERVAL "
        f"'{rng.choice([0, 6, 7, 8, 114, 9999])}' DAY ) "
    )
    legacy_tenant = rng.choice(
        ["7", "007", "-7", "0", "-0", "x", "9" * 30, str(2**63 - 1)]
    )
    return rng.choice(
        [
            f"SELECT {select_list} {tenant_clause}{order_by}{limit}",
            f"\nselect {select_list} {tenant_clause}{order_by}{limit} ;\x00",
            f"SELECT {comma.join(aggregates)} {tenant_clause}{limit}",
            f"SELECT DISTINCT({sample_columns(1)[0]}) {tenant_clause}{limit}",
            f"SELECT {select_list} {recent_clause}{order_by}{limit};",
            f"SELECT {select_list} {recent_clause}AND tenant_id='{tenant}'{order_by}{limit} ;",
            f"SELECT * FROM lake.legacy_businesses WHERE tenant_id = '{legacy_tenant}'",
            f"SELECT {rng.choice(['status,status', '*,status', 'sum(record_id)'])} {tenant_clause}",
            rng.choice(
                [
                    f"SELECT * {tenant_clause} OR 1=1",
                    f"SELECT * {recent_clause}UNION TABLE pay;",
                ]
            ),
        ]
    )


def _requests(rng: Random) -> tuple[dict, list]:
    columns = {
        "request_id": pa.int64(),
        "message_id": pa.string(),
        "sent_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
        "body": pa.string(),
    }
    bodies = [
        json.dumps({"query": _random_query(rng)}) for _ in range(200)
    ] + _BAD_BODIES
    bodies += [
        json.dumps({"query": "SELECT * FROM lake.businesses WHERE tenant_id='c'"})
    ] * 60
    rng.shuffle(bodies)
    message_ids = ["m", "M", ""] * 30 + [f"m{n}" for n in range(180)]
    return columns, [
        (
            request_id,
            rng.choice(message_ids),
            _random_timestamp(rng),
            _random_timestamp(rng),
            text,
        )
        for request_id, text in enumerate(bodies, -5)
    ]


def _generate_activations(rng: Random) -> tuple[dict, list]:
    tenants = [LARGEST_TENANT, "a-1", "a-1", "", "null", None, "gone"]
    rows = [(tenant, _random_timestamp(rng)) for tenant in tenants]
    rows.append(("d", NOW + timedelta(microseconds=1)))
    return {"tenant_id": pa.string(), "activated_at": TIMESTAMP_TYPE}, rows + rows[:2]


def _generate_replies(rng: Random) -> tuple[dict, list]:
    columns = {
        "tenant_id": pa.string(),
        "attempt": pa.int32(),
        "status": pa.int32(),
        "retry_after": pa.string(),
    }
    retry_after_values = [
        None,
        "",
        "0",
        "7",
        "7\n",
        "1.5",
        "٣",
        "999999999",
        "1000000000",
    ]
    return columns, [
        (
            tenant,
            attempt,
            429 if tenant == "b" else rng.choice(STATUSES),
            rng.choice(retry_after_values),
        )
        for tenant in dict.fromkeys(TENANTS)
        for attempt in range(-1, 15)
        if tenant == "b" or rng.random() < 0.9
    ]


def _generate_delivery_log(rng: Random) -> tuple[dict, list]:
    columns = {
        "payload_id": pa.int64(),
        "attempt": pa.int32(),
        "tenant_id": pa.string(),
        "posted_at": TIMESTAMP_TYPE,
        "status": pa.int32(),
        "latency_ms": pa.int32(),
    }
    rows = [
        (
            payload_id,
            attempt,
            rng.choice(TENANTS),
            _random_timestamp(rng),
            rng.choice(STATUSES),
            rng.choice([None, rng.randrange(5_000)]),
        )
        for payload_id in range(70)
        for attempt in rng.sample(range(1, 6), rng.randint(1, 3))
    ]
    return columns, rows + rng.choices(rows, k=40)


def _generate_payload_rows(rng: Random) -> tuple[dict, list]:
    rows = [
        (payload_id, row_no, rng.randrange(-30, 420))
        for payload_id in range(8, 80)
        for row_no in range(1, rng.randint(2, 20))
    ]
    columns = {"payload_id": pa.int64(), "row_no": pa.int32(), "record_id": pa.int64()}
    return columns, rows + rng.choices(rows, k=60)
