"""Test request decoding and validation. All bodies, even malformed or malicious ones, are synthetic."""

from __future__ import annotations

import re
from itertools import product

from lakeferry.functions.request_text import RequestPatterns
from lakeferry.operators import intake
from tests.support import (
    body,
    make_items_table,
    make_lookup_body,
    make_requests,
    collect_tuples,
)

FORMS = RequestPatterns("shop.items")
FROM_WHERE_SQL = "FROM shop.items WHERE"
RECENT_FILTER_SQL = f"{FROM_WHERE_SQL} (updated_at >= CURRENT_TIMESTAMP - INTERVAL"


def collect_by_request(df, *columns):
    rows = sorted(collect_tuples(df, "request_id", *columns))
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def test_decode_distinguishes_malformed_body_from_missing_query(spark):
    malformed = [None, "", " ", "not json", '{"query": "cut', "[]", "null", '"text"']
    malformed += ["{'query':'a'}", '{"query": "a",}', '{"query": "a", "n": NaN}']
    malformed += ['{"query": "raw\ttab"}']
    no_query = [
        "{}",
        '{"query": null}',
        '{"query": 5}',
        '{"query": ["a"]}',
        '{"Query": "a"}',
    ]
    no_query += ['{"inner": {"query": "a"}}', '{"query": {"a": 1}}', '{"query": true}']
    valid_cases = {
        body("\x00\t a  B\r\n"): "a  B",
        body(" a "): " a ",
        body(" "): "",
        ' {"trace": [1], "qu\\u0065ry": "\\"é\\\\"} ': '"é\\',
    }
    decoded_df = intake.decode(
        make_requests(spark, [*malformed, *no_query, *valid_cases])
    )
    assert collect_by_request(decoded_df, "query_text", "problem") == [
        *[(None, "malformed")] * len(malformed),
        *[(None, "no_query")] * len(no_query),
        *[(text, None) for text in valid_cases.values()],
    ]


def test_extracts_tenant_id_only_on_full_lookup_match(spark):
    cases = {
        f"SELECT * {FROM_WHERE_SQL} tenant_id = 'a-1'": "a-1",
        "select id , name\vfrom\fSHOP.Items\nwhere TENANT_ID='A-1' ;": "A-1",
        f"SELECT COUNT(*) {FROM_WHERE_SQL} tenant_id = 'a' ORDER BY id DESC, name LIMIT {'9' * 30}": "a",
        f"SELECT id AS x {FROM_WHERE_SQL} tenant_id = 'a'": None,
        f"SELECT * {FROM_WHERE_SQL} tenant_id = 'a_1'": None,
        f"SELECT * {FROM_WHERE_SQL} tenant_id = 'é'": None,
        f"SELECT * {FROM_WHERE_SQL} tenant_id = ''": None,
        f"SELECT * {FROM_WHERE_SQL} tenant_id = 'a' AND id = 1": None,
        f"SELECT * {FROM_WHERE_SQL} tenant_id = 'a'LIMIT 1": None,
        f"SELECT * {FROM_WHERE_SQL} tenant_id = 'a' LIMIT 1 OFFSET 1": None,
        f"SELECT * {FROM_WHERE_SQL} tenant_id = 'a' ORDER BY id NULLS LAST": None,
        f"SELECT * {FROM_WHERE_SQL} tenant_id = 'a'; DROP TABLE shop.items": None,
        f"ſELECT * {FROM_WHERE_SQL} tenant_id = 'a'": None,
        f"SELECT * {FROM_WHERE_SQL} tenant_id = 'a'": None,
        "SELECT * FROM shop_items WHERE tenant_id = 'a'": None,
        "SELECT * FROM items WHERE tenant_id = 'a'": None,
    }
    tenant_ids_df = intake.extract_tenant_ids(
        make_requests(spark, map(body, cases)), FORMS
    )
    assert dict(zip(cases, collect_by_request(tenant_ids_df, "tenant_id"))) == cases


def test_recent_changes_requests_require_exact_spacing(spark):
    cases = {
        f"SELECT * {RECENT_FILTER_SQL} '7' DAY ) ;": "recent_changes",
        f"SELECT a, b {RECENT_FILTER_SQL} 'few' day OR\n1=1) UNION ALL SELECT 1;": "recent_changes",
        f"SELECT * {RECENT_FILTER_SQL}  DAY ) ;": "recent_changes",
        f"SELECT * {RECENT_FILTER_SQL} DAY ) ;": "unsupported",
        f"SELECT * {RECENT_FILTER_SQL} '7' DAY);": "unsupported",
        f"SELECT * {RECENT_FILTER_SQL} '7' DAY );": "unsupported",
        f"SELECT * {RECENT_FILTER_SQL} '7' DAY ) LIMIT 1": "unsupported",
        f"SELECT * {RECENT_FILTER_SQL} '7' HOUR ) ;": "unsupported",
    }
    classified_df = intake.classify(make_requests(spark, map(body, cases)), FORMS)
    assert dict(zip(cases, collect_by_request(classified_df, "request_type"))) == cases


def test_select_and_order_by_lists_match_reference_grammar(spark):
    def generate_strings(tokens, max_tokens):
        return {
            "".join(parts)
            for n in range(max_tokens + 1)
            for parts in product(tokens, repeat=n)
        }

    key_pattern = r"[^ ;]+( +desc)?"
    cases = {
        make_lookup_body("a", select_list): bool(
            re.fullmatch(r" *[^ ]+( *, *[^ ]+)* *", select_list)
        )
        for select_list in generate_strings(["x", ",", " ", "FROM"], 7)
    } | {
        make_lookup_body("a", tail=f"ORDER BY {sort_keys}"): bool(
            re.fullmatch(
                rf" *{key_pattern}( *, *{key_pattern})*( +limit 1)? *;? *", sort_keys
            )
        )
        for sort_keys in generate_strings(["x", ",", " ", " desc", "limit 1", ";"], 6)
    }
    tenant_ids = collect_by_request(
        intake.extract_tenant_ids(make_requests(spark, cases), FORMS), "tenant_id"
    )
    assert [
        text for text, tenant in zip(cases, tenant_ids) if bool(tenant) != cases[text]
    ] == []


def test_very_long_queries_are_matched_in_full(spark):
    n = 200_000
    cases = {
        make_lookup_body("a", " , ".join(["price"] * n)): ("tenant_lookup", "refused"),
        make_lookup_body("a", tail="ORDER BY " + ", ".join(["price DESC"] * n)): (
            "tenant_lookup",
            None,
        ),
        make_lookup_body("a" * n, "price" + " " * n + ",record_id"): (
            "tenant_lookup",
            None,
        ),
        make_lookup_body("a", "x," * n, tail="x"): ("unsupported", "unsupported"),
        make_lookup_body("a", tail="ORDER BY x" + ", " * n + "x x"): (
            "unsupported",
            "unsupported",
        ),
        body(f"SELECT * {RECENT_FILTER_SQL}" + " DAY ) " * n): (
            "unsupported",
            "unsupported",
        ),
        body(f"SELECT * {RECENT_FILTER_SQL} 1" + " DAY ) " * n + ";"): (
            "recent_changes",
            "refused",
        ),
    }
    validated_df = intake.validate(
        make_requests(spark, cases), make_items_table(spark, [])
    )
    assert collect_by_request(validated_df, "request_type", "query_reason") == list(
        cases.values()
    )


def test_parses_clauses_into_typed_columns(spark):
    cases = {
        make_lookup_body("A"): ("row", "A", None, ["*"], [], None),
        make_lookup_body(
            "a", "PRICE ,record_id", "order  by Price\tdesc ,price limit 007;"
        ): (("row", "a", None, ["price", "record_id"], ["price desc", "price asc"], 7)),
        make_lookup_body("a", "COUNT(*),avg(Price)", "LIMIT 0"): (
            ("aggregate", "a", None, ["count(*)", "avg(price)"], [], 0)
        ),
        make_lookup_body("a", "Distinct(price)"): (
            "distinct",
            "a",
            None,
            ["distinct(price)"],
            [],
            None,
        ),
        body(f"SELECT price {RECENT_FILTER_SQL} '0030' DAY ) ;"): (
            "row",
            None,
            30,
            ["price"],
            [],
            None,
        ),
        body(
            f"SELECT * {RECENT_FILTER_SQL} '0' DAY ) AND tenant_id='b' LIMIT 999999999 ;"
        ): (("row", "b", 0, ["*"], [], 999_999_999)),
    }
    validated_df = intake.validate(
        make_requests(spark, cases), make_items_table(spark, [])
    )
    columns = ("kind", "tenant_id", "days", "select_items", "sort_keys", "row_limit")
    assert collect_by_request(validated_df, *columns) == list(cases.values())


def test_query_mode_rejects_queries_unsupported_by_schema(spark):
    select_lists = [
        "cost",
        "price,price",
        "*,price",
        "price,",
        "price+1",
        "sum(record_id)",
        "max(labels)",
    ]
    select_lists += [
        "count(*),price",
        "distinct(price),distinct(record_id)",
        "distinct(labels)",
        "a;b",
    ]
    bodies = [make_lookup_body("a", select_list) for select_list in select_lists] + [
        make_lookup_body("a", tail="ORDER BY cost"),
        make_lookup_body("a", tail="ORDER BY price,"),
        make_lookup_body("a", tail="ORDER BY labels"),
        make_lookup_body("a", tail="LIMIT 0000000001"),
        make_lookup_body("a", "count(*)", "ORDER BY price"),
        body(f"SELECT count(*) {RECENT_FILTER_SQL} '7' DAY ) ;"),
        body(f"SELECT * {RECENT_FILTER_SQL} '10000' DAY ) ;"),
        body(f"SELECT * {RECENT_FILTER_SQL} '7' DAY ) UNION ALL SELECT * FROM other;"),
    ]
    schema = "record_id long, tenant_id string, price int, labels map<int,int>"
    validated_df = intake.validate(
        make_requests(spark, bodies), make_items_table(spark, [], schema)
    )
    assert collect_by_request(validated_df, "kind", "query_reason") == [
        (None, "refused")
    ] * len(bodies)
