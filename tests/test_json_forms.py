from __future__ import annotations

import json
import math
from datetime import date, datetime, timezone
from decimal import Decimal

from lakeferry.functions import json_forms
from lakeferry.sinks.payload_files import read_payload_files
from tests.support import bag, make_dataframe, collect_tuples


def test_serializes_row_in_all_four_json_formats(spark):
    df = make_dataframe(
        spark, [(1, 'a"b', True, None)], "id long, `a.b` string, ok boolean, note int"
    )
    json_df = df.select(
        json_forms.to_named_json(df.columns).alias("named"),
        json_forms.to_sparse_json(df.columns).alias("sparse"),
        json_forms.to_positional_json(df.columns).alias("positional"),
        json_forms.to_stringified_json(df.schema).alias("stringified"),
    )
    assert collect_tuples(json_df) == [
        (
            r'{"id":1,"a.b":"a\"b","ok":true,"note":null}',
            r'{"id":1,"a.b":"a\"b","ok":true}',
            r'{"col0":1,"col1":"a\"b","col2":true}',
            r'{"field0":1,"field1":"a\"b","field2":"true","field3":"null"}',
        )
    ]


def test_stringified_format_is_strict_json_for_every_type(spark, summer_time):
    cases = [
        ("string", "back\\slash\n\x01", "back\\slash\n\x01"),
        ("string", "12", "12"),
        ("double", 1.5, Decimal("1.5")),
        ("double", math.nan, "NaN"),
        ("float", -math.inf, "-Infinity"),
        ("double", None, "null"),
        (
            "decimal(18,2)",
            Decimal("9999999999999999.99"),
            Decimal("9999999999999999.99"),
        ),
        ("date", date(2025, 1, 2), "2025-01-02"),
        ("timestamp_ntz", datetime(2025, 3, 9, 2, 30), "2025-03-09T02:30:00.000000"),
        (
            "timestamp",
            datetime(2025, 3, 9, tzinfo=timezone.utc),
            "2025-03-09T00:00:00.000000Z",
        ),
        ("binary", b"\x00\xff", "AP8="),
        ("array<int>", [1, None], "[1,null]"),
        ("struct<a: int>", {"a": None}, '{"a":null}'),
    ]
    schema = ", ".join(f"c{n} {case[0]}" for n, case in enumerate(cases))
    df = make_dataframe(spark, [[case[1] for case in cases]], schema)
    [(row_json,)] = collect_tuples(df.select(json_forms.to_stringified_json(df.schema)))
    parsed = json.loads(
        row_json, parse_float=Decimal, parse_constant=lambda token: f"bare {token}"
    )
    assert list(parsed.values()) == [case[2] for case in cases]


def test_malformed_lines_are_reported_and_yield_no_rows(spark, tmp_path):
    # These lines are intentionally malformed.
    malformed_lines = [
        '[{"id":3},{"id":"x"}]',
        '[{"id":4}',
        '[{"id":5}] x',
        "[null]",
        "null",
        "[6]",
        "",
    ]
    (tmp_path / "part.txt").write_text(
        "\n".join([*malformed_lines, '[{"id":1},{"id":null}]'])
    )
    result = read_payload_files(
        spark, str(tmp_path), make_dataframe(spark, [], "id long").schema
    )
    assert bag(result.rows) == bag([(1,), (None,)])
    assert bag(result.misfits, "line") == bag((line,) for line in malformed_lines)
