"""Tests for decoding, date parsing and SQL literals. All malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime

from tests.odd_tables import EDGE_CASE_TEXTS
from vulnsift.functions.dates import parse_dotted_date, hour_start, parse_leading_date
from vulnsift.functions.decoding import decode_base64, is_json, transform_json
from vulnsift.functions.nested import map_from_entries_keep_last
from vulnsift.functions.sql import literal
from vulnsift.operators.epss import format_percent
from vulnsift.tasks.json_faults import find_first_syntax_error


def evaluate_expression(spark, expression: str, values) -> dict:
    input_df = spark.createDataFrame([(value,) for value in values], "text STRING")
    return dict(input_df.selectExpr("text", expression).collect())


def python_accepts(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def test_json_validation_matches_python_parser(spark):
    valid_json = '{"a": [1, -2.5e3, true, null, {"b": "c\\n\\u00e9"}], "skipped": {"d": [0, "e"]}, "a": []}'
    rng = random.Random(1)
    cases = {
        "",
        " ",
        "NaN",
        "[1,]",
        "01",
        "1,2",
        "{'a': 1}",
        '"\t"',
        "\ufeff{}",
        "{} {}",
        '1],"seal":0}',
        "/**/1",
    }
    for _ in range(4000):
        offset = rng.randrange(len(valid_json) + 1)
        cases.add(
            valid_json[:offset]
            + rng.choice(["", *'{}[]",:\\ \n\x0c0-.ex'])
            + valid_json[offset + rng.choice((0, 1, 99)) :]
        )
    expected = {text: python_accepts(text) for text in cases}
    assert {text: find_first_syntax_error(text) is None for text in cases} == expected
    assert evaluate_expression(spark, is_json("text"), cases) == expected
    assert (
        evaluate_expression(
            spark,
            transform_json("text", "STRUCT<a: ARRAY<STRING>>", "true", "false"),
            cases,
        )
        == expected
    )


def test_parses_very_long_json_string(spark):
    length_expr = transform_json("text", "STRING", "length(value)")
    long_string_df = spark.range(1).selectExpr(
        """concat('"', repeat('a', int(id) + 25000000), '"') AS text"""
    )
    assert long_string_df.selectExpr(length_expr).first()[0] == 25_000_000


def test_type_mismatch_nulls_only_the_affected_value(spark):
    text = '{"items": [{"n": 1}, "text", {"n": 3}], "other": 7, "name": "kept"}'
    schema = "STRUCT<items: ARRAY<STRUCT<n: INT>>, other: ARRAY<INT>, name: STRING>"
    value = evaluate_expression(spark, transform_json("text", schema), [text])[text]
    assert value.asDict(recursive=True) == {
        "items": [{"n": 1}, None, {"n": 3}],
        "other": None,
        "name": "kept",
    }


def test_only_standard_base64_decodes(spark):
    expected = {
        "YQ==": b"a",
        "YWJj": b"abc",
        "YQ": None,
        "YQ=": None,
        "YW-j": None,
        "YQ==YQ==": None,
        None: None,
    }
    assert evaluate_expression(spark, decode_base64("text"), expected) == expected


def test_date_parsing_is_strict(spark):
    leading_cases = {
        "2024-02-29T10:00Z": date(2024, 2, 29),
        "2025-03-07junk": date(2025, 3, 7),
    }
    leading_cases |= dict.fromkeys(
        [
            "2025-02-29",
            "2025-3-7",
            " 2025-03-07",
            "2025",
            "0000-01-01",
            "２０２５-03-07",
            None,
        ]
    )
    assert (
        evaluate_expression(spark, parse_leading_date("text"), leading_cases)
        == leading_cases
    )
    dotted_cases = {
        "2025.03.07": date(2025, 3, 7),
        "2025.03.07\n": None,
        "2025-03-07": None,
        "2025.13.01": None,
    }
    assert (
        evaluate_expression(spark, parse_dotted_date("text"), dotted_cases)
        == dotted_cases
    )


def test_hour_start_is_unaffected_by_dst_gap(spark):
    expected = {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2)}
    assert (
        evaluate_expression(spark, hour_start("CAST(text AS TIMESTAMP_NTZ)"), expected)
        == expected
    )


def test_format_percent_rounds_all_five_decimal_percentiles_half_up(spark):
    rows = (
        spark.range(100_001).selectExpr("id", format_percent("id / 100000D")).collect()
    )
    assert all(
        text == f"{(n + 5) // 1000}.{(n + 5) // 10 % 100:02}%" for n, text in rows
    )


def test_map_keeps_last_value_for_duplicate_keys(spark):
    entries_expr = "from_json(text, 'ARRAY<STRUCT<key: STRING, value: INT>>')"
    duplicate_keys_json = json.dumps(
        [{"key": key, "value": n} for n, key in enumerate("babcb")]
    )
    expected = {duplicate_keys_json: {"a": 1, "b": 4, "c": 3}, "[]": {}, None: None}
    assert (
        evaluate_expression(spark, map_from_entries_keep_last(entries_expr), expected)
        == expected
    )


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        *EDGE_CASE_TEXTS,
        1e-5,
        -3,
        True,
        None,
        date(2025, 3, 7),
        ["a", "b"],
        {"k": 1},
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
