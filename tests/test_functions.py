"""Test the cleaning functions with explicit cases and against a Python reference on random text."""

import json
import random
import sys
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import array, lit, regexp_extract_all

from tests.brute_force import values
from ticketloom.errors import InvalidInput
from ticketloom.functions import dates, text, vectors
from ticketloom.operators.fields import with_fields
from ticketloom.schemas import FieldIds

NAN, INF = float("nan"), float("inf")


def apply_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(function("x")).collect()]


def assert_function_cases(spark, function, cases, data_type="string"):
    inputs, expected = zip(*cases)
    assert apply_column_function(spark, function, inputs, data_type) == list(expected)


def assert_field_cases(spark, field_name, field_id, cases):
    rows = [(json.dumps({field_id: value}),) for value, _ in cases]
    df = with_fields(spark.createDataFrame(rows, "fields_json string"), field_name)
    assert [row[field_name] for row in df.collect()] == [
        expected for _, expected in cases
    ]


def test_whitespace_matches_python_isspace(spark):
    all_chars = map(chr, range(sys.maxunicode + 1))
    assert sorted(text.WHITE_SPACE) == [
        character for character in all_chars if character.isspace()
    ]
    bmp_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    matched = apply_column_function(
        spark, lambda x: regexp_extract_all(x, lit(text.SPACE), 0), [bmp_chars]
    )
    assert matched == [sorted(text.WHITE_SPACE)]


def test_normalizes_frs_codes(spark):
    cases = [
        ("FRS.01.02", "01.02"),
        (" frs 01. 02. ", "01.02"),
        ("FRS-01", "-01"),
        (".FRS01", "FRS01"),
        ("F RS 1", "FRS1"),
        ("FRSFRS1", "FRS1"),
        ("01..02", "01..02"),
        ("FRS.", ""),
    ]
    assert_function_cases(spark, text.normal_code, cases)


def test_summary_is_truncated_at_first_slash_outside_brackets(spark):
    cases = [
        (" a / b / c", "a"),
        ("[A/C] x / y", "[A/C] x"),
        ("[a[b/c]/d] e/f", "[a[b/c]/d] e"),
        ("a] [b/c] d/e", "a] [b/c] d"),
        ("[open a/b ", "[open a/b"),
        ("(A/C) x", "(A"),
        ("/x", ""),
        (None, ""),
        (5, ""),
        ("[" * 3000 + "/" + "]" * 3000 + "x/y", "[" * 3000 + "/" + "]" * 3000 + "x"),
        ("[/]" * 50_000 + "/y", "[/]" * 50_000),
    ]
    assert_field_cases(spark, "summary", "summary", cases)


@pytest.mark.parametrize(
    "function, plain",
    [
        (text.local_summary, values.local_summary),
        (text.normal_code, values.code),
        (text.normal_vin, values.vin),
        (text.clean_program, values.program),
        (text.words, values.words),
    ],
)
def test_text_functions_match_python_reference_on_random_input(spark, function, plain):
    fragments = [*"[[]]/. a\n\xa0\x1fßΣİ😀_'\\", "frs", "\N{COMBINING GRAVE ACCENT}"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    assert apply_column_function(spark, function, texts) == list(map(plain, texts))


def test_found_datetime_is_reformatted_by_string_replacement(spark):
    cases = [
        ("2026-07-30T08:15:00.000+0700", "2026-07-30 08:15:00GMT+7"),
        ("2026-07-30T08:15:00.123+0700", "2026-07-30 08:15:00.123+0700"),
        ("2026-07-30T08:15:00.000+0000", "2026-07-30 08:15:00.000+0000"),
        ("TBD", " BD"),
        (None, ""),
    ]
    assert_field_cases(spark, "found_datetime", FieldIds.found_datetime, cases)


def test_whole_vin_does_not_unwrap_nested_values(spark):
    empty = [(value, "") for value in (None, 0, 0.0, False, [], {})]
    scalars = [
        ("\t ab 1 ", "AB 1"),
        ("0", "0"),
        ("[]", "[]"),
        (123, "123"),
        (2.0, "2.0"),
    ]
    nested = [(["a"], '["A"]'), ({"value": "é", "id": True}, '{"ID":TRUE,"VALUE":"É"}')]
    assert_field_cases(spark, "whole_vin", FieldIds.vin, empty + scalars + nested)


def test_vins_are_extracted_at_any_nesting_depth(spark):
    deeply_nested = "x"
    for _ in range(100):
        deeply_nested = [{"name": deeply_nested}]
    cases = [
        ("a", ["A"]),
        (["a", None, " A "], ["A"]),
        (["a", ["b", None], {"key": "c"}], ["A", "B", "C"]),
        ({"value": None, "name": "n", "key": "k"}, ["N"]),
        ({"value": "", "name": "n"}, []),
        ({"value": [], "name": "n"}, []),
        ({"value": {"name": ["x", "x"]}}, ["X"]),
        ({"id": "1"}, []),
        ([0, "0", False, True, 1.5], ["0", "TRUE", "1.5"]),
        (None, []),
        (deeply_nested, ["X"]),
    ]
    assert_field_cases(spark, "vins", FieldIds.vin, cases)


def test_readable_requires_single_complete_json_object(spark):
    # The invalid JSON is synthetic test data.
    valid_json = ["{}", ' \n{"a":1} ', '{"a":1,"a":2}']
    invalid_json = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"a":',
        "{} x",
        "{}{}",
        "{}}",
        "{}]",
        "{'a':1}",
    ]
    df = spark.createDataFrame(
        [(t,) for t in valid_json + invalid_json], "fields_json string"
    )
    readable_rows = with_fields(df, "summary").where("readable").collect()
    assert [row.fields_json for row in readable_rows] == valid_json


def test_readable_flag_matches_strict_json_parser(spark):
    # The malformed JSON is synthetic test data.
    valid_json = '{"summary":"a","list":[1,{"b":"]}"}]}'
    rng = random.Random(1)
    suffixes = [
        ',"z":1',
        "}] junk",
        ',"v":{"summary":"b"}',
        "}]<html>",
        ",1",
        "]",
        ",{}],[{}",
    ]
    texts = [valid_json + suffix for suffix in suffixes]
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        inserted = "".join(
            rng.choices([*'{}[],:" 1', '"v":', valid_json], k=rng.randrange(4))
        )
        texts.append(
            valid_json[:start] + inserted + valid_json[start + rng.randrange(3) :]
        )
    df = spark.createDataFrame([(t,) for t in texts], "fields_json string")
    actual = [row.readable for row in with_fields(df, "summary").collect()]
    assert actual == [values.parse_json_object(t) is not None for t in texts] and any(
        actual
    )


def test_field_ids_are_configurable_and_validated(spark):
    fields_json = '{"the.car": "v1", "customfield_11731": "v2"}'
    df = spark.createDataFrame([(fields_json,)], ["fields_json"])
    assert with_fields(df, "vins", field_ids=FieldIds(vin="the.car")).first().vins == [
        "V1"
    ]
    with pytest.raises(InvalidInput):
        with_fields(df, "vins", field_ids=FieldIds(vin="a'b"))


def test_date_parsing_and_truncation(spark):
    invalid_cases = [
        (t, None)
        for t in ("2026-02-30", "2026-3-1 8:00", " 2026-03-01", "0000-01-01", "")
    ]
    assert_function_cases(
        spark,
        dates.found_day,
        [("2026-03-01 23:59-0800", date(2026, 3, 1)), *invalid_cases],
    )
    sunday = date(2026, 3, 1)
    monday = date(2026, 2, 23)
    assert_function_cases(
        spark, dates.week_start, [(sunday, monday), (monday, monday)], "date"
    )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500, timezone.utc)
    assert_function_cases(
        spark, dates.utc_day, [(before_epoch, date(1969, 12, 31))], "timestamp"
    )
    assert_function_cases(
        spark, dates.utc_month, [(before_epoch, date(1969, 12, 1))], "timestamp"
    )


def test_is_valid_vector(spark):
    valid = [[1.0, 0.0], [0.0, -1e-40], [3e38, 3e38]]
    invalid = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INF, 1.0],
        [1.0, -INF],
    ]
    cases = [(vector, vector in valid) for vector in valid + invalid]
    assert_function_cases(
        spark, lambda x: vectors.is_valid_vector(x, 2), cases, "array<float>"
    )


def test_cosine_similarity_ignores_vector_magnitude(spark):
    assert_function_cases(
        spark, vectors.unit_vector, [([3.0, -4.0], [0.6, -0.8])], "array<float>"
    )
    axis = array(lit(0.0), lit(7.0))
    cases = [([3.0, 4.0], 0.8), ([3e38, 3e38], 0.707106781187)]
    assert_function_cases(
        spark, lambda x: vectors.cosine_similarity(x, axis), cases, "array<float>"
    )
