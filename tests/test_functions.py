"""Tests for column expressions, checked against Python's standard library. All malformed input is synthetic."""

import base64
import itertools
import json
import math
import random
import re
import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, map_keys

from ledgerspark.functions import documents, encoding, numbers, text, times
from tests import plain
from tests.support import evaluate_expression


def assert_evaluates_to(spark, expression, expected: dict, data_type="string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, expression, expected, data_type),
                strict=True,
            )
        )
        == expected
    )


def test_base64url_accepts_only_url_safe_alphabet_with_optional_padding(spark):
    def reference_decode(value):
        if re.fullmatch(r"([\w-]{4})*([\w-]{2}(==)?|[\w-]{3}=?)?", value, re.ASCII):
            return base64.urlsafe_b64decode(value + "==")
        return None

    values = [
        "".join(chars)
        for size in range(6)
        for chars in itertools.product("Q_-+= \né", repeat=size)
    ]
    assert_evaluates_to(
        spark,
        encoding.from_base64url,
        {value: reference_decode(value) for value in values} | {None: None},
    )


def test_standard_base64_requires_padding(spark):
    cases = {
        "": b"",
        "QQ==": b"A",
        "+/8=": b"\xfb\xff",
        "QQ": None,
        "-_8=": None,
        "QQ==QQ==": None,
        "QUJD    ": None,
    }
    assert_evaluates_to(spark, encoding.from_base64, cases)


def test_long_base64url_output_is_not_line_wrapped(spark):
    data = bytes(range(256))
    assert_evaluates_to(
        spark,
        encoding.to_base64url,
        {data: base64.urlsafe_b64encode(data).decode()},
        "binary",
    )


def test_uuid5_matches_standard_library(spark):
    names = ["", "é🌮", *(f"{i:016x}" for i in range(100))]
    assert_evaluates_to(
        spark,
        text.uuid5,
        {name: str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names},
    )


def test_tokenization_normalizes_only_ascii(spark):
    descriptions = [
        "Top-Up #7",
        "ÉCOLE Café",
        "a\tb\nc\x0bd\x0ce\rf",
        "no break x\x1cy",
        "!?",
        "",
        "İK 🌮",
    ]
    assert_evaluates_to(
        spark,
        text.tokens,
        {value: plain.tokens(value) for value in descriptions} | {None: None},
    )
    assert plain.tokens("Top-Up #7") == ["topup", "7"]


def test_reverse_sort_key_handles_prefixes_and_full_unicode_range(spark):
    values = ["", "a", "a\x00", "ab", "b", "é", "￿", "🌮"]
    keys = evaluate_expression(spark, text.in_reverse_order, values)
    assert keys == sorted(set(keys), reverse=True)


def test_parse_plain_amount(spark):
    valid = {"-12.5": -12.5, " +3 ": 3.0, "007": 7.0}
    invalid = [
        "",
        "1,000",
        "$5",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "Infinity",
        "5\n",
        "\t5",
        "5d",
        "٣",
    ]
    assert_evaluates_to(
        spark, numbers.parse_plain_amount, valid | dict.fromkeys(invalid)
    )


def test_cents_rounds_half_away_from_zero(spark):
    cases = {
        0.125: 13,
        -0.125: -13,
        19.99: 1999,
        1.005: 100,
        math.inf: None,
        -math.inf: None,
        math.nan: None,
    }
    assert_evaluates_to(spark, numbers.cents, cases, "double")


def test_parse_record_time(spark):
    valid = {
        "June 07, 2024": datetime(2024, 6, 7),
        "fEBRUARY 29, 2024": datetime(2024, 2, 29),
        "2024-06-07": datetime(2024, 6, 7),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1500-01-01": datetime(1500, 1, 1),
    }
    invalid = [
        *(
            "",
            "Jun 07, 2024",
            "June 7, 2024",
            "June  07, 2024",
            "June 31, 2024",
            "Février 03, 2024",
            "May 01, 0000",
        ),
        *(
            "2023-02-29",
            "2024-6-7",
            "2024-06-07T13:05:00",
            "2024-06-07 24:00:00",
            "2024-06-07 13:05",
            "2024-06-07\n",
        ),
    ]
    assert_evaluates_to(spark, times.parse_record_time, valid | dict.fromkeys(invalid))


def test_parse_received_header_uses_numeric_utc_offset(spark):
    cases = {
        "by mx; Sun, 24 Mar 2024 12:44:28 -0700 (PDT)": 1711309468,
        "Mon, 24 Mar 2024 16:14:28 -0330 (XYZ) then Sun, 1 Jan 2023 00:00:00 -0000 (UTC)": 1711309468,
        "Thu, 1 Jan 1970 00:00:00 -0000 (UTC)": 0,
        "Sun, 24 Mar 2024 12:44:28 +0100 (CET)": None,
        "Sun, 24 Mar 2024 12:44:28 -0800 (AKDT)": None,
        "Fri, 30 Feb 2024 12:44:28 -0700 (PDT)": None,
        "Sun, 24 Mar 2024 25:00:00 -0700 (PDT)": None,
        "xSun, 24 Mar 2024 12:44:28 -0700 (PDT)": None,
        "": None,
        None: None,
    }
    assert_evaluates_to(
        spark,
        lambda value: times.epoch_seconds(times.parse_received_header(value)),
        cases,
    )


def test_parse_instant(spark):
    cases = {
        "2024-06-07T13:05:00.120Z": datetime(2024, 6, 7, 13, 5, 0, 120000),
        "2024-03-10T04:30:00+02:00": datetime(2024, 3, 10, 2, 30),
        "2024-06-31T13:05:00Z": None,
        "yesterday": None,
    }
    assert_evaluates_to(spark, times.parse_instant, cases)


@pytest.fixture(scope="module")
def objects():
    """Generate JSON objects with duplicate keys, nested values, irregular whitespace and JSON-like strings."""
    keys = [
        '"id"',
        '"category"',
        '"category_ml"',
        '"amount"',
        '"\\u0061mount"',
        '""',
        '"a\\"b"',
    ]
    values = [
        *(
            "null",
            "true",
            "7",
            "-0",
            "35.00",
            "1E2",
            "12345678901234567890.10",
            '""',
            '"7"',
            '"35.0"',
            '"true"',
        ),
        *(
            '"é\\n\\\\"',
            '"\\ud83c\\udf2e"',
            '"x\\", \\"category\\": \\"y"',
            '"}{"',
            '{"category":1}',
            '[1,"]"]',
        ),
    ]
    rng = random.Random(1)

    def random_space():
        return rng.choice(["", " ", "\n\t"])

    def random_member():
        return f"{random_space()}{rng.choice(keys)}{random_space()}:{random_space()}{rng.choice(values)}{random_space()}"

    return [
        f"{random_space()}{{{','.join(random_member() for _ in range(rng.randint(1, 5)))}}}{random_space()}"
        for _ in range(1500)
    ]


def test_members_requires_single_complete_json_object(spark, objects):
    rng = random.Random(2)
    truncated = [doc[: rng.randrange(len(doc))] for doc in objects]
    with_trailing_data = [
        doc + rng.choice(["x", ",", "}", "]", ",{}", ",null", '],"complete":true}'])
        for doc in objects
    ]
    edge_cases = [
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "7",
        "{}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
    ]
    candidates = [
        *objects,
        *truncated,
        *with_trailing_data,
        *edge_cases,
        '{"a":"line\nbreak"}',
        '{"a":1} // note',
        '{"corrupt":"x"}',
    ]
    expected = {
        doc: (
            None
            if plain.parse_json_object(doc) is None
            else list(plain.parse_json_object(doc))
        )
        for doc in candidates
    }
    assert_evaluates_to(spark, lambda doc: map_keys(documents.members(doc)), expected)


def test_get_string_field_returns_only_strings(spark, objects):
    expected = {
        doc: value if isinstance(value := json.loads(doc).get("id"), str) else None
        for doc in objects
    }
    assert_evaluates_to(
        spark,
        lambda doc: documents.get_string_field(doc, documents.members(doc), "id"),
        expected,
    )


def test_get_number_field_returns_only_numbers(spark, objects):
    values = {doc: json.loads(doc, parse_int=float).get("amount") for doc in objects}
    expected = {
        doc: value if isinstance(value, float) else None
        for doc, value in values.items()
    }
    assert_evaluates_to(
        spark, lambda doc: documents.get_number_field(doc, "amount"), expected
    )


def test_members_as_written_preserves_numeric_literals(spark, objects):
    def tag_number(literal):
        return f"<number>{literal}</number>"

    def serialize_compact(value):
        serialized = (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=",:")
        )
        return serialized and re.sub('"?<number>|</number>"?', "", serialized)

    def reference_parse(doc):
        return {
            key: serialize_compact(value)
            for key, value in json.loads(
                doc, parse_int=tag_number, parse_float=tag_number
            ).items()
        }

    assert_evaluates_to(
        spark,
        documents.members_as_written,
        {doc: reference_parse(doc) for doc in objects},
    )


def test_single_pass_parse_matches_members_as_written_for_valid_json(spark, objects):
    expected = evaluate_expression(spark, documents.members_as_written, objects)
    assert (
        evaluate_expression(spark, documents.valid_members_as_written, objects)
        == expected
    )


def test_set_json_fields_preserves_other_fields(spark, objects):
    updates = {"category": 'a "$1" \\ b', "category_ml": None}
    update_cols = {key: lit(value).cast("string") for key, value in updates.items()}
    updated_docs = evaluate_expression(
        spark, lambda doc: documents.set_json_fields(doc, **update_cols), objects
    )
    for before, after in zip(objects, updated_docs, strict=True):
        assert (
            json.loads(after, parse_float=str)
            == json.loads(before, parse_float=str) | updates
        )


def test_set_json_fields_does_not_duplicate_existing_key(spark):
    cases = {
        '{"category": null, "id": "a", "amount": 1.50}': '{ "id": "a", "amount": 1.50,"category":"Food"}'
    }
    assert_evaluates_to(
        spark, lambda doc: documents.set_json_fields(doc, category=lit("Food")), cases
    )


def test_large_json_object_is_updated_and_parsed_without_truncation(spark):
    description = 'say "1.50"\n' * 200_000
    doc = (
        json.dumps({"description": description, "category": None})[:-1]
        + ', "amount": 2.50}'
    )

    def update_and_parse(json_col):
        return documents.members_as_written(
            documents.set_json_fields(json_col, category=lit("Food"))
        )

    assert evaluate_expression(spark, update_and_parse, [doc]) == [
        {"description": description, "amount": "2.50", "category": "Food"}
    ]
