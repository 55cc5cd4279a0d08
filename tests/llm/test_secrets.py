"""Test secret scanning against a pure-Python reference. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, size

from ledgerspark.llm import queries
from ledgerspark.llm.secrets import DETECTORS, redact, scan_secrets
from tests.llm.support import TEXTS_SCHEMA, runs_python, table, with_placeholder_columns
from tests.support import index_by_key, tuples

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "madeUp/Key" * 4
HEX = "0123456789abcdef" * 2
STRONG_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def strong_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in STRONG_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def linked_weak_spans(text, max_gap):
    """Find weak matches with a nearby complementary match by comparing all pairs."""
    strong_offsets = {span[1:] for span in strong_spans(text)}
    matches = [
        (detector, *match.span())
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[1]) >= detector.min_length
        and not (detector.weak and match.span() in strong_offsets)
    ]
    return {
        (detector.kind, start, end)
        for left in matches
        for right in matches
        if 0 <= right[1] - left[2] <= max_gap
        and (left[0].role == "secret") != (right[0].role == "secret")
        and not re.search(r"\n *(\n|\[live\])", text[left[2] : right[1]])
        for detector, start, end in (left, right)
        if detector.weak
    }


def scan_texts(spark, texts, **options):
    findings_by_id = index_by_key(
        scan_secrets(table(spark, enumerate(texts), TEXTS_SCHEMA), **options),
        "doc_id",
        "secrets",
    )
    return [findings_by_id[n] for n in range(len(texts))]


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        KEY: [],
        "user: alice at https://db.example.com": [],
        f"{KEY} pwd=abc": [],
        f"https://example.com/{KEY}": [],
        f"id {ACCESS}\nkey {KEY}": ["access", "key"],
        f"id {ACCESS}\n\nkey {KEY}": ["access"],
        f"[test]\nid {ACCESS}\n[live]\nkey {KEY}": ["access"],
        f"{ACCESS}{' ' * 256}{KEY}": ["access", "key"],
        f"{ACCESS}{' ' * 257}{KEY}": ["access"],
        "Server=db.example.com:5432;User=bob;Password=a!c": [
            "host",
            "account",
            "passcode",
        ],
        "login: bob password: madeup7": ["account", "assign"],
        f"token = '{HEX}' for https://api.example.com/v1": ["assign", "hex", "url"],
    }
    actual = scan_texts(spark, list(cases))
    assert (
        dict(
            zip(cases, ([finding.kind for finding in findings] for findings in actual))
        )
        == cases
    )
    assert [finding.linked_to for finding in actual[9]] == [
        ["secret"],
        ["secret"],
        ["endpoint", "identifier"],
    ]


@pytest.mark.parametrize("reach", [7, 60])
def test_matches_reference_on_random_texts(spark, reach):
    fragments = [
        *[
            "token",
            "PassWord",
            "api_key",
            "apiKey",
            "toKen",
            "pwd",
            "user",
            "host",
            "https://",
            "AKIA",
            ACCESS,
            KEY,
            HEX,
        ],
        *[
            "=",
            "=",
            ": ",
            "'",
            '"',
            " ",
            " ",
            " ",
            "\n",
            "\n[live]",
            "abcde",
            "0123456789ab",
            "é",
            "😀",
        ],
    ]
    rng = random.Random(reach)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    for text, findings in zip(texts, scan_texts(spark, texts, reach=reach)):
        assert [
            (f.kind, f.start, f.end) for f in findings if not f.weak
        ] == strong_spans(text)
        assert {
            (f.kind, f.start, f.end) for f in findings if f.weak
        } == linked_weak_spans(text, reach)


def test_redaction_masks_only_detected_values(spark):
    cases = {
        f'😀 token = "{HEX}"﻿ é {ACCESS}': '😀 token = "#"﻿ é #',
        f"﻿{HEX}{ACCESS}﻿.": "﻿#﻿.",
        HEX: "#",
        "user=bob pin=1234": "user=# pin=#",
        "nothing: here": "nothing: here",
        "": "",
        None: None,
    }
    result_df = scan_secrets(table(spark, enumerate(cases), TEXTS_SCHEMA))
    assert (
        dict(
            result_df.select("text", redact(col("text"), col("secrets"), "#")).collect()
        )
        == cases
    )


def test_redacts_long_text_with_many_credentials(spark):
    result_df = scan_secrets(
        table(spark, [(1, f"é {ACCESS} {KEY}\n" * 20_000)], TEXTS_SCHEMA)
    )
    assert tuples(
        result_df, size("secrets"), redact(col("text"), col("secrets"), "#")
    ) == [(40_000, "é # #\n" * 20_000)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, HEX),
        (1, HEX),
        (1, "clean"),
        (None, ACCESS),
        (2, None),
        (3, "token=abc"),
    ]
    documents = with_placeholder_columns(
        table(spark, rows, TEXTS_SCHEMA), "secrets", "document", "row", "start"
    )
    result_df = scan_secrets(documents)
    assert result_df.columns == [
        "doc_id",
        "text",
        "document",
        "row",
        "start",
        "secrets",
    ]
    assert tuples(result_df, "doc_id", size("secrets")) == [
        (None, 1),
        (1, 0),
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    assert scan_secrets(documents.limit(0)).isEmpty()


def test_query_scans_sample_data_without_python_udfs(spark, data_dir):
    def build_expected_row(doc_id, text):
        spans = strong_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind, _, _ in STRONG_PATTERNS
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result_df = queries.secret_spans(spark, data_dir)
    assert tuples(result_df) == [
        build_expected_row(*row)
        for row in tuples(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    assert not runs_python(result_df)
