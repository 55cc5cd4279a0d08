"""Tests for extracting transactions from bank alerts. All emails are synthetic."""

import random
import re
import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import array

from ledgerspark.functions.patterns import extract_fail_fast
from ledgerspark.operators import extraction
from ledgerspark.operators.extraction import (
    CARD_SUBJECT,
    DEPOSIT_SUBJECT,
    FIELD_PATTERNS,
)
from tests.rows import RUN_TIME, base64url, card, deposit, mail, transfer
from tests.support import index_by_key, evaluate_expression, tuples


def test_extracts_transaction_from_each_alert_type(site):
    mixed_body = "Date: Tue, 7 May\nAmount: <b>$7.99</b> Date: *march 07, 2024* Where: <i>x</i><b> A &amp; B </b>"
    site.add(
        mail_messages=[
            card("plain", amount="4,000.99", date="February 28, 2024"),
            card("plain", amount="4,000.99", date="February 28, 2024"),
            card("unnamed", where="", received=None, label_ids=None),
            mail("mixed", CARD_SUBJECT, mixed_body),
            transfer("sent", received=13 * 60),
            deposit("wages", payload=None),
        ]
    )
    transactions_df = extraction.extract_transactions(
        site.read("mail_messages"), RUN_TIME.replace(microsecond=5)
    )
    assert tuples(
        transactions_df,
        "message_id",
        "transaction_type",
        "amount",
        "transaction_date",
        "description",
    ) == [
        ("mixed", "credit", 7.99, datetime(2024, 3, 7), " A &amp; B "),
        ("plain", "credit", 4000.99, datetime(2024, 2, 28), "CORNER CAFE"),
        ("sent", "credit", 41.0, datetime(2024, 6, 8), "Rent"),
        ("unnamed", "credit", 12.5, datetime(2024, 6, 7), ""),
        ("wages", "debit", 1101.0, datetime(2024, 3, 19), "Sender: MILL WAGES"),
    ]
    for row in transactions_df.collect():
        assert row.id == str(uuid.uuid5(uuid.NAMESPACE_DNS, row.message_id))
        assert (row.category, row.updated_at, row.pipeline_source) == (
            None,
            RUN_TIME,
            "parse_email",
        )


def test_routes_by_exact_subject(site):
    expected = {
        CARD_SUBJECT: "card",
        f"Fwd: {CARD_SUBJECT}": "other",
        f"{CARD_SUBJECT} ": "other",
        CARD_SUBJECT.replace(" alert", "\n alert"): "other",
        "Fwd: You sent $1,000.00 to Ona": "transfer",
        "You sent $5 to Ona": "other",
        DEPOSIT_SUBJECT: "deposit",
        DEPOSIT_SUBJECT.lower(): "other",
        "": "no_subject",
    }
    site.add(mail_messages=[mail(subject, subject) for subject in expected])
    assert (
        index_by_key(
            extraction.route_by_subject(site.read("mail_messages")),
            "message_id",
            "kind",
        )
        == expected
    )


def test_rejects_report_first_failure_reason(site):
    site.add(
        mail_messages=[
            card("fine"),
            mail("newsletter"),
            mail("lost", raw_mime=None),
            mail("garbled", raw_mime="<error 503>"),
            mail("untitled", raw_mime=base64url(b"To: x\n\nHello")),
            mail("blank", CARD_SUBJECT),
            card("no cents", amount="12", date="June 31, 2024"),
            card("foreign", date="Février 03, 2024"),
            deposit("unreal", date="June 31, 2024"),
            transfer("undated", received=None),
            mail("subject only", "You sent $5.00 to Ona", received=None),
        ]
    )
    rejects_df = extraction.select_rejects(
        extraction.parse_mail(site.read("mail_messages"))
    )
    assert tuples(rejects_df, "message_id", "kind", "reason", "missing") == [
        ("blank", "card", "missing_field", "amount,date_text,description"),
        ("foreign", "card", "bad_date", None),
        ("garbled", "unreadable", "unreadable", None),
        ("lost", "unreadable", "unreadable", None),
        ("no cents", "card", "missing_field", "amount"),
        ("subject only", "transfer", "missing_field", "amount,description"),
        ("undated", "transfer", "no_received_time", None),
        ("unreal", "deposit", "bad_date", None),
        ("untitled", "no_subject", "no_subject", None),
    ]
    assert (
        index_by_key(rejects_df, "message_id", "raw_mime")["garbled"] == "<error 503>"
    )


@pytest.mark.parametrize("kind", FIELD_PATTERNS)
def test_fail_fast_extraction_matches_backtracking_regex(spark, kind):
    fragments = {
        "card": [
            "Amount:",
            "Date:",
            "Where:",
            "*",
            "*$1,234.50*",
            "<b>$7.99</b>",
            "*Août 01, 2024*",
            "<b>",
            "</b>",
        ],
        "transfer": [
            "You sent $",
            "You sent $5.00 to ",
            "1.25 to ",
            "Your message",
            "<b>",
            "</b>",
            "</td>",
        ],
        "deposit": [
            "Amount:",
            "On:",
            "From:",
            "<td",
            ">",
            "<td>",
            "</td>",
            "<td>$</td><td>",
            "9.00</td>",
        ],
    }[kind] + ["May 02, 2024</b>", "May 03, 2024</td>", " ", "\n", " ", "x"]
    rng = random.Random(4)
    bodies = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)
    ]
    patterns = [
        pattern
        for field_patterns in FIELD_PATTERNS[kind].values()
        for pattern in field_patterns
    ]
    cases = [
        (pattern, group + 1)
        for pattern in patterns
        for group in range(re.compile(pattern).groups)
    ]
    results = evaluate_expression(
        spark,
        lambda body: array(*[extract_fail_fast(body, *args) for args in cases]),
        bodies,
    )
    for (pattern, group), actual in zip(cases, zip(*results, strict=True), strict=True):
        matches = [re.search(pattern, body, re.DOTALL) for body in bodies]
        assert any(matches)
        assert list(actual) == [match and match[group] for match in matches], pattern


def test_searches_entire_long_body_without_catastrophic_backtracking(site):
    """With no match, a backtracking regex would effectively hang on this many cells or spaces."""
    cells = "Amount: On: " + "<td>x</td>" * 50_000
    site.add(
        mail_messages=[
            mail("none", DEPOSIT_SUBJECT, cells + "From: <td>" + " " * 50_000),
            mail("last", DEPOSIT_SUBJECT, cells + "<td>$</td><td>9.00</td>"),
        ]
    )
    alerts_df = extraction.extract_alerts(
        site.read("mail_messages"), extraction.DEPOSIT
    )
    assert index_by_key(alerts_df, "message_id", "amount") == {
        "none": None,
        "last": 9.0,
    }
