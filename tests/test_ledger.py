"""Tests for ledger writes against a sequential reference implementation. Malformed records are synthetic."""

import json
import math
from datetime import datetime

import pytest

from ledgerspark.domain import INSERTED
from ledgerspark.operators import ledger, ledger_audit
from ledgerspark.operators.records import decode_records
from ledgerspark.plans import writer
from ledgerspark.queries.ledger import ledger_json_export
from ledgerspark.schemas import (
    LEDGER,
    LEDGER_COLUMNS,
    MESSAGE_KEY,
    RECORD_KEYS,
    TOPIC,
    primary_key,
)
from tests.backlog import INITIAL_LEDGER, OneByOne, random_backlog
from tests.rows import (
    RUN_TIME,
    START,
    make_ingested_record,
    make_ledger_row,
    make_topic_message,
)
from tests.support import index_by_key, tuples


@pytest.mark.parametrize("policy", ["BY_SOURCE", "INSERT_IF_ABSENT", "PATCH", "UPSERT"])
def test_batch_write_matches_sequential_reference_and_is_idempotent(site, policy):
    policy = getattr(ledger, policy)
    messages = random_backlog(seed=1)
    expected = OneByOne.of(INITIAL_LEDGER, messages, policy)
    site.add(ledger=INITIAL_LEDGER, classified_topic=messages)
    for _ in range(2):
        writer.write_messages(
            site.workspace, site.read("classified_topic"), policy, outcomes=True
        )
        assert index_by_key(site.workspace.read_ledger(), "id") == expected.rows
        assert tuples(site.workspace.outcomes.read()) == expected.outcomes
    assert writer.report_outcomes(site.workspace)[INSERTED] == len(expected.rows) - len(
        INITIAL_LEDGER
    )


def test_category_history_has_one_revision_per_change(site):
    messages = random_backlog(seed=2)
    site.add(ledger=INITIAL_LEDGER, classified_topic=messages)
    expected = [
        (
            key,
            revision,
            category,
            valid_from,
            revisions[revision][1] if revision < len(revisions) else None,
        )
        for key, revisions in sorted(
            OneByOne.of(INITIAL_LEDGER, messages).categories.items()
        )
        for revision, (category, valid_from) in enumerate(revisions, start=1)
    ]
    history_df = ledger_audit.category_history(
        site.read("ledger"), decode_records(site.read("classified_topic"))
    )
    assert tuples(history_df) == expected


def test_decode_records_reports_first_validation_error(site):
    cases = [
        (None, "bad_json"),
        ('{"id": "a"', "bad_json"),
        ('[{"id": "a"}]', "bad_json"),
        ({"id": 7, "colour": "red"}, "no_id"),
        ({"id": ""}, "no_id"),
        ({"ID": "a"}, "no_id"),
        ('{"id": "a", "id": null}', "no_id"),
        ({"id": "a", "Amount": None, "amount": "x"}, "unknown_key"),
        ({"id": "a", "mailbox_id": 1}, "unknown_key"),
        ({"id": "a", "amount": "1e3", "updated_at": "x"}, "bad_amount"),
        ({"id": "a", "amount": True}, "bad_amount"),
        ({"id": "a", "amount": ""}, "bad_amount"),
        ({"id": "a", "transaction_date": 20240607}, "bad_date"),
        ({"id": "a", "updated_at": "2024-06-31"}, "bad_date"),
        ({"id": "7", "amount": 1e30}, "valid"),
    ]
    site.add(
        classified_topic=[
            make_topic_message(offset, doc) for offset, (doc, _) in enumerate(cases)
        ]
    )
    decoded_df = decode_records(site.read("classified_topic"))
    assert index_by_key(decoded_df, "log_offset", "status") == dict(
        enumerate(status for _, status in cases)
    )
    assert tuples(
        decoded_df.where("status != 'valid'").select(*RECORD_KEYS, "present").distinct()
    ) == [(None,) * 11]


def test_decode_records_casts_types_and_distinguishes_null_from_missing(site):
    doc = '{"id": "a", "amount": "1", "amount": " -12.5 ", "category": null, "description": 42, "message_id": true}'
    decoded = decode_records(
        site.add(classified_topic=[make_topic_message(0, doc)]).read("classified_topic")
    ).first()
    assert (decoded.amount, decoded.description, decoded.message_id) == (
        -12.5,
        "42",
        "true",
    )
    assert decoded.present == ["id", "amount", "category", "description", "message_id"]


def test_ledger_export_round_trips(site):
    lossless_rows = [
        make_ledger_row("nulls"),
        make_ledger_row(
            "7",
            description="",
            category=" ",
            amount=1e22,
            transaction_date=datetime(2024, 3, 10, 2, 30),
        ),
        make_ledger_row(
            'odd "id"',
            description='a\\b "c"\r\n\x00  é🌮 {"x": 1}',
            category="null",
            amount=-0.1,
        ),
    ]
    lossy_row = make_ledger_row(
        "cut", amount=math.nan, updated_at=START.replace(microsecond=999_999)
    )
    workspace = site.add(ledger=[*lossless_rows, lossy_row]).workspace
    writer.export_ledger(workspace, RUN_TIME)
    exported_df = workspace.topic(writer.LEDGER_EXPORT).read()
    for (doc,) in tuples(exported_df, "doc"):
        assert "\n" not in doc and set(json.loads(doc)) == set(RECORD_KEYS)
    replayed = index_by_key(decode_records(exported_df).select(*LEDGER_COLUMNS), "id")
    assert replayed == {
        row["id"]: row
        for row in [*lossless_rows, make_ledger_row("cut", updated_at=START)]
    }
    assert exported_df.select(*MESSAGE_KEY).distinct().count() == len(replayed)
    round_trip_df = ledger_json_export(site.spark, str(site.inputs)).where(
        "key_count = 10"
    )
    assert index_by_key(round_trip_df.select(*LEDGER_COLUMNS), "id") == replayed


def test_find_by_id_matches_exactly_and_reports_missing_ids(site, spark):
    site.add(ledger=[make_ledger_row("a", amount=1.0), make_ledger_row("b")])
    ids_df = spark.sql("VALUES ('a'), ('a'), ('A'), (NULL) AS ids(id)")
    result_df = ledger_audit.find_by_id(site.read("ledger"), ids_df)
    assert tuples(result_df, "id", "found", "amount") == [
        ("A", False, None),
        ("a", True, 1.0),
    ]


def test_parameter_binding_prevents_sql_injection(site):
    site.add(
        ledger=[
            make_ledger_row("a", category="x' OR true --", updated_at=START),
            make_ledger_row("b", updated_at=START),
        ]
    )
    statement = "SELECT id FROM ledger WHERE category = :category AND updated_at = :at"
    result_df = ledger_audit.run_sql(
        site.read("ledger"), statement, {"category": "x' OR true --", "at": START}
    )
    assert tuples(result_df) == [("a",)]


def test_key_audit_counts_distinct_messages_and_values(site):
    redelivered = make_topic_message(0, make_ingested_record("alone"))
    colliding = [
        make_topic_message(1, {"id": "new", "amount": "2", "category": ""}),
        make_topic_message(1, {"id": "new", "amount": 2.0}),
    ]
    colliding[1]["log_partition"] = 1
    site.add(
        ledger=[make_ledger_row("old", amount=1.0), make_ledger_row("untouched")],
        classified_topic=[
            redelivered,
            redelivered,
            *colliding,
            make_topic_message(2, {"id": "old", "amount": 3}),
        ],
    )
    audit_df = ledger_audit.key_collisions(
        site.read("ledger"), decode_records(site.read("classified_topic"))
    )
    assert tuples(audit_df) == [("new", False, 2, 2, 1, 1), ("old", True, 1, 1, 2, 0)]


def test_primary_key_is_derived_from_schema():
    assert primary_key(LEDGER) == "id"
    with pytest.raises(ValueError, match="no primary key"):
        primary_key(TOPIC)
