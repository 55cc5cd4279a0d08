"""Streaming queries across multiple micro-batches, with duplicates, late data, restarts and crashes."""

import json
import os
import random
from datetime import timedelta
from unittest import mock

import pytest

from ledgerspark.domain import FAILED, SOURCE_MANUAL
from ledgerspark.ml import examples
from ledgerspark.operators.corrections import rows_with_newer_answers
from ledgerspark.operators.dashboards import monthly_totals
from ledgerspark.plans import classifier, writer
from ledgerspark.queries.common import (
    published_entries,
    published_mail_records,
    with_parsed_record,
)
from ledgerspark.sources.workspace import CLASSIFIED, TRIGGERS
from ledgerspark.streaming import consumers, corrections, flows, monitors, producers
from tests import plain
from tests.backlog import INITIAL_LEDGER, OneByOne, random_backlog
from tests.rows import (
    RUN_TIME,
    card,
    make_entry_answers,
    make_entry_form,
    make_envelope,
    make_ledger_row,
    mailbox,
    make_topic_message,
    minute,
    make_notification,
    make_form_response,
    make_review_form,
    trigger,
    weights,
)
from tests.support import Stop, index_by_key, crashing_at, simulate_crash_at, tuples


def stream(site, table_name):
    return site.workspace.inputs.stream(table_name)


def test_mail_is_published_exactly_once_despite_duplicates_and_late_arrival(site):
    first_batch = [
        card("a"),
        card("a"),
        card("broken", amount="?"),
        card("private", label_ids=[]),
    ]
    site.add(mailboxes=[mailbox()], mail_messages=first_batch)
    with crashing_at(producers, "run_together", after=True):
        producers.stream_mail(site.workspace, RUN_TIME)
    site.add(mail_messages=[*first_batch, card("late", received=-(10**6))])
    os.utime(max((site.inputs / "mail_messages.parquet").iterdir()), (10**9, 10**9))
    producers.stream_mail(site.workspace, RUN_TIME)
    assert tuples(published_mail_records(site.workspace), "message_id") == [
        ("a",),
        ("late",),
    ]
    assert tuples(site.workspace.quarantine("mail").read(), "message_id") == [
        ("broken",)
    ]


def test_entries_with_same_timestamp_are_each_published_once(site):
    first_batch = [
        make_form_response("a", "f", 0, make_entry_answers()),
        make_form_response("part", "f", 0, {}),
        make_form_response("orphan", "gone", 0, make_entry_answers()),
    ]
    site.add(
        drive_files=[make_entry_form("f"), make_review_form("review", "x")],
        form_responses=first_batch,
    )
    site.add(
        form_responses=[
            *first_batch,
            make_form_response("b", "f", 0, make_entry_answers()),
            make_form_response("answer", "review", 0, make_entry_answers()),
        ]
    )
    producers.stream_manual_entries(site.workspace, RUN_TIME)
    assert sorted(
        index_by_key(published_entries(site.workspace), "id", "response_id").values()
    ) == ["a", "b"]
    reasons = index_by_key(
        site.workspace.quarantine("entry_responses").read(), "response_id", "reason"
    )
    assert reasons == {"part": "incomplete", "orphan": "unknown_form"}


def test_classifier_emits_each_message_exactly_once_across_crash(site):
    records = [
        {
            "id": "a",
            "description": "taxi",
            "category": "",
            "category_ml": "Food",
            "amount": None,
            "extra": [1],
        },
        {"id": "a", "description": "hotel", "category": " "},
        {"id": "b"},
    ]
    messages = [
        make_topic_message(offset, doc)
        for offset, doc in enumerate([*records, "{", {"id": 7}])
    ]
    site.add(model_weights=weights(), txn_topic=messages[1:] * 2).add(
        txn_topic=messages
    )
    with crashing_at(classifier, "trigger_messages"):
        consumers.classify(site.workspace, stream(site, "txn_topic"))
    consumers.classify(site.workspace, stream(site, "txn_topic"))

    def read_documents(topic):
        return [
            json.loads(doc)
            for _, doc in tuples(
                site.workspace.topic(topic).read(), "log_offset", "doc"
            )
        ]

    assert read_documents(CLASSIFIED) == [
        records[0] | {"category_ml": "Transportation", "category": "Transportation"},
        records[1] | {"category_ml": "Travel"},
        records[2] | {"category_ml": None, "category": None},
    ]
    expected_triggers = [
        {"transaction_id": doc["id"], "category": doc["category_ml"]}
        for doc in read_documents(CLASSIFIED)
    ]
    assert read_documents(TRIGGERS) == expected_triggers
    assert tuples(site.workspace.quarantine("classifier").read(), "status") == [
        ("bad_json",),
        ("no_id",),
    ]


def test_running_classifier_applies_new_model_version_to_later_messages(site):
    def make_cafe_message(offset, at):
        return make_topic_message(offset, {"id": "a", "description": "cafe"}, at)

    site.add(
        model_weights=weights(at=0, cafe="Travel"),
        txn_topic=[make_cafe_message(0, at=-5)],
    )
    query = consumers.classify(
        site.workspace,
        stream(site, "txn_topic"),
        classifier.by_weights_in_force,
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        site.add(
            model_weights=weights(at=10, cafe="Education"),
            txn_topic=[make_cafe_message(1, at=9), make_cafe_message(2, at=10)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    classified_df = with_parsed_record(site.workspace.topic(CLASSIFIED).read())
    assert tuples(
        classified_df, "log_offset", "model_published_at", "record.category"
    ) == [
        (0, minute(0), "Travel"),
        (1, minute(0), "Travel"),
        (2, minute(10), "Education"),
    ]


def test_writer_matches_topic_order_replay_regardless_of_batching_and_crashes(site):
    messages = random_backlog(seed=11)
    expected = OneByOne.of(INITIAL_LEDGER, messages)

    def run_writer():
        workspace = site.workspace
        update_totals = consumers.keeping_totals(workspace)
        steps = [lambda *_: writer.report_outcomes(workspace), update_totals]
        consumers.write_ledger(workspace, stream(site, "classified_topic"), steps)

    site.add(ledger=INITIAL_LEDGER, classified_topic=messages[0::4])
    run_writer()
    site.add(classified_topic=messages[1::4])
    with crashing_at(writer, "quarantine_invalid"):
        run_writer()
    with crashing_at(writer, "report_outcomes"):
        run_writer()
    site.add(classified_topic=messages[2::4]).add(classified_topic=messages[3::4])
    run_writer()

    workspace = site.workspace
    assert index_by_key(workspace.read_ledger(), "id") == expected.rows
    assert tuples(workspace.outcomes.read()) == expected.outcomes
    assert index_by_key(workspace.reviews.read(), "id").keys() == expected.reviewed
    failed_offsets = [
        outcome[:2] for outcome in expected.outcomes if outcome[3] == FAILED
    ]
    assert (
        tuples(workspace.quarantine("writer").read(), "log_partition", "log_offset")
        == failed_offsets
    )
    assert tuples(writer.read_totals(workspace)) == tuples(
        monthly_totals(workspace.read_ledger())
    )


def test_older_answer_does_not_overwrite_newer_answer(site):
    def make_answer(form_id, at, category):
        return make_form_response(f"{form_id}-{at}", form_id, at, {"q": category})

    site.add(
        ledger=[make_ledger_row("known", mailbox_id=7)],
        drive_files=[
            make_review_form("k", "known"),
            make_review_form("u2", "unknown", 2),
            make_review_form("u3", "unknown", 3),
        ],
        form_responses=[
            make_answer("k", 5, "Travel"),
            make_answer("u2", 1, "Food"),
            make_answer("k", 9, None),
        ],
    )
    corrections.stream_corrections(site.workspace)
    site.add(
        form_responses=[
            make_answer("k", 4, "Food"),
            make_answer("u3", 2, ""),
            make_answer("k", 9, None),
        ]
    )
    corrections.stream_corrections(site.workspace)
    expected = [("known", 7, "Travel"), ("unknown", 3, "")]
    assert (
        tuples(site.workspace.read_ledger(), "id", "mailbox_id", "category") == expected
    )
    assert tuples(site.workspace.quarantine("review_responses").read(), "reason") == [
        ("no_answer",)
    ]


def test_stream_preserves_concurrent_write_on_conflict(site):
    site.add(
        drive_files=[make_review_form("f", "a")],
        form_responses=[make_form_response("r", "f", 0, {"q": "Food"})],
    )
    concurrent_batches = [
        site.add(classified_topic=[make_topic_message(0, {"id": "b"})]).read(
            "classified_topic"
        )
    ]

    def inject_concurrent_write(*args):
        if concurrent_batches:
            writer.write_messages(site.workspace, concurrent_batches.pop())
        return rows_with_newer_answers(*args)

    with mock.patch.object(
        corrections, "rows_with_newer_answers", inject_concurrent_write
    ):
        corrections.stream_corrections(site.workspace)
    assert index_by_key(site.workspace.read_ledger(), "id", "category") == {
        "a": "Food",
        "b": None,
    }


def test_consumer_groups_track_offsets_independently(site):
    def drain(consumer_group, starting_offsets="earliest"):
        return tuples(
            consumers.drain(
                site.workspace,
                stream(site, "txn_topic"),
                consumer_group,
                starting_offsets,
            )
        )

    site.add(
        txn_topic=[
            make_topic_message(1, None),
            make_topic_message(1, None),
            make_topic_message(4, None),
        ]
    )
    assert drain("early") == [(0, 2, 1, 4)]
    assert drain("late", "latest") == []
    site.add(txn_topic=[make_topic_message(9, None)])
    assert drain("early") == drain("late", "latest") == [(0, 1, 9, 9)]
    assert drain("early") == []
    assert drain("new") == [(0, 3, 1, 9)]


def test_late_first_delivery_is_ordered_correctly_after_restart(site):
    messages = [make_topic_message(offset, {"id": "a"}) for offset in (1, 5, 6)]
    for batch in (messages[1:] * 2, [*messages[:2], make_topic_message(7, "{")]):
        monitors.track_deliveries(
            site.workspace, stream(site.add(txn_topic=batch), "txn_topic")
        )
    assert tuples(monitors.deliveries_table(site.workspace).read()) == [
        ("a", 0, 1, minute(1), minute(6), 2)
    ]


def test_late_request_is_counted_in_its_event_time_window_after_restart(site):
    minutes_per_year = 365 * 24 * 60
    for batch in (
        [trigger(1, "a", 0), trigger(2, "a", minutes_per_year)],
        [make_envelope(3, "writer", "{", 59.99)],
    ):
        monitors.count_requests(site.add(push_envelopes=batch).workspace)
    expected = [
        ("writer", minute(0), 2, 0, 1, 0),
        ("writer", minute(minutes_per_year), 1, 0, 0, 0),
    ]
    assert tuples(monitors.requests_table(site.workspace).read()) == expected


def test_trigger_matches_equal_brute_force_join_when_either_side_is_late(site):
    rng = random.Random(12)

    def make_random_event():
        return rng.choice(["hot", "hot", f"id{rng.randrange(8)}"]), rng.randrange(200)

    message_events = [make_random_event() for _ in range(120)]
    trigger_events = [make_random_event() for _ in range(120)]
    messages = [
        make_topic_message(n, {"id": key, "category_ml": "Food"}, at)
        for n, (key, at) in enumerate(message_events)
    ]
    triggers = [trigger(n, key, at) for n, (key, at) in enumerate(trigger_events)]
    site.add(classified_topic=messages[:100], push_envelopes=triggers[:100])
    site.add(
        classified_topic=[*messages[90:], make_topic_message(999, {"id": "hot"})],
        push_envelopes=triggers[100:115],
    )
    site.add(push_envelopes=triggers[115:]).add(
        push_envelopes=[make_envelope(999, "writer", "{")]
    )
    monitors.match_triggers(
        site.workspace, stream(site, "classified_topic"), timedelta(minutes=10)
    )

    expected = []
    for offset, (key, start) in enumerate(message_events):
        trigger_times = [
            minute(at)
            for trigger_key, at in trigger_events
            if trigger_key == key and start <= at <= start + 10
        ]
        expected.append(
            (0, offset, key, len(trigger_times), min(trigger_times, default=None))
        )
    assert tuples(monitors.matches_table(site.workspace).read()) == expected


def test_late_trigger_reads_only_logged_batches_in_its_time_range(site):
    def run_matching():
        monitors.match_triggers(site.workspace, stream(site, "classified_topic"))

    site.add(push_envelopes=[make_envelope(0, "writer", "{")])
    run_matching()
    site.add(
        classified_topic=[
            make_topic_message(0, {"id": "far", "category_ml": "Food"}, at=5000)
        ]
    )
    run_matching()
    # Deliberately corrupt these files so the stream fails if it reads any of them.
    out_of_range_files = list(site.output.glob("trigger_events/*/*.parquet"))
    for file in out_of_range_files:
        file.write_bytes(b"made up")
    site.add(
        classified_topic=[
            make_topic_message(1, {"id": "near", "category_ml": "Food"}, at=0)
        ]
    )
    run_matching()
    site.add(push_envelopes=[trigger(1, "near", at=10)])
    run_matching()
    matches = tuples(monitors.matches_table(site.workspace).read())
    assert out_of_range_files and matches == [
        (0, 0, "far", 0, None),
        (0, 1, "near", 1, minute(10)),
    ]


def test_mail_and_forms_load_into_same_ledger_and_rerun_is_idempotent(site):
    site.add(
        mailboxes=[mailbox()],
        mail_messages=[card("m", where="Grand Hotel")],
        model_weights=weights(),
        drive_files=[make_entry_form("f")],
        form_responses=[
            make_form_response("good", "f", 0, make_entry_answers()),
            make_form_response("bad", "f", 2, make_entry_answers(amount="lots")),
        ],
        push_envelopes=[
            make_notification(n, "manual_entry", "f", at=n) for n in (1, 3)
        ],
    )
    with simulate_crash_at(flows, "write_ledger"), pytest.raises(Stop):
        flows.mail_to_ledger(site.workspace, RUN_TIME)
    flows.forms_to_ledger(site.workspace, RUN_TIME)
    ledger_df = site.workspace.read_ledger()
    assert tuples(ledger_df, "amount", "category", "pipeline_source") == [
        (9.5, "Transportation", SOURCE_MANUAL),
        (12.5, "Travel", "parse_email"),
    ]
    flows.mail_to_ledger(site.workspace, RUN_TIME + timedelta(days=1))
    assert tuples(site.workspace.read_ledger()) == tuples(ledger_df)
    assert tuples(site.workspace.reviews.read(), "subject") == [
        ('Categorize "Grand Hotel" Transaction',)
    ]
    ((doc,),) = tuples(site.workspace.quarantine("writer").read(), "doc")
    assert plain.parse_json_object(doc)["amount"] == "lots"
