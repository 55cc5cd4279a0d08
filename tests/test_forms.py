"""Tests for notifications, manual entries, reviews and corrections. All malformed input is synthetic."""

import base64
import email
import email.policy
import json
import random
from collections import Counter
from datetime import datetime

import pytest

from ledgerspark.domain import FORM_TYPE, SOURCE_CORRECTION
from ledgerspark.operators import corrections, forms, manual_entries, review
from ledgerspark.operators.envelopes import decode_envelopes
from ledgerspark.plans import forms as jobs
from ledgerspark.plans import writer
from ledgerspark.queries.forms import manual_entry_audit
from ledgerspark.sources.tables import TableVersion
from ledgerspark.sources.workspace import TRANSACTIONS
from tests.rows import (
    RUN_TIME,
    START,
    make_entry_answers,
    make_entry_form,
    make_envelope,
    make_ingested_record,
    make_ledger_row,
    mailbox,
    make_topic_message,
    minute,
    make_notification,
    make_form_response,
    make_review_form,
)
from tests.support import Stop, index_by_key, simulate_crash_at, tuples


def test_envelope_status_reports_first_validation_error(site):
    mail_bodies = {
        "no_message": [
            None,
            "",
            " \n",
            "null",
            "false",
            "0",
            "-0.0",
            "{ }",
            "[]",
            '""',
        ],
        "invalid_format": [
            "{",
            "1",
            "true",
            '"message"',
            '["message"]',
            {"Message": {}},
            '{"message": {}} x',
        ],
        "bad_content": [
            *(
                {"message": content}
                for content in (None, "QQ==", [], {}, [{"data": "QQ=="}])
            ),
            *(
                {"message": {"data": data}}
                for data in (None, 1234, "QQ", "-_8=", "/w==", ["QQ=="])
            ),
            {"message": {"attributes": {"formId": "f"}}},
        ],
        "ok": [
            {"message": {"data": ""}},
            '{"message": 1, "message": {"data": "w6k="}}',
        ],
    }
    form_bodies = {
        "bad_content": [
            {"message": {"attributes": {"formId": value}, "data": "QQ=="}}
            for value in (None, "", 7)
        ],
        "ok": [{"message": {"attributes": {"formId": "7"}, "data": "?"}}],
    }
    cases = [
        (endpoint, body, status)
        for endpoint, bodies_by_status in [
            ("mail", mail_bodies),
            ("correction", form_bodies),
        ]
        for status, bodies in bodies_by_status.items()
        for body in bodies
    ]
    site.add(
        push_envelopes=[
            make_envelope(i, endpoint, body)
            for i, (endpoint, body, _) in enumerate(cases)
        ]
    )
    validated_df = jobs.check_envelopes(site.workspace)
    statuses = index_by_key(validated_df, "request_id", "status")
    assert [
        (endpoint, body, statuses[i]) for i, (endpoint, body, _) in enumerate(cases)
    ] == cases
    assert set(tuples(validated_df, "form_id", "data_text")) == {
        (None, None),
        (None, ""),
        (None, "é"),
        ("7", None),
    }
    assert site.workspace.quarantine("envelopes").read().count() == len(cases) - 3


def test_latest_response_orders_by_timestamp_string_then_list_position(site):
    later_response = make_form_response(
        "fraction", "by text", 0, {}, last_submitted=f"{START.isoformat()}.120Z"
    )
    tied = [
        make_form_response(response_id, "tied", 0, {}, list_pos=pos)
        for response_id, pos in [("a", 2), ("b", -1), ("bb", -1)]
    ]
    site.add(
        form_responses=[
            later_response,
            make_form_response("whole", "by text", 0, {}, answers=None),
            *tied,
            *tied,
        ]
    )
    latest_df = forms.latest_responses(site.read("form_responses"))
    assert tuples(latest_df, "form_id", "response_id", "responses") == [
        ("by text", "whole", 2),
        ("tied", "b", 3),
    ]


def test_flatten_answers_preserves_json_key_order(site):
    def make_answer(*values):
        return json.dumps(
            {"textAnswers": {"answers": [{"value": value} for value in values]}}
        )

    members = [
        ("z", make_answer("old")),
        ("a", make_answer('é "x"', "second")),
        ("z", make_answer("")),
        ("empty", make_answer()),
        ("unset", make_answer(None)),
        ("word", make_answer("null")),
        ("nothing", "null"),
        ("text", json.dumps(make_answer("inside a string"))),
        ("no list", '{"textAnswers": {"answers": {"value": "x"}}}'),
    ]
    doc = (
        "{"
        + ",".join(f'"{question}": {content}' for question, content in members)
        + "}"
    )
    rows = [
        make_form_response(str(i), "f", 0, {}, answers=answers)
        for i, answers in enumerate([doc, doc[:-1], "", None])
    ]
    flattened_df = forms.flatten_answers(
        site.add(form_responses=rows * 2).read("form_responses")
    )
    assert tuples(flattened_df, "answer_pos", "question_id", "answer_value") == [
        (1, "z", ""),
        (2, "a", 'é "x"'),
        (3, "empty", None),
        (4, "unset", None),
        (5, "word", "null"),
        (6, "nothing", None),
        (7, "text", None),
        (8, "no list", None),
    ]


def test_notification_selects_latest_response_as_of_arrival(site):
    rng = random.Random(5)

    def random_form_id():
        return rng.choice(["busy", "busy", "a", "b", f"quiet{rng.randrange(20)}"])

    responses = [
        make_form_response(
            f"r{i}",
            random_form_id(),
            rng.randrange(90) / 240,
            {},
            list_pos=rng.randrange(3),
        )
        for i in range(200)
    ]
    notifications = [
        (random_form_id(), rng.randrange(-5, 95) / 240) for _ in range(200)
    ]
    expected = Counter()
    for form_id, arrival_minute in notifications:
        sorted_responses = sorted(
            responses, key=lambda row: (row["list_pos"], row["response_id"])
        )
        candidates = [
            row
            for row in sorted_responses
            if row["form_id"] == form_id
            and datetime.fromisoformat(row["last_submitted"][:-1])
            <= minute(arrival_minute)
        ]
        expected.update(
            [max(candidates, key=lambda row: row["last_submitted"])["response_id"]]
            if candidates
            else []
        )
    site.add(
        form_responses=[
            *responses,
            *responses[:50],
            make_form_response("unreadable", "busy", 0, {}, last_submitted="soon"),
        ],
        push_envelopes=[
            make_notification(i, "manual_entry", *args)
            for i, args in enumerate(notifications)
        ],
    )
    counts_df = manual_entries.count_response_selections(
        decode_envelopes(site.read("push_envelopes")), site.read("form_responses")
    )
    assert index_by_key(counts_df, "response_id", "picks") == expected


@pytest.fixture
def entries(site):
    responses = [
        make_form_response("overtaken", "f", 0, make_entry_answers()),
        make_form_response("logged", "f", 1, make_entry_answers()),
        make_form_response("incomplete", "f", 3, make_entry_answers(amount=None)),
        make_form_response(
            "bad amount",
            "f",
            5,
            make_entry_answers(amount="$5", transaction_date="today"),
        ),
        make_form_response(
            "bad date", "f", 7, make_entry_answers(transaction_date="today")
        ),
        make_form_response("orphan", "deleted", 0, make_entry_answers()),
    ]
    notifications = [("f", 2), ("f", 2), ("f", 4), ("f", 6), ("f", 8), ("deleted", 1)]
    envelopes = [
        make_notification(i, "manual_entry", *args)
        for i, args in enumerate(notifications)
    ]
    return site.add(
        drive_files=[make_entry_form("f")],
        form_responses=responses,
        push_envelopes=envelopes,
    )


def test_publishes_selected_entries_once_without_validating_values(entries):
    for run_time in (RUN_TIME, RUN_TIME.replace(day=2)):
        jobs.publish_manual_entries(entries.workspace, run_time)
    docs = index_by_key(
        entries.workspace.topic(TRANSACTIONS).read(), "response_id", "doc"
    )
    assert docs.keys() == {"logged", "bad amount", "bad date"}
    assert (
        json.loads(docs["bad amount"]).items()
        >= {"amount": "$5", "category": "", "message_id": None}.items()
    )
    quarantined = index_by_key(
        entries.workspace.quarantine("entry_responses").read(), "response_id", "reason"
    )
    assert quarantined == {"incomplete": "incomplete", "orphan": "unknown_form"}


def test_audit_reports_reason_for_dropped_entries(entries, spark):
    assert tuples(
        manual_entry_audit(spark, str(entries.inputs)), "response_id", "picks", "status"
    ) == [
        ("bad amount", 1, "bad_amount"),
        ("bad date", 1, "bad_date"),
        ("incomplete", 1, "incomplete"),
        ("logged", 2, "logged"),
        ("overtaken", 0, "missed"),
    ]


@pytest.fixture
def answered(site):
    record_id_by_form = {
        "first": "a",
        "last": "a",
        "new": "b",
        "newer": "b",
        "silent": "a",
        "blank": "a",
        "unnamed": "",
    }
    answers = {
        "first": "Food",
        "last": "Travel",
        "new": "Food",
        "newer": "",
        "blank": "Food",
        "unnamed": "Food",
    }
    return site.add(
        ledger=[
            make_ledger_row(
                "a", category="Education", category_ml="Food", updated_at=START
            ),
            make_ledger_row("other"),
        ],
        drive_files=[
            make_review_form(*args, mailbox_id=i)
            for i, args in enumerate(record_id_by_form.items())
        ]
        + [make_entry_form("f")],
        form_responses=[
            make_form_response(form_id, form_id, 0, {"any": value})
            for form_id, value in answers.items()
        ]
        + [make_form_response("withdrawn", "blank", 1, {})],
        push_envelopes=[
            make_notification(i, "correction", form_id)
            for i, form_id in enumerate([*record_id_by_form, "first", "?"])
        ],
    )


def test_corrections_apply_in_order_and_recover_from_crash_before_form_deletion(
    answered,
):
    with simulate_crash_at(TableVersion, "delete"), pytest.raises(Stop):
        jobs.apply_corrections(answered.workspace)
    for _ in range(2):
        jobs.apply_corrections(answered.workspace)
    workspace = answered.workspace
    correction_fields = {"pipeline_source": SOURCE_CORRECTION}
    assert index_by_key(workspace.read_ledger(), "id") == {
        "a": make_ledger_row(
            "a",
            category="Travel",
            category_ml="Food",
            updated_at=START,
            **correction_fields,
        ),
        "b": make_ledger_row("b", category="", mailbox_id=2, **correction_fields),
        "other": make_ledger_row("other"),
    }
    assert index_by_key(workspace.catalogue.read(), "file_id").keys() == {
        "silent",
        "blank",
        "unnamed",
        "f",
    }
    assert index_by_key(workspace.retired_forms.read(), "form_id").keys() == {
        "first",
        "last",
        "new",
        "newer",
    }
    reasons = {
        "silent": "no_response",
        "blank": "no_answer",
        "unnamed": "no_record_id",
        "?": "unknown_form",
    }
    assert (
        index_by_key(workspace.quarantine("review_forms").read(), "form_id", "status")
        == reasons
    )


def test_review_backlog_counts_model_overrides(answered):
    patches_df = corrections.build_form_patches(
        answered.read("drive_files"), answered.read("form_responses")
    )
    totals = corrections.summarize_review_backlog(
        patches_df, answered.read("ledger")
    ).groupBy()
    assert tuples(
        totals.sum("forms", "waiting", "answered", "broken", "overruled")
    ) == [(7, 1, 4, 2, 1)]


def test_new_mail_record_is_reviewed_and_corrected(site):
    doc = '{"id": "a", "pipeline_source": "parse_email", "amount": 35.00, "description": "Caf\\u00e9 {id}"}'
    later_messages = [
        make_topic_message(1, {"id": "a", "description": "patched"}),
        make_topic_message(2, make_ingested_record("b"), mailbox_id=9),
    ]
    site.add(
        classified_topic=[
            make_topic_message(0, doc),
            *later_messages,
            make_topic_message(3, {"id": "by hand"}),
        ],
        mailboxes=[mailbox()],
    )
    writer.write_messages(site.workspace, site.read("classified_topic"), reviews=True)
    question = index_by_key(site.workspace.reviews.read(), "id", "question")["a"]
    assert question.endswith(
        'Transaction Date: "None"; Description: "Café {id}"; Amount: "35.00"'
    )

    requests_df = site.workspace.reviews.read()
    writer.post_notices(site.workspace, requests_df, "https://forms.example/{id}")
    notices_df = site.workspace.outbox.read()
    assert index_by_key(notices_df, "id", "recipient") == {
        "a": "owner1@post.example",
        "b": None,
    }
    ((raw_mime,),) = tuples(
        review.outgoing_mail(notices_df, "ledger@post.example"), "raw_mime"
    )
    message = email.message_from_bytes(
        base64.urlsafe_b64decode(raw_mime), policy=email.policy.default
    )
    assert message["Subject"] == 'Categorize "Café {id}" Transaction'
    assert message.get_content().endswith("\nhttps://forms.example/a")

    writer.open_review_forms(site.workspace, requests_df, RUN_TIME)
    site.add(
        form_responses=[make_form_response("r", "a", 0, {"q": "Food"})],
        push_envelopes=[make_notification(1, "correction", "a")],
    )
    jobs.apply_corrections(site.workspace)
    writer.open_review_forms(site.workspace, requests_df, RUN_TIME)
    assert index_by_key(site.workspace.read_ledger(), "id", "category")["a"] == "Food"
    assert tuples(site.workspace.catalogue.read(), "file_id") == [("b",)]


def test_search_files_uses_exact_name_and_exclusive_time_bound(site):
    names_by_id = {"hit": "Log", "cased": "log", "padded": "Log ", "unnamed": None}
    files = [
        make_entry_form(file_id) | {"file_name": name}
        for file_id, name in names_by_id.items()
    ]
    site.add(
        drive_files=[
            *files,
            files[0] | {"file_id": "on the bound", "created_at": minute(1)},
        ]
    )
    assert tuples(
        forms.search_files(site.read("drive_files"), FORM_TYPE, "Log", minute(1)),
        "file_id",
    ) == [("hit",)]
    assert forms.search_files(site.read("drive_files")).count() == 5
