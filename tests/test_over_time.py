"""Incremental runs against a single workspace as new input arrives. All forms, mail and amounts are synthetic."""

import json
from datetime import timedelta
from functools import partial

import pytest

from ledgerspark.domain import SOURCE_CORRECTION
from ledgerspark.ml import examples
from ledgerspark.operators.dashboards import TOTAL_TOO_LARGE
from ledgerspark.plans import audits, forms, mail
from ledgerspark.plans.writer import read_totals
from ledgerspark.queries import mail as mail_queries
from ledgerspark.queries.forms import form_answers_flat
from ledgerspark.queries.ledger import ledger_apply_batch, topic_decode
from ledgerspark.queries.streams import classify_stream
from ledgerspark.sources.workspace import TRANSACTIONS
from ledgerspark.streaming import consumers, corrections, flows, producers
from tests.rows import (
    RUN_TIME,
    card,
    make_entry_answers,
    make_entry_form,
    ledger_id_for,
    make_ledger_row,
    mailbox,
    make_topic_message,
    minute,
    make_notification,
    make_form_response,
    make_review_form,
    weights,
)
from tests.support import Stop, index_by_key, crashing_at, simulate_crash_at, tuples


def write_backlog(site, step_factory):
    workspace = site.workspace
    consumers.write_ledger(
        workspace,
        workspace.inputs.stream("classified_topic"),
        [step_factory(workspace)],
    )


def test_quarantined_responses_are_processed_when_their_forms_arrive(site):
    def run_and_get_states():
        producers.stream_manual_entries(site.workspace, RUN_TIME)
        corrections.stream_corrections(site.workspace)
        return tuples(audits.response_states(site.workspace).drop("form_id"))

    site.add(ledger=[make_ledger_row("a", category="Food")])
    site.add(
        form_responses=[
            make_form_response("answer", "review", 0, {"q": "Travel"}),
            make_form_response("entry", "log", 0, make_entry_answers()),
        ]
    )
    assert run_and_get_states() == [
        ("answer", "unknown_form", 0, None),
        ("entry", "unknown_form", 0, None),
    ]
    site.add(drive_files=[make_review_form("review", "a"), make_entry_form("log")])
    assert run_and_get_states() == [
        ("answer", "counted", 0, "Travel"),
        ("entry", "published", 1, None),
    ]
    assert site.workspace.quarantine("review_responses").read().isEmpty()


def test_picks_up_form_added_after_catalog_was_stored(site):
    site.add(
        form_responses=[make_form_response("r", "f", 0, make_entry_answers())],
        push_envelopes=[make_notification(1, "manual_entry", "f", 1)],
    )
    forms.apply_corrections(site.workspace)
    forms.publish_manual_entries(site.workspace, RUN_TIME)
    assert tuples(site.workspace.quarantine("entry_responses").read(), "reason") == [
        ("unknown_form",)
    ]
    forms.publish_manual_entries(
        site.add(drive_files=[make_entry_form("f", 2)]).workspace, RUN_TIME
    )
    assert tuples(
        site.workspace.topic(TRANSACTIONS).read(), "response_id", "mailbox_id"
    ) == [("r", 2)]
    assert site.workspace.quarantine("entry_responses").read().isEmpty()


def test_streamed_entry_is_not_republished_and_keeps_its_correction(site):
    record_id = ledger_id_for("form-response:r")
    site.add(
        model_weights=weights(),
        drive_files=[make_entry_form("f"), make_review_form("review", record_id)],
        form_responses=[
            make_form_response("r", "f", 0, make_entry_answers(category="Food")),
            make_form_response("answer", "review", 5, {"q": "Travel"}),
        ],
        push_envelopes=[
            make_notification(1, "manual_entry", "f", 1),
            make_notification(2, "correction", "review", 6),
        ],
    )
    producers.stream_manual_entries(site.workspace, RUN_TIME)
    flows.classify_and_write(site.workspace, RUN_TIME)
    forms.apply_corrections(site.workspace)
    flows.forms_to_ledger(site.workspace, RUN_TIME + timedelta(days=1))
    assert index_by_key(site.workspace.read_ledger(), "id", "category") == {
        record_id: "Travel"
    }
    assert site.workspace.topic(TRANSACTIONS).read().count() == 1


def test_audits_report_one_form_and_notice_per_new_row_after_crash_recovery(
    site, spark
):
    site.add(
        model_weights=weights(),
        mailboxes=[mailbox()],
        mail_messages=[card("a", received=1), card("b", received=2)],
    )
    with crashing_at(consumers, "post_notices"):
        flows.mail_to_ledger(site.workspace, RUN_TIME)
    assert tuples(audits.review_states(site.workspace), "forms", "notices") == [
        (1, 0),
        (1, 0),
    ]
    flows.mail_to_ledger(site.workspace, RUN_TIME, "link to {id}")
    expected = sorted(
        (1, 1, f"link to {ledger_id_for(message_id)}") for message_id in "ab"
    )
    assert (
        tuples(audits.review_states(site.workspace), "forms", "notices", "link")
        == expected
    )

    live_inputs = site.add(mail_messages=[card("c", received=3)]).workspace.as_inputs()
    assert index_by_key(
        mail_queries.bookmark_latest(spark, live_inputs), "kind", "mark"
    ) == {"message": "b", "history": None}
    statuses = index_by_key(
        mail_queries.mail_ledger_reconciliation(spark, live_inputs), "id", "status"
    )
    assert statuses == {
        ledger_id_for("a"): "same",
        ledger_id_for("b"): "same",
        ledger_id_for("c"): "not_in_ledger",
    }
    assert tuples(audits.mailbox_states(site.workspace)) == [
        (1, "b", RUN_TIME, True, 2, 2, 1, 0, 2, 0)
    ]


@pytest.mark.parametrize(
    "job",
    [
        lambda workspace: audits.mailbox_states(workspace).collect(),
        partial(mail.ingest_mail, run_time=RUN_TIME),
    ],
    ids=["audit", "ingest"],
)
def test_mail_decoding_uses_multiple_tasks_per_core(site, spark, job):
    sc = spark.sparkContext
    job_group = str(site.output)
    site.add(mailboxes=[mailbox()])
    for n in range(3 * sc.defaultParallelism):
        site.add(mail_messages=[card(str(n), received=n)])
    original_conf = spark.conf.getAll
    sc.setJobGroup(job_group, "reading mail")
    try:
        job(site.workspace)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    task_counts = [
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ]
    assert max(task_counts) >= 3 * sc.defaultParallelism
    assert spark.conf.getAll == original_conf


def test_incremental_ingest_resolves_cursors_without_scanning_mail(site):
    mail.ingest_mail(
        site.add(
            mailboxes=[mailbox()], mail_messages=[card("a", received=4)]
        ).workspace,
        RUN_TIME,
    )
    cursors_df = mail.get_ingest_cursors(site.workspace)
    assert tuples(cursors_df, "anchor_at") == [(minute(4),)]
    assert not [path for path in cursors_df.inputFiles() if "mail_messages" in path]


def test_full_cycle_preserves_ordering_across_crash_and_rerun(site):
    far_future_minute = 10**6
    site.add(
        model_weights=weights(),
        mailboxes=[mailbox()],
        mail_messages=[card("m", where="Hotel"), card("known", amount="1.00")],
        classified_topic=[
            make_topic_message(
                0,
                {"id": "a", "amount": 1, "description": "cafe", "message_id": "kept"},
                far_future_minute,
            )
        ],
        txn_topic=[
            make_topic_message(0, {"id": "a", "amount": 3}, at=9),
            make_topic_message(
                1, {"id": "a", "amount": 2, "description": "taxi"}, at=8
            ),
            make_topic_message(2, {"id": ledger_id_for("known"), "amount": 7}),
            make_topic_message(3, "{"),
        ],
        drive_files=[
            make_entry_form("f"),
            make_review_form("review", ledger_id_for("form-response:r")),
        ],
        form_responses=[
            make_form_response("r", "f", 0, make_entry_answers()),
            make_form_response("answer", "review", 5, {"q": "Education"}),
        ],
        push_envelopes=[
            make_notification(1, "manual_entry", "f", 1),
            make_notification(2, "correction", "review", 6),
        ],
    )
    with simulate_crash_at(flows, "classify_and_write"), pytest.raises(Stop):
        flows.full_cycle(site.workspace, RUN_TIME)
    for days in (0, 1):
        flows.full_cycle(site.workspace, RUN_TIME + timedelta(days=days))
        assert tuples(
            site.workspace.read_ledger(),
            "amount",
            "message_id",
            "description",
            "category",
            "pipeline_source",
        ) == [
            (3.0, "kept", "taxi", None, None),
            (7.0, None, None, None, None),
            (9.5, None, "taxi", "Education", SOURCE_CORRECTION),
            (12.5, "m", "Hotel", "Travel", "parse_email"),
        ]
    models = site.workspace.models
    assert tuples(models.weights(models.newest()), "token", "class_num") == [
        ("hotel", 8),
        ("taxi", 4),
    ]
    assert tuples(site.workspace.quarantine("classifier").read(), "doc") == [("{",)]


def test_overflow_is_reported_without_affecting_other_totals(site):
    def make_charge(offset, record_id, amount, mailbox_id):
        return make_topic_message(
            offset,
            {"id": record_id, "amount": amount, "transaction_type": "credit"},
            mailbox_id=mailbox_id,
        )

    def run_and_get_totals():
        write_backlog(site, consumers.keeping_totals)
        return tuples(
            read_totals(site.workspace),
            "mailbox_id",
            "transactions",
            "spent_cents",
            "reason",
        )

    large_amount = "90000000000000000"
    site.add(
        classified_topic=[
            make_charge(0, "a", large_amount, 1),
            make_charge(1, "b", large_amount, 1),
            make_charge(2, "c", 1e300, 2),
            make_charge(3, "d", 5, 3),
        ]
    )
    assert run_and_get_totals() == [
        (1, 2, None, TOTAL_TOO_LARGE),
        (2, 1, None, TOTAL_TOO_LARGE),
        (3, 1, 500, None),
    ]
    site.add(
        classified_topic=[
            make_charge(4, "b", 1, 1),
            make_charge(5, "c", 2, 2),
            make_charge(6, "e", 1e17, 4),
        ]
    )
    assert run_and_get_totals() == [
        (1, 2, 9 * 10**18 + 100, None),
        (2, 1, 200, None),
        (3, 1, 500, None),
        (4, 1, None, TOTAL_TOO_LARGE),
    ]


def test_json_numbers_in_string_fields_are_preserved_verbatim(site, spark):
    json_literals = [
        "35.00",
        "1e3",
        "-0",
        "1E+999",
        "12345678.50",
        "12345678901234567890.25",
        '{"x":[1.50,"2.50",true]}',
    ]
    messages = [
        make_topic_message(n, f'{{"id": "{n}", "amount": 1e2, "description": {text}}}')
        for n, text in enumerate(json_literals)
    ]
    answer_template = json.dumps({"q": {"textAnswers": {"answers": [{"value": "?"}]}}})
    site.add(
        model_weights=weights(**{"1234567850": "Travel"}),
        txn_topic=messages,
        classified_topic=messages,
        form_responses=[
            make_form_response(
                str(n), "f", 0, {}, answers=answer_template.replace('"?"', text)
            )
            for n, text in enumerate(json_literals)
        ],
    )
    expected = [(str(n), text) for n, text in enumerate(json_literals)]
    input_dir = str(site.inputs)
    for query in (topic_decode, ledger_apply_batch):
        assert (
            tuples(query(spark, input_dir).where("amount = 100"), "id", "description")
            == expected
        )
    classified_df = classify_stream(spark, input_dir)
    assert tuples(classified_df, "id", "description") == expected
    assert tuples(classified_df.where("category = 'Travel'"), "id") == [("4",)]
    assert (
        tuples(form_answers_flat(spark, input_dir), "response_id", "answer_value")
        == expected
    )
