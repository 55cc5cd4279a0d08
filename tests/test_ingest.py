"""Tests for mailbox ingestion: labels, bookmarks, change logs and jobs. All mail is synthetic."""

import json

import pytest

from ledgerspark.domain import BANK_LABEL
from ledgerspark.operators import bookmarks, history, ingest
from ledgerspark.operators.mail import (
    first_part_bodies,
    build_ingest_cursors,
    received_times,
    filter_by_watched_labels,
)
from ledgerspark.plans import mail as jobs
from ledgerspark.sources.workspace import TRANSACTIONS
from tests.rows import (
    RUN_TIME,
    base64url,
    bookmark,
    card,
    ledger_id_for,
    make_ledger_row,
    mail,
    mailbox,
    minute,
)
from tests.support import (
    Stop,
    index_by_key,
    get_executed_plan,
    settings,
    count_shuffled_rows,
    simulate_crash_at,
    tuples,
)


def get_published_message_ids(site) -> list[str]:
    return sorted(
        json.loads(doc)["message_id"]
        for (doc,) in tuples(site.workspace.topic(TRANSACTIONS).read(), "doc")
    )


@pytest.fixture
def inbox(site):
    """Mailbox 1 is bookmarked at an unlabelled message, 2 at another mailbox's message, and 3 is empty."""
    return site.add(
        mailboxes=[mailbox(1), mailbox(2), mailbox(3)],
        bookmarks=[
            bookmark("old", at=0),
            bookmark("anchor", at=1),
            bookmark("anchor", mailbox_id=2),
        ],
        mail_messages=[
            card("old", received=1),
            card("anchor", received=5, label_ids=["INBOX"]),
            card("same second", received=5),
            card("undated", received=None),
            card("broken", amount="?", received=6),
            card("newest", received=9, list_pos=1),
            card("newest", received=9, list_pos=1),
            mail("listed last", received=9, list_pos=2),
            card("elsewhere", received=0, mailbox_id=2),
            card("ownerless", mailbox_id=9),
        ],
    )


def get_cursors(site):
    return build_ingest_cursors(
        *map(site.read, ["mail_messages", "mailboxes", "bookmarks"])
    )


def test_label_filter_requires_all_watched_labels(site):
    watched_labels = {1: "A,,B,A", 2: None, 3: "A, B"}
    labels = {"both": ["B", None, "A"], "one": ["A"], "cased": ["a", "b"], "none": None}
    site.add(
        mailboxes=[mailbox(*args) for args in watched_labels.items()],
        mail_messages=[
            mail(name, mailbox_id=n, label_ids=ids)
            for n in range(1, 5)
            for name, ids in labels.items()
        ],
    )
    filtered_df = filter_by_watched_labels(
        site.read("mail_messages"), site.read("mailboxes")
    )
    assert tuples(filtered_df, "mailbox_id", "message_id") == [
        (1, "both"),
        *((2, name) for name in sorted(labels)),
    ]


def test_received_time_uses_only_first_received_header(site):
    valid_header = mail("good")["payload"]["headers"][0]
    bad_header = valid_header | {"value": "?"}
    cases = {
        "first": [bad_header | {"name": "received"}, None, valid_header],
        "second": [bad_header, valid_header],
    }
    site.add(
        mail_messages=[
            mail(name, payload={"headers": headers}) for name, headers in cases.items()
        ]
    )
    times = index_by_key(
        received_times(site.read("mail_messages")), "message_id", "received_at"
    )
    assert times == {"first": minute(0), "second": None}


def test_payload_body_falls_back_to_first_part(site):
    part = {"body": {"data": base64url("café".encode()).rstrip("=")}}
    payloads = {
        "empty": {"body": {"data": ""}, "mime_parts": [part]},
        "latin": {"body": {"data": base64url(b"caf\xe9")}},
        "missing": None,
        "part": {"body": {}, "mime_parts": [part]},
        "second part": {"mime_parts": [{}, part]},
    }
    site.add(
        mail_messages=[
            mail(name, payload=payload) for name, payload in payloads.items()
        ]
    )
    assert tuples(
        first_part_bodies(site.read("mail_messages")), "message_id", "origin", "body"
    ) == [
        ("empty", "body", ""),
        ("latin", "body", None),
        ("missing", "none", None),
        ("part", "first_part", "café"),
        ("second part", "none", None),
    ]


def test_latest_bookmark_is_selected_by_time_then_id(site):
    site.add(mailboxes=[mailbox()])

    def get_positions():
        return index_by_key(
            bookmarks.get_read_positions(
                site.read("bookmarks"), site.read("mailboxes")
            ),
            "kind",
            "mark",
        )

    assert get_positions() == {"message": None, "history": None}
    site.add(
        bookmarks=[
            bookmark("z", at=0, id="9"),
            bookmark("y", at=1, id="1"),
            bookmark("x", at=1, id="2"),
        ]
    )
    assert get_positions() == {"message": "x", "history": None}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_ingest_health_counts_mail_from_bookmark_onward(inbox, spark, broadcast_limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        pending_df = ingest.pending_mail(
            inbox.read("mail_messages"), get_cursors(inbox)
        )
        assert tuples(
            ingest.summarize_ingest_health(pending_df, inbox.read("mailboxes"))
        ) == [
            (1, 5, 3, 1, 1, "broken", 240),
            (2, 1, 1, 0, 0, None, None),
            (3, 0, 0, 0, 0, None, None),
        ]


@pytest.mark.parametrize("new", [5, 400])
def test_only_pending_mail_is_shuffled_and_decoded_without_broadcast(site, spark, new):
    site.add(mailboxes=[mailbox()], bookmarks=[bookmark(str(20_000 - new))])
    site.add(mail_messages=[card(str(n), received=n) for n in range(20_000)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pending_df = ingest.pending_mail(site.read("mail_messages"), get_cursors(site))
        assert len(pending_df.collect()) == new
    above_join, _, below_join = get_executed_plan(pending_df).partition("SortMergeJoin")
    assert "unbase64" in above_join and below_join and "unbase64" not in below_join
    assert count_shuffled_rows(pending_df) < 5 * new


def test_missed_transactions_report_cause(inbox):
    inbox.add(
        mail_messages=[card("stored", received=2)],
        ledger=[make_ledger_row(ledger_id_for("stored"))],
    )
    missed_df = ingest.find_missed_transactions(
        inbox.read("mail_messages"), get_cursors(inbox), inbox.read("ledger")
    )
    expected_causes = {
        "old": "before_bookmark",
        "anchor": "unlabelled",
        "ownerless": "unknown_mailbox",
    }
    assert index_by_key(missed_df, "message_id", "cause") == expected_causes


def test_ingest_is_exactly_once_after_crash_before_bookmark_commit(inbox):
    with simulate_crash_at(jobs, "advance_message_bookmarks"), pytest.raises(Stop):
        jobs.ingest_mail(inbox.workspace, RUN_TIME)
    inbox.add(mail_messages=[card("meanwhile", received=7)])
    jobs.ingest_mail(inbox.workspace, RUN_TIME)

    assert get_published_message_ids(inbox) == [
        "elsewhere",
        "meanwhile",
        "newest",
        "same second",
        "undated",
    ]
    assert tuples(
        inbox.workspace.quarantine("mail").read(), "message_id", "reason"
    ) == [("broken", "missing_field")]
    bookmark_log = index_by_key(inbox.workspace.bookmarks.read(), "id", "mark")
    new_bookmarks = {
        ledger_id_for(f"{mark}-2024-07-01 00:00:00+0000"): mark
        for mark in ("listed last", "elsewhere")
    }
    assert (
        bookmark_log
        == index_by_key(inbox.read("bookmarks"), "id", "mark") | new_bookmarks
    )


def test_backfill_preserves_existing_rows(site):
    edited_row = make_ledger_row(ledger_id_for("a"), amount=99.0, category="Travel")
    site.add(
        mail_messages=[card("a"), card("b", label_ids=None), card("c", amount="?")],
        ledger=[edited_row],
    )
    for _ in range(2):
        jobs.save_mail_to_ledger(site.workspace, RUN_TIME)
    rows = index_by_key(site.workspace.read_ledger(), "id")
    assert (
        rows.keys() == {ledger_id_for("a"), ledger_id_for("b")}
        and rows[ledger_id_for("a")] == edited_row
    )
    assert (
        rows[ledger_id_for("b")]["amount"],
        rows[ledger_id_for("b")]["pipeline_source"],
    ) == (12.5, None)
    assert tuples(site.workspace.quarantine("mail").read(), "message_id") == [("c",)]


def make_history_page(*records) -> dict:
    return {"mailbox_id": 1, "history": list(records)}


def make_history_record(
    record_id, message_id, labels=(BANK_LABEL,), kind="messages_added"
) -> dict:
    entry = {"message": {"id": message_id, "label_ids": labels}, "label_ids": labels}
    return {"id": str(record_id), kind: [entry]}


def test_fetch_resumes_from_history_bookmark_and_advances_it(site, spark):
    duplicate = make_history_record(10, "at start")
    site.add(
        bookmarks=[bookmark("10", kind="history")],
        mail_messages=[
            mail("at start", body="text"),
            mail("gone", mailbox_id=2),
            mail("early", body="old"),
        ],
        mail_history=[
            make_history_page(make_history_record(9, "early"), duplicate),
            make_history_page(
                duplicate,
                None,
                make_history_record(100, "gone"),
                make_history_record(101, "private", ["INBOX"]),
                make_history_record("1x", "odd"),
            ),
            {"mailbox_id": 1},
        ],
    )
    expected = [(1, 10, "at start", True, "text"), (1, 100, "gone", False, None)]
    assert tuples(jobs.fetch_added_mail(site.workspace, RUN_TIME)) == expected
    assert tuples(history.get_start_positions(site.workspace.bookmarks.read())) == [
        (1, 101)
    ]
    rerun_df = jobs.fetch_added_mail(
        site.workspace,
        RUN_TIME,
        starts=spark.sql("SELECT 1 AS mailbox_id, 10 AS start_id"),
    )
    assert tuples(rerun_df) == expected


def test_label_state_uses_latest_record_and_prefers_removal_on_tie(site):
    records = [
        make_history_record(9, "a", ["INBOX", "UNREAD", None]),
        make_history_record(10, "a", ["UNREAD"], "labels_removed"),
        make_history_record(11, "a", ["TIE", "LATE"], "labels_added")
        | make_history_record(11, "a", ["TIE"], "labels_removed"),
        make_history_record(2, "a", ["INBOX"], "labels_removed"),
        make_history_record(1, "b", kind="messages_deleted"),
        make_history_record(3, "b"),
    ]
    state_df = history.label_state(
        site.add(
            mail_history=[make_history_page(*records), make_history_page(*records[:2])]
        ).read("mail_history")
    )
    assert tuples(state_df) == [(1, "a", "INBOX", 9), (1, "a", "LATE", 11)]


def test_load_mail_export_preserves_values_and_quarantines_invalid_lines(
    site, tmp_path
):
    rows = [card("a"), mail("b", payload=None, label_ids=[])]
    bad_lines = [json.dumps(card("cut"))[:60], "[]", "{}", json.dumps(card("c")) + "x"]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "mail.json").write_text(
        "\n".join([*map(json.dumps, rows * 2), *bad_lines])
    )
    for _ in range(2):
        loaded_df = jobs.load_mail_export(site.workspace, str(tmp_path / "export"))
    assert index_by_key(loaded_df, "message_id") == index_by_key(
        site.add(mail_messages=rows).read("mail_messages"), "message_id"
    )
    assert [
        line
        for (line,) in tuples(site.workspace.quarantine("mail_export").read(), "line")
    ] == sorted(bad_lines)
