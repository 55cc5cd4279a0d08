"""Queries for reading mailboxes and extracting transactions from bank alerts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.domain import BANK_LABEL
from ledgerspark.operators import bookmarks, extraction, history, ingest, mail
from ledgerspark.plans import mail as jobs
from ledgerspark.queries.common import (
    RUN_TIME,
    Data,
    new_workspace,
    published_mail_records,
    raw_mail,
    read,
    read_all,
)

_INGEST_TABLES = ("mail_messages", "mailboxes", "bookmarks")


def mail_label_scan(spark: SparkSession, data: Data) -> DataFrame:
    """Return the messages that have all of their mailbox's watched labels."""
    messages, mailboxes = read_all(spark, data, "mail_messages", "mailboxes")
    message_labels = messages.select(
        "message_id", "mailbox_id", "thread_id", "label_ids"
    ).distinct()
    return mail.filter_by_watched_labels(message_labels, mailboxes).select(
        "message_id", "mailbox_id", "thread_id"
    )


def mail_received_time(spark: SparkSession, data: Data) -> DataFrame:
    """Parse each message's received timestamp from its first Received header."""
    return mail.received_times(read(spark, data, "mail_messages"))


def mail_since_bookmark(spark: SparkSession, data: Data) -> DataFrame:
    """List each mailbox's labelled mail, starting from its bookmarked message."""
    return mail.list_mail_since_bookmark(
        *read_all(spark, data, *_INGEST_TABLES)
    ).select("message_id", "mailbox_id", "received_at", "anchor_at")


def bookmark_latest(spark: SparkSession, data: Data) -> DataFrame:
    """Return each mailbox's latest read positions for messages and for the change log."""
    return bookmarks.get_read_positions(
        *read_all(spark, data, "bookmarks", "mailboxes")
    )


def bookmark_advance(spark: SparkSession, data: Data) -> DataFrame:
    """Append a bookmark for the latest message in each mailbox's batch and return the bookmark log."""
    workspace = new_workspace(spark, data)
    batch = mail.list_mail_since_bookmark(*read_all(spark, data, *_INGEST_TABLES))
    jobs.advance_message_bookmarks(workspace, batch, RUN_TIME)
    return workspace.bookmarks.read()


def history_bookmark_advance(spark: SparkSession, data: Data) -> DataFrame:
    """Append a bookmark for the latest record in each mailbox's change log and return the bookmark log."""
    workspace = new_workspace(spark, data)
    jobs.advance_history_bookmarks(
        workspace, workspace.inputs.read("mail_history"), RUN_TIME
    )
    return workspace.bookmarks.read()


def history_added_messages(spark: SparkSession, data: Data) -> DataFrame:
    """Return the bank mail added since each mailbox's start position in the change log."""
    history_pages, bookmark_log = read_all(spark, data, "mail_history", "bookmarks")
    return history.added_messages(
        history_pages, history.get_start_positions(bookmark_log), BANK_LABEL
    )


def history_label_state(spark: SparkSession, data: Data) -> DataFrame:
    """Return each message's current labels, including those added after delivery."""
    return history.label_state(read(spark, data, "mail_history"))


def history_fetch_bodies(spark: SparkSession, data: Data) -> DataFrame:
    """Run the fetch job and return the stored bodies of the new bank mail in the change logs."""
    return jobs.fetch_added_mail(new_workspace(spark, data), RUN_TIME)


def mail_first_part_body(spark: SparkSession, data: Data) -> DataFrame:
    """Extract each message's body from the mail service's parsed payload, falling back to its first part."""
    return (
        mail.first_part_bodies(read(spark, data, "mail_messages"))
        .drop("mailbox_id")
        .distinct()
    )


def mail_subject_body(spark: SparkSession, data: Data) -> DataFrame:
    """Return each raw message's subject and the body text used for extraction."""
    return mail.subjects_and_bodies(raw_mail(spark, data))


def mail_route_by_subject(spark: SparkSession, data: Data) -> DataFrame:
    """Classify each message by subject as a card alert, transfer, deposit or other."""
    routed = extraction.route_by_subject(raw_mail(spark, data))
    return routed.select("message_id", "mailbox_id", "kind").distinct()


def extract_card_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the amount, date and merchant from each plain-text or HTML card alert."""
    return extraction.extract_alerts(raw_mail(spark, data), extraction.CARD).drop(
        "mailbox_id"
    )


def extract_transfers(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the amount, recipient and note of each outgoing transfer, dated by the email's received time."""
    return extraction.extract_alerts(raw_mail(spark, data), extraction.TRANSFER).drop(
        "mailbox_id"
    )


def extract_deposits(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the amount, date and sender from each deposit receipt."""
    return extraction.extract_alerts(raw_mail(spark, data), extraction.DEPOSIT).drop(
        "mailbox_id"
    )


def extract_transactions(spark: SparkSession, data: Data) -> DataFrame:
    """Extract a typed transaction record with a deterministic id from each parseable alert."""
    return extraction.extract_transactions(raw_mail(spark, data), RUN_TIME)


def extract_rejects(spark: SparkSession, data: Data) -> DataFrame:
    """Quarantine the messages that fail extraction and return them with their failure reasons."""
    workspace = new_workspace(spark, data)
    jobs.quarantine_rejects(
        workspace, extraction.parse_mail(workspace.inputs.raw_mail()).distinct()
    )
    return workspace.quarantine("mail").read().drop("raw_mime")


def ingest_health(spark: SparkSession, data: Data) -> DataFrame:
    """Report each mailbox's ingestion lag and the mail pending for the next run."""
    pending = ingest.pending_mail(
        read(spark, data, "mail_messages"), _read_cursors(spark, data)
    )
    return ingest.summarize_ingest_health(pending, read(spark, data, "mailboxes"))


def ingest_mail_run(spark: SparkSession, data: Data) -> DataFrame:
    """Run the ingest job once and return the published records."""
    workspace = new_workspace(spark, data)
    jobs.ingest_mail(workspace, RUN_TIME)
    return published_mail_records(workspace)


def save_mail_to_ledger(spark: SparkSession, data: Data) -> DataFrame:
    """Backfill all missing alerts and return the updated ledger."""
    workspace = new_workspace(spark, data)
    jobs.save_mail_to_ledger(workspace, RUN_TIME)
    return workspace.read_ledger()


def mail_ledger_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile mail against the ledger to find missing, orphaned and mismatched transactions."""
    return ingest.reconcile(
        extract_transactions(spark, data), read(spark, data, "ledger")
    )


def mail_stranded_transactions(spark: SparkSession, data: Data) -> DataFrame:
    """Find alerts missing from the ledger that incremental ingestion will never read, with the reason for each."""
    ledger = read(spark, data, "ledger")
    return ingest.find_missed_transactions(
        raw_mail(spark, data), _read_cursors(spark, data), ledger
    )


def _read_cursors(spark: SparkSession, data: Data) -> DataFrame:
    return mail.build_ingest_cursors(*read_all(spark, data, *_INGEST_TABLES))
