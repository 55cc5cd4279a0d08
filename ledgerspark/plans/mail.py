"""Mail ingestion jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerspark.domain import BANK_LABEL
from ledgerspark.functions.times import time_literal
from ledgerspark.operators import extraction, history
from ledgerspark.operators.bookmarks import (
    get_latest_messages,
    next_history_bookmarks,
    next_message_bookmarks,
)
from ledgerspark.operators.ingest import pending_mail
from ledgerspark.operators.ledger import find_missing_rows
from ledgerspark.operators.mail import build_ingest_cursors
from ledgerspark.operators.records import encode_records
from ledgerspark.plans.concurrency import committing_after, run_together
from ledgerspark.schemas import MAIL_MESSAGES
from ledgerspark.session import use_small_partitions
from ledgerspark.sources.files import read_mail_export
from ledgerspark.sources.scratch import materialize, scratch_scope
from ledgerspark.sources.workspace import TRANSACTIONS, Workspace


def ingest_mail(
    workspace: Workspace, run_time: datetime, produced_at: datetime | None = None
) -> None:
    """Publish the transactions in each mailbox's mail since its bookmark, then advance the bookmark.

    ``run_time`` identifies the run. A retry with the same value publishes only the records that the
    previous attempt did not, including those from mail that has arrived since. It also determines
    the records' order in the topic, unless ``produced_at`` overrides it.
    """
    with scratch_scope(workspace.spark):
        with use_small_partitions(workspace.spark):
            pending_df = materialize(
                pending_mail(
                    workspace.inputs.read("mail_messages"),
                    get_ingest_cursors(workspace),
                )
            )
        records = encode_records(
            extraction.build_transactions(pending_df, run_time),
            time_literal(produced_at or run_time),
        )
        with committing_after(
            workspace.spark,
            lambda: workspace.topic(TRANSACTIONS).publish_new(
                records, f"mail-{run_time:%Y%m%dT%H%M%S}"
            ),
            lambda: quarantine_rejects(workspace, pending_df),
            lambda: workspace.anchors.latest().merge(get_latest_messages(pending_df)),
        ):
            advance_message_bookmarks(workspace, pending_df, run_time)


def get_ingest_cursors(workspace: Workspace) -> DataFrame:
    """Return each mailbox's start position for the next ingestion run."""
    anchors = workspace.anchors.latest()
    mail = workspace.inputs.read("mail_messages")
    mailboxes = workspace.inputs.read("mailboxes")
    return build_ingest_cursors(
        mail,
        mailboxes,
        workspace.bookmarks.read(),
        anchors.rows() if anchors.number else None,
    )


def advance_message_bookmarks(
    workspace: Workspace, messages: DataFrame, run_time: datetime
) -> None:
    """Bookmark the latest of each mailbox's ``messages``, whether or not it contained a transaction."""
    workspace.bookmarks.append_new(next_message_bookmarks(messages, run_time))


def save_mail_to_ledger(workspace: Workspace, run_time: datetime) -> None:
    """Backfill the ledger with all missing alerts as unclassified rows, regardless of their labels or age."""
    with scratch_scope(workspace.spark):
        parsed_df = extraction.parse_mail(workspace.inputs.raw_mail())
        parsed_df = materialize(
            parsed_df.where(col("kind") != extraction.OTHER).distinct()
        )
        ledger = workspace.ledger.latest()
        missing_df = find_missing_rows(
            ledger.rows(),
            extraction.build_transactions(parsed_df, run_time).drop("pipeline_source"),
        )
        run_together(
            workspace.spark,
            lambda: ledger.insert(missing_df),
            lambda: quarantine_rejects(workspace, parsed_df),
        )


def quarantine_rejects(workspace: Workspace, parsed_df: DataFrame) -> None:
    """Quarantine the rejects in deduplicated parsed mail. Each is stored only once, even if reprocessed."""
    workspace.quarantine("mail").append_new(extraction.select_rejects(parsed_df))


def fetch_added_mail(
    workspace: Workspace,
    run_time: datetime,
    label: str = BANK_LABEL,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Upsert the bodies of messages that the change logs added with ``label``, and return all stored rows.

    Each log is read from its history bookmark, which is then advanced. ``starts`` overrides this with a
    ``start_id`` per ``mailbox_id``, for a one-off fetch that leaves the bookmarks unchanged.
    """
    pages = workspace.inputs.read("mail_history")
    merge_keys = ["mailbox_id", "record_id", "message_id"]
    start_positions = (
        history.get_start_positions(workspace.bookmarks.read())
        if starts is None
        else starts
    )
    with scratch_scope(workspace.spark):
        added_df = materialize(history.added_messages(pages, start_positions, label))
        bodies = history.with_bodies(added_df, workspace.inputs.read("mail_messages"))
        snapshot = (
            workspace.table("fetched_mail", bodies.schema, merge_keys)
            .latest()
            .merge(bodies)
        )
    if starts is None:
        advance_history_bookmarks(workspace, pages, run_time)
    return snapshot.rows()


def advance_history_bookmarks(
    workspace: Workspace, pages: DataFrame, run_time: datetime
) -> None:
    """Advance each mailbox's history bookmark to its latest record in ``pages``. It never moves backwards."""
    bookmarks = workspace.bookmarks
    unprocessed_df = history.filter_from_start_positions(
        history.explode_history_records(pages),
        history.get_start_positions(bookmarks.read()),
    )
    bookmarks.append_new(next_history_bookmarks(unprocessed_df, run_time))


def load_mail_export(workspace: Workspace, folder: str) -> DataFrame:
    """Append new messages from a folder of JSON Lines files to the mail table, and return that table."""
    mail_table = workspace.table("mail_messages", MAIL_MESSAGES, ["message_id"])
    with scratch_scope(workspace.spark):
        lines = read_mail_export(workspace.spark, folder)
        lines = materialize(
            lines.selectExpr(
                "mail", "if(mail IS NULL, struct(file, line), NULL) AS broken"
            )
        )
        malformed_df = lines.where("broken IS NOT NULL").select("broken.*").distinct()
        valid_df = (
            lines.where("broken IS NULL")
            .select("mail.*")
            .dropDuplicates(["message_id"])
        )
        run_together(
            workspace.spark,
            lambda: mail_table.append_new(valid_df),
            lambda: workspace.quarantine("mail_export").append_new(malformed_df),
        )
    return mail_table.read()
