"""Select pending mail for the next ingest run and reconcile mail against the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerspark.functions.binding import compute_once
from ledgerspark.functions.text import uuid5
from ledgerspark.operators.extraction import (
    IS_REJECT,
    IS_TRANSACTION,
    OTHER,
    parse_mail,
)
from ledgerspark.operators.joins import lookup_join, build_key_prefilter
from ledgerspark.operators.ledger import find_missing_rows
from ledgerspark.operators.mail import (
    HAS_WATCHED_LABELS,
    filter_from_cursor,
    select_mail_metadata,
    received_at,
)
from ledgerspark.sources.inputs import repartition_if_small
from ledgerspark.sources.scratch import materialize


def pending_mail(mail: DataFrame, cursors: DataFrame) -> DataFrame:
    """Parse and deduplicate each mailbox's labelled mail from its bookmark onwards.

    Pending messages are identified from metadata only. All other raw mail is filtered out at the
    scan, so it is neither shuffled nor decoded, regardless of the number of owners or volume of old mail.
    """
    pending = materialize(
        filter_from_cursor(select_mail_metadata(mail), cursors).drop("mailbox_id")
    )
    raw = mail.where(build_key_prefilter(pending.select("message_id"))).selectExpr(
        "message_id", "mailbox_id", "raw_mime", "struct(payload.headers) AS payload"
    )
    pending_raw = lookup_join(
        repartition_if_small(raw, like=mail), pending, ["message_id"]
    )
    return parse_mail(
        pending_raw, keep=["list_pos", "received_at", "anchor_at"]
    ).distinct()


def summarize_ingest_health(pending: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Summarize pending mail per mailbox: counts by parse outcome, the first reject and ingest lag."""
    counts = pending.groupBy("mailbox_id").agg(
        expr("count(*) AS pending"),
        expr(f"count_if({IS_TRANSACTION}) AS extracted"),
        expr(f"count_if({IS_REJECT}) AS rejected"),
        expr(f"count_if(kind = '{OTHER}') AS skipped"),
        expr(
            f"min(if({IS_REJECT}, struct(list_pos, message_id), NULL)).message_id AS first_reject"
        ),
        expr("bigint(max(received_at - anchor_at)) AS lag_seconds"),
    )
    joined = mailboxes.select("mailbox_id").join(counts, "mailbox_id", "left")
    return joined.fillna(0, ["pending", "extracted", "rejected", "skipped"])


def find_missed_transactions(
    mail: DataFrame, cursors: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find valid alerts that are missing from the ledger and that no future ingest run will read.

    ``cause`` gives the reason: the mailbox is unknown, the email lacks a watched label, or it predates
    the bookmark, as happens when mail is labelled or fetched late. A backfill recovers these alerts.
    """
    parsed = parse_mail(
        compute_once(mail, received_at=received_at()), keep=["label_ids", "received_at"]
    )
    cause = f"""
        CASE WHEN wanted_labels IS NULL THEN 'unknown_mailbox' WHEN NOT {HAS_WATCHED_LABELS} THEN 'unlabelled'
             WHEN received_at < anchor_at THEN 'before_bookmark' END"""
    skipped_alerts = (
        lookup_join(
            parsed.where(IS_TRANSACTION).distinct(), cursors, ["mailbox_id"], "left"
        )
        .withColumns({"id": uuid5(col("message_id")), "cause": expr(cause)})
        .where("cause IS NOT NULL")
        .select(
            "id",
            "mailbox_id",
            "message_id",
            "amount",
            "transaction_date",
            "description",
            "cause",
        )
    )
    return find_missing_rows(ledger, skipped_alerts).select(skipped_alerts.columns)


def reconcile(extracted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare transactions extracted from mail with mail-sourced ledger rows, by id."""
    fields = "struct(mailbox_id, amount, date(transaction_date) AS day)"
    mail = extracted.selectExpr("id", f"{fields} AS mail")
    stored = ledger.where("message_id IS NOT NULL").selectExpr(
        "id", f"{fields} AS stored"
    )
    return mail.join(stored, "id", "full").selectExpr(
        "id",
        "coalesce(stored.mailbox_id, mail.mailbox_id) AS mailbox_id",
        """CASE WHEN stored IS NULL THEN 'not_in_ledger'
                WHEN mail IS NULL THEN 'no_mail'
                WHEN mail.amount IS DISTINCT FROM stored.amount THEN 'amount_differs'
                WHEN mail.day IS DISTINCT FROM stored.day THEN 'date_differs'
                ELSE 'same' END AS status""",
        "mail.amount AS mail_amount",
        "stored.amount AS ledger_amount",
    )
