"""Read-only audits of the data that jobs have written to the workspace."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, expr

from ledgerspark.domain import (
    ENDPOINT_CORRECTION,
    ENDPOINT_MANUAL,
    MESSAGE_BOOKMARK,
    UNKNOWN_FORM,
)
from ledgerspark.functions.text import uuid5
from ledgerspark.functions.times import utc_now
from ledgerspark.operators import (
    bookmarks,
    corrections,
    extraction,
    ingest,
    ledger_audit,
    mail,
)
from ledgerspark.operators.joins import lookup_join
from ledgerspark.plans.mail import get_ingest_cursors
from ledgerspark.session import use_small_partitions
from ledgerspark.sources.scratch import materialize
from ledgerspark.sources.workspace import TRANSACTIONS, Workspace

_RECONCILIATION_STATUSES = ("not_in_ledger", "no_mail", "same")


def mailbox_states(workspace: Workspace) -> DataFrame:
    """Report each mailbox's bookmark, pending mail count and the reconciliation of its ledger rows with all mail."""
    messages = workspace.inputs.read("mail_messages")
    ledger = workspace.ledger.latest()
    latest_df = bookmarks.get_latest_bookmarks(
        workspace.bookmarks.read().where(col("kind") == MESSAGE_BOOKMARK)
    )
    bookmarks_df = materialize(latest_df.withColumn("id", uuid5(col("mark"))))
    lookup_df = ledger_audit.find_by_id(
        ledger.candidates(bookmarks_df), bookmarks_df
    ).select("id", "found")
    bookmark_states = lookup_join(bookmarks_df, lookup_df, ["id"]).selectExpr(
        "mailbox_id", "mark", "updated_at AS mark_updated_at", "found AS mark_in_ledger"
    )

    pending_df = mail.filter_from_cursor(
        mail.select_mail_metadata(messages), get_ingest_cursors(workspace)
    )
    extracted_df = extraction.extract_transactions(
        workspace.inputs.raw_mail(), utc_now()
    )
    ledger_df = ledger.rows()
    reconciled_df = ingest.reconcile(extracted_df, ledger_df)
    metrics = ("pending", "ledger_rows", *_RECONCILIATION_STATUSES, "differing")
    counts = (
        reconciled_df.selectExpr(
            "mailbox_id",
            f"if(status IN {_RECONCILIATION_STATUSES}, status, 'differing') AS fact",
        )
        .union(pending_df.selectExpr("mailbox_id", "'pending'"))
        .union(ledger_df.selectExpr("mailbox_id", "'ledger_rows'"))
        .groupBy("mailbox_id")
        .agg(*[count_if(col("fact") == metric).alias(metric) for metric in metrics])
    )
    with use_small_partitions(workspace.spark):
        counts = materialize(counts)
    mailboxes = workspace.inputs.read("mailboxes").select("mailbox_id")
    joined_df = mailboxes.join(bookmark_states, "mailbox_id", "left").join(
        counts, "mailbox_id", "left"
    )
    return joined_df.fillna({"mark_in_ledger": False, **dict.fromkeys(metrics, 0)})


def response_states(workspace: Workspace) -> DataFrame:
    """Report the status of each form response that both the entry and correction streams have processed.

    ``topic_records`` counts a response's published records. For a "counted" response, ``ledger_category``
    is the current category of its record, whether or not this response was the latest.
    """
    responses = corrections.parse_review_responses(
        workspace.inputs.read("form_responses").distinct(), workspace.read_catalogue()
    )
    published_df = (
        workspace.topic(TRANSACTIONS)
        .read()
        .groupBy("response_id")
        .agg(count("*").alias("records"))
    )
    quarantined_df = (
        workspace.quarantine("entry_responses")
        .read()
        .union(workspace.quarantine("review_responses").read())
        .groupBy("response_id")
        .agg(bool_or(col("reason") == UNKNOWN_FORM).alias("waiting"))
    )
    status_expr = f"""
        CASE WHEN waiting THEN '{UNKNOWN_FORM}'
             WHEN (watch_endpoint IN {ENDPOINT_MANUAL, ENDPOINT_CORRECTION}) IS NOT TRUE THEN 'ignored'
             WHEN records > 0 THEN 'published'
             WHEN record_id IS NOT NULL AND waiting IS NULL THEN 'counted'
             ELSE 'unusable' END"""
    states = responses.join(published_df, "response_id", "left").join(
        quarantined_df, "response_id", "left"
    )
    categories = workspace.read_ledger().selectExpr(
        "id AS record_id", "category AS stored"
    )
    return (
        lookup_join(states, categories, ["record_id"], "left")
        .withColumn("status", expr(status_expr))
        .selectExpr(
            "response_id",
            "form_id",
            "status",
            "coalesce(records, 0) AS topic_records",
            "if(status = 'counted', stored, NULL) AS ledger_category",
        )
    )


def review_states(workspace: Workspace) -> DataFrame:
    """Report each review request's open ``forms`` and ``notices`` counts. Both are 1 until the form is answered."""
    forms = (
        workspace.read_catalogue()
        .groupBy(col("file_id").alias("id"))
        .agg(
            expr("count(*) AS forms"),
            expr("max(file_id) AS form_id"),
            expr("max(get(questions, 0).title) AS title"),
        )
    )
    notices = (
        workspace.outbox.read()
        .groupBy("id")
        .agg(
            expr("count(*) AS notices"),
            expr("max(struct(recipient, subject, body)) AS posted"),
        )
    )
    return (
        workspace.reviews.read()
        .join(forms, "id", "left")
        .join(notices, "id", "left")
        .fillna(0, ["forms", "notices"])
        .selectExpr(
            *(
                "id",
                "mailbox_id",
                "forms",
                "notices",
                "form_id",
                "title",
                "posted.recipient",
                "posted.subject",
            ),
            "left(posted.body, length(notice)) AS body_text",
            "substring(posted.body, length(notice) + 1) AS link",
        )
    )
