"""Build requests for owners to review the category of transactions ingested from mail. Nothing is sent here."""

from collections.abc import Mapping
from datetime import datetime
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from ledgerspark.domain import ENDPOINT_CORRECTION, FORM_TYPE, SOURCE_MAIL
from ledgerspark.functions.binding import compute_once, cached_column_expr
from ledgerspark.functions.documents import valid_members_as_written
from ledgerspark.functions.encoding import to_base64url
from ledgerspark.functions.mime import build_plain_text_message
from ledgerspark.functions.times import time_literal
from ledgerspark.operators.joins import lookup_join
from ledgerspark.schemas import RECORD_KEYS

DEFAULT_LINK = "https://forms.example/d/{id}/viewform?edit_requested=true"

# User-facing templates. Placeholders are filled from the record that inserted the row.
SUBJECT = 'Categorize "{description}" Transaction'
QUESTION = (
    "A transaction was recorded with the following details. It was automatically assigned to the"
    ' following category: "{category_ml}". If this is inaccurate, please assign an appropriate category.\t'
    'Record ID: "{id}"; Message ID: "{message_id}"; Transaction Type: "{transaction_type}"; '
    'Transaction Date: "{transaction_date}"; Description: "{description}"; Amount: "{amount}"'
)
CHOICES = (
    "Living Expenses|Food|Transportation|Healthcare|Savings & Investments|Entertainment|Education|Travel"
    "|Personal & Miscellaneous"
)
NOTICE = (
    'The transaction "{description}" was automatically categorized as "{category_ml}".\n\n'
    "If this is inaccurate, please visit the following link to reassign the appropriate category: \n"
)


def review_candidates(changes: DataFrame) -> DataFrame:
    """Build a review request for each insert from ``ledger.row_changes``, with a ``wanted`` flag.

    Only rows inserted by a mail record need review, because no user has chosen their category.
    """
    inserted_df = compute_once(
        changes.where("inserts"),
        written=cached_column_expr(valid_members_as_written, "doc"),
    )
    values = {key: expr(f"coalesce(written.{key}, 'None')") for key in RECORD_KEYS}
    return inserted_df.select(
        "id",
        "mailbox_id",
        _render_template(SUBJECT, values).alias("subject"),
        _render_template(QUESTION, values).alias("question"),
        lit(CHOICES).alias("choices"),
        _render_template(NOTICE, values).alias("notice"),
        expr(f"written.pipeline_source <=> '{SOURCE_MAIL}' AS wanted"),
        expr("before IS NOT NULL AS replaces"),
    )


def review_form_files(requests: DataFrame, run_time: datetime) -> DataFrame:
    """Build a catalogue entry for each request's form. The file id is the transaction id, as in the notice's link."""
    return requests.select(
        col("id").alias("file_id"),
        "mailbox_id",
        col("subject").alias("file_name"),
        lit(FORM_TYPE).alias("mime_type"),
        time_literal(run_time).alias("created_at"),
        lit(ENDPOINT_CORRECTION).alias("watch_endpoint"),
        expr(
            "array(struct('category' AS question_id, question AS title)) AS questions"
        ),
    )


def review_notices(
    requests: DataFrame, mailboxes: DataFrame, link_template: str
) -> DataFrame:
    """Build the email notice for each request. ``{id}`` in the link is replaced with the transaction id."""
    recipients = mailboxes.selectExpr("mailbox_id", "address AS recipient")
    body = concat("notice", _render_template(link_template, {"id": col("id")}))
    joined_df = lookup_join(requests, recipients, ["mailbox_id"], "left")
    return joined_df.select("id", "recipient", "subject", body.alias("body"))


def outgoing_mail(notices: DataFrame, sender: str) -> DataFrame:
    """Encode each notice that has a recipient as a base64url MIME message, the format mail services accept."""
    message = build_plain_text_message(
        lit(sender), col("recipient"), col("subject"), col("body")
    )
    deliverable_df = notices.where("recipient IS NOT NULL")
    return deliverable_df.select(
        "id", "recipient", to_base64url(message.cast("binary")).alias("raw_mime")
    )


def _render_template(template: str, values: Mapping[str, Column]) -> Column:
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if field_name:
            parts.append(values[field_name])
    return concat(*parts)
