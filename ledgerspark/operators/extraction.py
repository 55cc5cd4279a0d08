"""Extract transactions from bank alert emails.

Each email is decoded, routed and parsed in one pass without a shuffle. An email that cannot be parsed
is rejected with a reason, so it neither fails the job nor gets silently dropped.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from ledgerspark.domain import RECEIVED, SOURCE_MAIL, SPENT
from ledgerspark.functions import mime
from ledgerspark.functions.binding import compute_once, cached_column_expr
from ledgerspark.functions.numbers import parse_grouped_amount
from ledgerspark.functions.patterns import extract_fail_fast
from ledgerspark.functions.text import uuid5
from ledgerspark.functions.times import day_start, parse_long_date, time_literal
from ledgerspark.operators.mail import decode_raw_mime, received_at

CARD = "card"
TRANSFER = "transfer"
DEPOSIT = "deposit"
OTHER = "other"
ALERT_KINDS = (CARD, TRANSFER, DEPOSIT)

# Bank alert subjects. The transfer subject is an unanchored regex; the others must match exactly.
CARD_SUBJECT = "Credit card transaction exceeds alert limit you set"
TRANSFER_SUBJECT = r"You sent \$[\d,]+\.\d{2} to "
DEPOSIT_SUBJECT = "Receipt: Direct Deposit Received"

# Regexes that extract each field from an alert body. Card alerts can be plain text or HTML, and the
# first matching pattern is used. A transfer's recipient is capture group 2 of its amount pattern.
FIELD_PATTERNS = {
    CARD: {
        "amount": (
            r"Amount:.*?\*\$([\d,]+\.\d{2})\*",
            r"Amount:.*?<b>\$([\d,]+\.\d{2})</b>",
        ),
        "date_text": (
            r"Date:.*?\*(\w+\s\d{2},\s\d{4})\*",
            r"Date:.*?<b>(\w+\s\d{2},\s\d{4})</b>",
        ),
        "description": (r"Where:\s*\*(.*?)\*", r"Where:.*?<b>(.*?)</b>"),
    },
    TRANSFER: {
        "amount": (r"You sent \$([\d,]+\.\d{2}) to (.+?)\s*</td>",),
        "description": (r"Your message.*?<b>\s*(.+?)\s*</b>",),
    },
    DEPOSIT: {
        "amount": (
            r"Amount:.*?<td.*?>\s*\$\s*</td>\s*<td.*?>\s*([\d,]+\.\d{2})\s*</td>",
        ),
        "date_text": (r"On:.*?<td.*?>\s*(\w+\s\d{2},\s\d{4})\s*</td>",),
        "description": (r"From:.*?<td.*?>\s*(.+?)\s*</td>",),
    },
}
DEPOSIT_PREFIX = "Sender: "

IS_TRANSACTION = f"kind != '{OTHER}' AND reason IS NULL"
IS_REJECT = "reason IS NOT NULL"

_MISSING_FIELDS = f"""
    concat_ws(',',
        if(amount IS NULL, 'amount', NULL),
        if(date_text IS NULL AND kind != '{TRANSFER}', 'date_text', NULL),
        if(description IS NULL, 'description', NULL))"""
_REASON = f"""
    CASE WHEN kind = '{OTHER}' THEN NULL
         WHEN kind IN ('unreadable', 'no_subject') THEN kind
         WHEN {_MISSING_FIELDS} != '' THEN 'missing_field'
         WHEN transaction_date IS NULL THEN if(kind = '{TRANSFER}', 'no_received_time', 'bad_date')
    END"""


def route_by_subject(mail: DataFrame) -> DataFrame:
    """Add the decoded ``message`` and its ``kind``, classified by subject only."""
    subject = col("subject")
    kind = (
        when(isnull("message"), "unreadable")
        .when(coalesce(subject, lit("")) == "", "no_subject")
        .when(subject == CARD_SUBJECT, CARD)
        .when(subject.rlike("(?U)" + TRANSFER_SUBJECT), TRANSFER)
        .when(subject == DEPOSIT_SUBJECT, DEPOSIT)
        .otherwise(OTHER)
    )
    # Projecting the headers here prunes the rest of the payload (a second copy of the text) from the scan.
    decoded = mail.withColumns(
        {"message": decode_raw_mime(), "headers": col("payload.headers")}
    )
    return compute_once(
        decoded.withColumn("subject", cached_column_expr(mime.subject, "message")),
        kind=kind,
    )


def extract_alerts(mail: DataFrame, kind: str) -> DataFrame:
    """Extract the fields from alerts of the given kind. Missing fields are null."""
    alerts = _with_extracted_fields(
        route_by_subject(mail).where(col("kind") == kind), [kind]
    )
    kind_cols = (
        ["recipient", "description", "transaction_date"]
        if kind == TRANSFER
        else ["date_text", "description"]
    )
    return alerts.select("message_id", "mailbox_id", "amount", *kind_cols).distinct()


def parse_mail(mail: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Parse each email in a batch or stream into one narrow row: a transaction, a reject or other mail.

    ``raw_mime`` is retained for rejects only. ``keep`` lists additional columns to pass through.
    """
    validated = compute_once(
        _with_extracted_fields(route_by_subject(mail), ALERT_KINDS),
        reason=expr(_REASON),
    )
    return validated.selectExpr(
        "message_id",
        "mailbox_id",
        *keep,
        "kind",
        "amount",
        "transaction_date",
        "description",
        "reason",
        f"if(reason = 'missing_field', {_MISSING_FIELDS}, NULL) AS missing",
        f"if({IS_REJECT}, raw_mime, NULL) AS raw_mime",
    )


def build_transactions(parsed: DataFrame, run_time: datetime) -> DataFrame:
    """Build transaction records from parsed mail, with deterministic ids derived from ``message_id``."""
    return parsed.where(IS_TRANSACTION).select(
        cached_column_expr(uuid5, "message_id").alias("id"),
        "mailbox_id",
        "message_id",
        expr(f"if(kind = '{DEPOSIT}', '{RECEIVED}', '{SPENT}') AS transaction_type"),
        "amount",
        "transaction_date",
        "description",
        expr("string(NULL) AS category"),
        time_literal(run_time.replace(microsecond=0)).alias("updated_at"),
        lit(SOURCE_MAIL).alias("pipeline_source"),
    )


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Return the emails that failed parsing, with their rejection reason and raw MIME."""
    return parsed.where(IS_REJECT).select(
        "message_id", "mailbox_id", "kind", "reason", "missing", "raw_mime"
    )


def extract_transactions(mail: DataFrame, run_time: datetime) -> DataFrame:
    """Return one transaction record per distinct, successfully parsed alert."""
    return build_transactions(parse_mail(mail).distinct(), run_time)


def _with_extracted_fields(routed: DataFrame, kinds: Collection[str]) -> DataFrame:
    """Add the typed fields. Only alert bodies are decoded, and each is matched only against its kind's patterns."""
    kind, body = col("kind"), col("body")

    def extract_field(
        field: str, group: int = 1, alert_kinds: Collection[str] = kinds
    ) -> Column:
        result = expr("string(NULL)")
        for alert_kind in alert_kinds:
            if patterns := FIELD_PATTERNS[alert_kind].get(field):
                matches = [
                    extract_fail_fast(body, pattern, group) for pattern in patterns
                ]
                result = when(kind == alert_kind, coalesce(*matches)).otherwise(result)
        return result

    raw_fields = compute_once(
        routed.withColumn(
            "body",
            when(kind.isin(*kinds), cached_column_expr(mime.body_text, "message")),
        ),
        amount_text=extract_field("amount"),
        date_text=extract_field("date_text"),
        note=extract_field("description"),
    )
    parsed_date = cached_column_expr(parse_long_date, "date_text")
    date = when(kind == TRANSFER, day_start(received_at("headers"))).otherwise(
        parsed_date
    )
    return raw_fields.withColumns(
        {
            "amount": parse_grouped_amount(col("amount_text")),
            "recipient": extract_field("amount", group=2, alert_kinds=[TRANSFER]),
            "description": expr(
                f"if(kind = '{DEPOSIT}', '{DEPOSIT_PREFIX}' || note, note)"
            ),
            "transaction_date": date,
        }
    )
