"""Parse and audit transactions submitted manually through an entry form."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerspark.domain import (
    ENDPOINT_MANUAL,
    ENTRY_QUESTIONS,
    SOURCE_MANUAL,
    UNKNOWN_FORM,
)
from ledgerspark.functions.binding import compute_once, cached_column_expr
from ledgerspark.functions.numbers import parse_plain_amount
from ledgerspark.functions.text import uuid5
from ledgerspark.functions.times import parse_instant, parse_record_time, time_literal
from ledgerspark.operators.forms import answer_values, recency_key
from ledgerspark.operators.joins import lookup_join, never_broadcast
from ledgerspark.operators.ordered import Running, Timeline

IS_ENTRY_FORM = f"watch_endpoint = '{ENDPOINT_MANUAL}'"
_INCOMPLETE = " OR ".join(f"{name} IS NULL" for name in ENTRY_QUESTIONS)


def count_response_selections(
    notifications: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count the notifications that select each ``response_id`` as ``picks``, omitting unselected responses.

    A notification (``form_id``, ``arrived_at``) selects its form's latest response as of its arrival.
    A direct as-of join would be quadratic for a high-volume form, so both inputs are unioned into one
    timeline and the latest response is forward-filled.
    """
    submissions = responses.select(
        "form_id",
        cached_column_expr(parse_instant, "last_submitted").alias("at"),
        struct(recency_key().alias("recency"), "response_id").alias("response"),
    )
    events = (
        notifications.selectExpr("form_id", "arrived_at AS at", "1 AS notices")
        .unionByName(submissions.where("at IS NOT NULL"), allowMissingColumns=True)
        .groupBy("form_id", "at")
        .agg(F.sum("notices").alias("notices"), F.max("response").alias("response"))
    )
    return (
        Timeline.of(events, ["form_id"], ["at"])
        .with_running(latest=Running(F.max, col("response")))
        .rows()
        .where("notices > 0 AND latest IS NOT NULL")
        .groupBy("latest.response_id")
        .agg(F.sum("notices").alias("picks"))
    )


def with_form_metadata(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Add the form's ``mailbox_id`` and ``watch_endpoint`` to each distinct response; null if the form is missing."""
    forms = files.selectExpr("file_id AS form_id", "mailbox_id", "watch_endpoint")
    return lookup_join(responses, never_broadcast(forms), ["form_id"], "left")


def parse_entries(responses: DataFrame) -> DataFrame:
    """Add the five answer columns to ``with_form_metadata`` output, and a ``reason`` for invalid entries."""
    reason = f"CASE WHEN mailbox_id IS NULL THEN '{UNKNOWN_FORM}' WHEN {_INCOMPLETE} THEN 'incomplete' END"
    return _with_answers(responses).withColumn("reason", expr(reason))


def entry_transactions(entries: DataFrame, run_time: datetime) -> DataFrame:
    """Build a transaction record for each accepted entry, without validating its answer values.

    The id is derived from the response id, so an entry that is published twice is still stored once.
    """
    return entries.where("reason IS NULL").select(
        "response_id",
        uuid5(concat(lit("form-response:"), "response_id")).alias("id"),
        "mailbox_id",
        expr("string(NULL) AS message_id"),
        *ENTRY_QUESTIONS,
        time_literal(run_time).alias("updated_at"),
        lit(SOURCE_MANUAL).alias("pipeline_source"),
    )


def audit_entries(
    selection_counts: DataFrame, files: DataFrame, responses: DataFrame
) -> DataFrame:
    """Report whether each entry form response reaches the ledger, and the reason if it does not."""
    parsed = (
        _with_answers(responses)
        .select("response_id", "form_id", *ENTRY_QUESTIONS)
        .distinct()
    )
    entries = with_form_metadata(parsed, files).where(IS_ENTRY_FORM)
    status = (
        when(expr(_INCOMPLETE), "incomplete")
        .when(isnull("picks"), "missed")
        .when(isnull(parse_plain_amount(col("amount"))), "bad_amount")
        .when(isnull(parse_record_time(col("transaction_date"))), "bad_date")
        .otherwise("logged")
    )
    return entries.join(selection_counts, "response_id", "left").select(
        "response_id",
        "mailbox_id",
        zeroifnull("picks").alias("picks"),
        status.alias("status"),
    )


def _with_answers(responses: DataFrame) -> DataFrame:
    parsed = compute_once(
        responses, _answers=cached_column_expr(answer_values, "answers")
    )
    answer_cols = {
        name: col("_answers")[question] for name, question in ENTRY_QUESTIONS.items()
    }
    return parsed.withColumns(answer_cols).drop("_answers")
