"""Category corrections from review forms. Each answer corrects one ledger row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    when,
)

from ledgerspark.domain import ENDPOINT_CORRECTION, SOURCE_CORRECTION, UNKNOWN_FORM
from ledgerspark.functions.binding import compute_once, cached_column_expr
from ledgerspark.operators.forms import first_answer, latest_responses, recency_key
from ledgerspark.operators.joins import lookup_join
from ledgerspark.operators.ledger import with_lineage
from ledgerspark.schemas import LINEAGE

# Extracts the ledger record id from the title of a review form's first question.
RECORD_ID_PATTERN = r'Record ID: "(.*?)"'
_IS_REVIEW_SQL = f"watch_endpoint <=> '{ENDPOINT_CORRECTION}'"


def review_forms(files: DataFrame) -> DataFrame:
    """Return the catalogue's review forms with the ``record_id`` each references, or null if it has none."""
    return _with_record_ids(files.where(_IS_REVIEW_SQL)).drop("watch_endpoint")


def _with_record_ids(files: DataFrame) -> DataFrame:
    # (?d) enables UNIX_LINES mode, where a dot matches everything except a line feed.
    record_id = when(
        expr(_IS_REVIEW_SQL),
        regexp_extract(expr("get(questions, 0).title"), "(?d)" + RECORD_ID_PATTERN, 1),
    )
    return compute_once(files, named=record_id).selectExpr(
        "file_id AS form_id",
        "mailbox_id",
        "created_at",
        "watch_endpoint",
        "nullif(named, '') AS record_id",
    )


def build_form_patches(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each review form with the ``category`` from its latest response and a validation ``status``."""
    answers = compute_once(
        latest_responses(responses),
        category=cached_column_expr(first_answer, "answers"),
    )
    status_sql = """
        CASE WHEN response_id IS NULL THEN 'no_response' WHEN category IS NULL THEN 'no_answer'
             WHEN record_id IS NULL THEN 'no_record_id' ELSE 'ok' END"""
    joined = review_forms(files).join(
        answers.select("form_id", "response_id", "category"), "form_id", "left"
    )
    return joined.withColumn("status", expr(status_sql))


def get_notified_patches(notifications: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the ``build_form_patches`` row for each form referenced by a notification.

    The added ``turn`` column is a sort key that orders forms by their earliest notification.
    """
    first_notifications = notifications.groupBy("form_id").agg(
        F.min(struct("arrived_at", "request_id")).alias("turn")
    )
    return first_notifications.join(patches, "form_id", "left").fillna(
        {"status": UNKNOWN_FORM}
    )


def merge_notified_corrections(notified_patches: DataFrame) -> DataFrame:
    """Merge valid patches into one correction per record, using its last form's category and first form's mailbox."""
    return (
        notified_patches.where("status = 'ok'")
        .groupBy(col("record_id").alias("id"))
        .agg(
            min_by("mailbox_id", "turn").alias("mailbox_id"),
            max_by("category", "turn").alias("category"),
        )
    )


def parse_review_responses(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``record_id`` and ``category`` to deduplicated responses, with a ``reason`` for invalid ones.

    All three are null for responses to known forms that are not review forms.
    """
    joined = lookup_join(
        responses, _with_record_ids(files).drop("created_at"), ["form_id"], "left"
    )
    answers = compute_once(
        joined,
        category=when(
            expr(_IS_REVIEW_SQL), cached_column_expr(first_answer, "answers")
        ),
    )
    reason_sql = f"""
        CASE WHEN mailbox_id IS NULL THEN '{UNKNOWN_FORM}' WHEN NOT {_IS_REVIEW_SQL} THEN NULL
             WHEN category IS NULL THEN 'no_answer' WHEN record_id IS NULL THEN 'no_record_id' END"""
    return answers.withColumn("reason", expr(reason_sql))


def get_latest_corrections(answers: DataFrame) -> DataFrame:
    """Return the latest valid answer for each record as a correction, with its ``recency`` key."""
    return (
        answers.where("reason IS NULL AND record_id IS NOT NULL")
        .groupBy(col("record_id").alias("id"))
        .agg(
            F.max(
                struct(recency_key().alias("recency"), "mailbox_id", "category")
            ).alias("latest")
        )
        .select("id", "latest.*")
    )


def build_corrected_rows(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the ledger row to upsert for each corrected ``id``. An unknown id yields a stub row with its category."""
    return _apply_correction_values(
        _join_ledger_rows(corrections, ledger),
        inserted="mailbox_id IS NULL",
        answer="lineage.answer",
    )


def rows_with_newer_answers(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Like ``build_corrected_rows``, but skip corrections that are no newer than the row's stored answer.

    ``corrections`` is the output of ``get_latest_corrections``. A row inserted by an older answer is
    updated as if the newer answer had inserted it.
    """
    newer_corrections = _join_ledger_rows(corrections, ledger).where(
        "(correction.recency <= lineage.answer.recency) IS NOT TRUE"
    )
    inserted = "(mailbox_id IS NULL OR lineage.answer.inserted)"
    return _apply_correction_values(
        newer_corrections,
        inserted,
        answer=f"struct(correction.recency, {inserted} AS inserted)",
    )


def _join_ledger_rows(corrections: DataFrame, ledger: DataFrame) -> DataFrame:
    matched_rows = with_lineage(ledger).join(corrections, "id", "left_semi")
    return corrections.selectExpr("id", "struct(*) AS correction").join(
        matched_rows, "id", "left"
    )


def _apply_correction_values(df: DataFrame, inserted: str, answer: str) -> DataFrame:
    lineage = {name: f"lineage.{name}" for name in LINEAGE.names} | {"answer": answer}
    # Mark both columns as patched so a late-arriving original record cannot overwrite the correction.
    lineage |= {
        name: f"coalesce(lineage.{name}, lineage.inserted_by)"
        for name in ("category", "pipeline_source")
    }
    updates = {
        "mailbox_id": expr(f"if({inserted}, correction.mailbox_id, mailbox_id)"),
        "category": col("correction.category"),
        "pipeline_source": lit(SOURCE_CORRECTION),
        "lineage": struct(
            *[expr(f"{value} AS {name}") for name, value in lineage.items()]
        ),
    }
    return df.withColumns(updates).drop("correction")


def summarize_review_backlog(patches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count each owner's review forms by status, and the answers that override the model's prediction."""
    joined = lookup_join(
        patches,
        ledger.selectExpr("id AS record_id", "category_ml"),
        ["record_id"],
        "left",
    )
    return joined.groupBy("mailbox_id").agg(
        expr("count(*) AS forms"),
        expr("count_if(status = 'no_response') AS waiting"),
        expr("count_if(status = 'ok') AS answered"),
        expr("count_if(status NOT IN ('no_response', 'ok')) AS broken"),
        expr("count_if(status = 'ok' AND category != category_ml) AS overruled"),
        expr("min(if(status = 'no_response', created_at, NULL)) AS oldest_waiting"),
    )
