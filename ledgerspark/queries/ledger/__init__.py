"""Queries for writing and reading the ledger and requesting owner reviews of new rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import corrections, ledger, ledger_audit, review
from ledgerspark.operators.records import decode_records, nullify_valid_documents
from ledgerspark.plans import writer
from ledgerspark.queries.common import (
    RUN_TIME,
    Data,
    new_workspace,
    read,
    read_all,
    with_parsed_record,
)
from ledgerspark.schemas import LEDGER, MESSAGE_KEY, RECORD_KEYS, VALUE_KEYS
from ledgerspark.sources.scratch import materialize
from ledgerspark.sources.workspace import Workspace

NOTICE_SENDER = "ledger@post.example"
LARGE_EXPENSES = """
    SELECT * FROM ledger
    WHERE category = :category AND amount >= :at_least
      AND transaction_date >= :since AND transaction_date < :before
"""


def topic_decode(spark: SparkSession, data: Data) -> DataFrame:
    """Validate and decode each classified message into typed columns, listing the keys present in its record."""
    workspace = new_workspace(spark, data)
    decoded = nullify_valid_documents(
        decode_records(workspace.inputs.read("classified_topic"))
    )
    records = materialize(decoded.distinct())
    writer.quarantine_invalid(workspace, records)
    present_keys = "array_join(sort_array(present), ',') AS present_keys"
    return records.selectExpr(*MESSAGE_KEY, "status", *RECORD_KEYS, present_keys)


def ledger_json_export(spark: SparkSession, data: Data) -> DataFrame:
    """Export the ledger as JSON records and return each document with its parsed values."""
    workspace = new_workspace(spark, data)
    writer.export_ledger(workspace, RUN_TIME)
    exported = with_parsed_record(workspace.topic(writer.LEDGER_EXPORT).read(), LEDGER)
    value_columns = [f"record.{key}" for key in VALUE_KEYS]
    return exported.selectExpr(
        "record.id",
        "mailbox_id",
        *value_columns,
        "doc",
        "size(json_object_keys(doc)) AS key_count",
    )


def ledger_insert_if_absent(spark: SparkSession, data: Data) -> DataFrame:
    """Insert only the first record for each new id and return the updated ledger."""
    return _run_writer(
        spark, data, ledger.INSERT_IF_ABSENT, outcomes=True
    ).read_ledger()


def ledger_patch(spark: SparkSession, data: Data) -> DataFrame:
    """Apply each non-mail record as a partial update of the fields it supplies and return the ledger."""
    return _run_writer(spark, data, ledger.PATCH).read_ledger()


def ledger_upsert(spark: SparkSession, data: Data) -> DataFrame:
    """Upsert all records and return each affected row, whether it is new, and its record count."""
    workspace = _run_writer(spark, data, ledger.UPSERT, outcomes=True)
    return workspace.read_ledger().join(
        ledger.outcomes_by_id(workspace.outcomes.read()), "id"
    )


def ledger_apply_batch(spark: SparkSession, data: Data) -> DataFrame:
    """Apply the full backlog and return the ledger. Mail records are insert-only; all others are upserted."""
    return _run_writer(spark, data).read_ledger()


def ledger_write_outcomes(spark: SparkSession, data: Data) -> DataFrame:
    """Return each message's write outcome: inserted, rejected as a duplicate, updated or failed."""
    workspace = new_workspace(spark, data)
    with writer.staged_write(
        workspace, workspace.inputs.read("classified_topic")
    ) as staged:
        writer.record_outcomes(workspace, staged)
    writer.report_outcomes(workspace)
    return workspace.outcomes.read()


def ledger_category_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return each transaction's timestamped category history as the backlog is applied."""
    ledger_rows, messages = read_all(spark, data, "ledger", "classified_topic")
    return ledger_audit.category_history(ledger_rows, decode_records(messages))


def ledger_find_by_id(spark: SparkSession, data: Data) -> DataFrame:
    """Look up the ledger rows referenced by review forms, including unmatched ids."""
    ledger_rows, files = read_all(spark, data, "ledger", "drive_files")
    return ledger_audit.find_by_id(
        ledger_rows, corrections.review_forms(files).selectExpr("record_id AS id")
    )


def ledger_sql_query(spark: SparkSession, data: Data) -> DataFrame:
    """Run an example parameterized SQL query that selects one quarter's large living expenses."""
    parameters = {
        "category": "Living Expenses",
        "at_least": 100.0,
        "since": datetime(2024, 1, 1),
        "before": datetime(2024, 4, 1),
    }
    return ledger_audit.run_sql(read(spark, data, "ledger"), LARGE_EXPENSES, parameters)


def record_key_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Report the ids that will collide when the backlog is loaded, and whether their records conflict."""
    ledger_rows, messages = read_all(spark, data, "ledger", "classified_topic")
    return ledger_audit.key_collisions(ledger_rows, decode_records(messages))


def review_requests(spark: SparkSession, data: Data) -> DataFrame:
    """Return the review request for each new mail transaction in the backlog."""
    return _run_writer_with_reviews(spark, data).reviews.read().drop("notice")


def review_forms_open(spark: SparkSession, data: Data) -> DataFrame:
    """Create a form for each review request and return the catalogue's review forms with their record ids."""
    workspace = _run_writer_with_reviews(spark, data)
    writer.open_review_forms(workspace, workspace.reviews.read(), RUN_TIME)
    return corrections.review_forms(workspace.catalogue.read())


def review_notices(spark: SparkSession, data: Data) -> DataFrame:
    """Queue a review notice for the owner of each new mail transaction and return the outbox."""
    workspace = _run_writer_with_reviews(spark, data)
    writer.post_notices(workspace, workspace.reviews.read(), review.DEFAULT_LINK)
    return workspace.outbox.read()


def review_outgoing_mail(spark: SparkSession, data: Data) -> DataFrame:
    """Encode each notice in the outbox as a complete email, ready to send through a mail service."""
    return review.outgoing_mail(review_notices(spark, data), NOTICE_SENDER)


def _run_writer(
    spark: SparkSession,
    data: Data,
    policy: ledger.WritePolicy = ledger.BY_SOURCE,
    outcomes: bool = False,
) -> Workspace:
    workspace = new_workspace(spark, data)
    writer.write_messages(
        workspace, workspace.inputs.read("classified_topic"), policy, outcomes=outcomes
    )
    return workspace


def _run_writer_with_reviews(spark: SparkSession, data: Data) -> Workspace:
    workspace = new_workspace(spark, data)
    with writer.staged_write(
        workspace, workspace.inputs.read("classified_topic"), keep_documents=True
    ) as staged:
        writer.queue_reviews(workspace, staged)
    return workspace
