"""Queries that run the streaming jobs and end-to-end flows until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from ledgerspark.ml.examples import filter_labelled_rows
from ledgerspark.operators.joins import never_broadcast
from ledgerspark.plans.classifier import (
    Predictor,
    by_newest_pairs,
    by_newest_weights,
    by_weights_in_force,
)
from ledgerspark.plans.training import train_with_word_order
from ledgerspark.plans.writer import AfterWrite, read_totals
from ledgerspark.queries.common import (
    RUN_TIME,
    Data,
    new_workspace,
    published_entries,
    published_mail_records,
    with_parsed_record,
)
from ledgerspark.schemas import LEDGER_COLUMNS, MESSAGE_KEY
from ledgerspark.sources.workspace import CLASSIFIED, TRANSACTIONS, Workspace
from ledgerspark.streaming import consumers, corrections, flows, monitors, producers


def ingest_mail_stream(spark: SparkSession, data: Data) -> DataFrame:
    """Run the mail stream and return the published records, one per labelled alert."""
    workspace = new_workspace(spark, data)
    producers.stream_mail(workspace, RUN_TIME)
    return published_mail_records(workspace)


def manual_entry_stream(spark: SparkSession, data: Data) -> DataFrame:
    """Run the form response stream and return the published records, one per complete manual entry."""
    workspace = new_workspace(spark, data)
    producers.stream_manual_entries(workspace, RUN_TIME)
    return published_entries(workspace)


def classify_stream(spark: SparkSession, data: Data) -> DataFrame:
    """Run the classifier stream with the latest model and return the classified records."""
    return _run_classifier(new_workspace(spark, data), by_newest_weights).select(
        *MESSAGE_KEY,
        "mailbox_id",
        "record.id",
        "record.description",
        "record.category_ml",
        "record.category"
    )


def classify_hot_reload_stream(spark: SparkSession, data: Data) -> DataFrame:
    """Run the classifier stream, scoring each record with the model version in effect at its timestamp."""
    return _run_classifier(new_workspace(spark, data), by_weights_in_force).select(
        *MESSAGE_KEY,
        "record.id",
        "model_published_at",
        "record.category_ml",
        "record.category"
    )


def word_order_classify_stream(spark: SparkSession, data: Data) -> DataFrame:
    """Train a unigram and bigram model on the ledger, publish it and use it to classify the stream."""
    workspace = new_workspace(spark, data)
    train_with_word_order(workspace)
    return _run_classifier(workspace, by_newest_pairs).select(
        *MESSAGE_KEY,
        "mailbox_id",
        "record.id",
        "record.description",
        "record.category_ml",
        "record.category"
    )


def ledger_writer_stream(spark: SparkSession, data: Data) -> DataFrame:
    """Run the writer stream over all classified records and return the updated ledger."""
    workspace = new_workspace(spark, data)
    _write_backlog(workspace)
    return workspace.read_ledger()


def correction_stream(spark: SparkSession, data: Data) -> DataFrame:
    """Update each record's category from its latest review answer and return the ledger."""
    workspace = new_workspace(spark, data)
    corrections.stream_corrections(workspace)
    return workspace.read_ledger()


def live_dashboard_stream(spark: SparkSession, data: Data) -> DataFrame:
    """Return the monthly totals, maintained incrementally as records are inserted and corrected."""
    workspace = new_workspace(spark, data)
    _write_backlog(workspace, consumers.keeping_totals(workspace))
    return read_totals(workspace).drop("reason")


def first_delivery_stream(spark: SparkSession, data: Data) -> DataFrame:
    """Return the first message and the redelivery count for each transaction id."""
    workspace = new_workspace(spark, data)
    monitors.track_deliveries(workspace, workspace.inputs.stream("txn_topic"))
    return monitors.deliveries_table(workspace).read()


def hourly_requests_stream(spark: SparkSession, data: Data) -> DataFrame:
    """Count requests and failed envelopes per endpoint and hour."""
    workspace = new_workspace(spark, data)
    monitors.count_requests(workspace)
    return monitors.requests_table(workspace).read()


def trigger_match_stream(spark: SparkSession, data: Data) -> DataFrame:
    """Join each classified record to its triggers within ten minutes, keeping unmatched records."""
    workspace = new_workspace(spark, data)
    monitors.match_triggers(workspace, workspace.inputs.stream("classified_topic"))
    return monitors.matches_table(workspace).read()


def mail_to_ledger_flow(spark: SparkSession, data: Data) -> DataFrame:
    """Extract, classify and write transactions from new bank mail, then return the updated ledger."""
    workspace = new_workspace(spark, data)
    flows.mail_to_ledger(workspace, RUN_TIME)
    return workspace.read_ledger()


def forms_to_ledger_flow(spark: SparkSession, data: Data) -> DataFrame:
    """Run the manual entry flow and return the inserted ledger rows with their source response ids."""
    workspace = new_workspace(spark, data)
    flows.forms_to_ledger(workspace, RUN_TIME)
    published = (
        workspace.topic(TRANSACTIONS)
        .read()
        .selectExpr("record_id AS id", "response_id")
    )
    return (
        workspace.read_ledger()
        .join(published, "id")
        .select("response_id", *LEDGER_COLUMNS)
    )


def all_sources_cycle(spark: SparkSession, data: Data) -> DataFrame:
    """Process both backlogs, mail, manual entries and corrections, retrain the model and return the ledger.

    ``row_key`` is the response id for rows inserted by manual entries, and the ledger id otherwise.
    """
    workspace = new_workspace(spark, data)
    flows.full_cycle(workspace, RUN_TIME)
    published = workspace.topic(TRANSACTIONS).read().where("response_id IS NOT NULL")
    entries = never_broadcast(published.selectExpr("record_id AS id", "response_id"))
    ledger_rows = workspace.read_ledger().join(entries, "id", "left")
    return ledger_rows.selectExpr(
        "response_id IS NOT NULL AS from_response",
        "coalesce(response_id, id) AS row_key",
        *LEDGER_COLUMNS[1:]
    )


def _run_classifier(workspace: Workspace, predictor: Predictor) -> DataFrame:
    consumers.classify(workspace, workspace.inputs.stream("txn_topic"), predictor)
    return with_parsed_record(workspace.topic(CLASSIFIED).read())


def _write_backlog(workspace: Workspace, *after_write: AfterWrite) -> None:
    consumers.write_ledger(
        workspace, workspace.inputs.stream("classified_topic"), after_write
    )
