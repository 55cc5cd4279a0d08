"""End-to-end flows that run the producers, classifier and writer in sequence, connected by topics.

Each stage checkpoints its own progress, so an interrupted flow can be resumed by rerunning it.
``link`` is the URL template of a review form, with an ``{id}`` placeholder for its id.
"""

from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from ledgerspark.functions.times import time_literal
from ledgerspark.operators.ordered import number_rows
from ledgerspark.operators.review import DEFAULT_LINK
from ledgerspark.plans.forms import apply_corrections, publish_manual_entries
from ledgerspark.plans.mail import ingest_mail
from ledgerspark.plans.training import retrain_on_ledger
from ledgerspark.schemas import MESSAGE_KEY, POSITION
from ledgerspark.sources.scratch import scratch_scope
from ledgerspark.sources.workspace import CLASSIFIED, TRANSACTIONS, Workspace
from ledgerspark.streaming.consumers import classify, build_review_hooks, write_ledger

_TICK = timedelta(microseconds=1)


def mail_to_ledger(
    workspace: Workspace, run_time: datetime, link: str = DEFAULT_LINK
) -> None:
    """Ingest new bank mail, classify it and write it to the ledger, with a review form and notification per row."""
    ingest_mail(workspace, run_time)
    classify_and_write(workspace, run_time, link)


def forms_to_ledger(
    workspace: Workspace, run_time: datetime, link: str = DEFAULT_LINK
) -> None:
    """Publish manual entries that have a notification, classify them and write the valid ones to the ledger."""
    publish_manual_entries(workspace, run_time)
    classify_and_write(workspace, run_time, link)


def full_cycle(
    workspace: Workspace, run_time: datetime, link: str = DEFAULT_LINK
) -> None:
    """Load all sources into the ledger, apply corrections and publish a model trained on the result.

    Records are applied in this order: the writer's backlog, the classifier's backlog, mail, manual entries.
    """
    max_produced_at = (
        workspace.inputs.read("classified_topic").agg(F.max("produced_at")).first()[0]
    )
    requeue_time = (
        max(run_time, max_produced_at + _TICK) if max_produced_at else run_time
    )
    requeue_backlog(workspace, requeue_time)
    ingest_mail(workspace, run_time, produced_at=requeue_time + _TICK)
    publish_manual_entries(workspace, run_time, produced_at=requeue_time + 2 * _TICK)
    backlog_df = workspace.inputs.stream("classified_topic")
    write_ledger(
        workspace,
        backlog_df,
        build_review_hooks(workspace, link, run_time),
        group="writer-backlog",
    )
    classify_and_write(workspace, run_time, link)
    apply_corrections(workspace)
    retrain_on_ledger(workspace)


def requeue_backlog(workspace: Workspace, produced_at: datetime) -> None:
    """Republish the classifier's backlog to the transactions topic once, in order and with a new timestamp."""
    with scratch_scope(workspace.spark):
        numbered_df, _ = number_rows(
            workspace.inputs.read("txn_topic").distinct(), POSITION.names, "place"
        )
        messages = numbered_df.select(
            concat_ws("/", *MESSAGE_KEY).alias("record_id"),
            col("place").alias("log_offset"),
            time_literal(produced_at).alias("produced_at"),
            "mailbox_id",
            "doc",
        )
        workspace.topic(TRANSACTIONS).publish_new(messages, "backlog")


def classify_and_write(
    workspace: Workspace, run_time: datetime, link: str = DEFAULT_LINK
) -> None:
    """Run the classifier and the ledger writer over all pending messages in the workspace's topics."""
    classify(workspace, workspace.topic(TRANSACTIONS).stream(), may_repeat=False)
    write_ledger(
        workspace,
        workspace.topic(CLASSIFIED).stream(),
        build_review_hooks(workspace, link, run_time),
    )
