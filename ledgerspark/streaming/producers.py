"""Streams that convert incoming mail and form responses into transaction records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.times import time_literal, utc_now
from ledgerspark.operators import extraction, manual_entries
from ledgerspark.operators.mail import filter_by_watched_labels
from ledgerspark.operators.records import encode_records
from ledgerspark.plans.concurrency import run_together
from ledgerspark.plans.forms import publish_entries
from ledgerspark.plans.mail import quarantine_rejects
from ledgerspark.sources.scratch import materialize
from ledgerspark.sources.workspace import TRANSACTIONS, Workspace
from ledgerspark.streaming.responses import consume_responses
from ledgerspark.streaming.runner import run_stream, deduplicate_stream


def stream_mail(
    workspace: Workspace, run_time: datetime | None = None, interval: str | None = None
) -> StreamingQuery:
    """Publish the transaction in each labelled email once, and quarantine each rejected email once.

    Records are timestamped with ``run_time``, defaulting to the processing time of their micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_time = run_time or utc_now()
        labelled_df = filter_by_watched_labels(
            materialize(batch_df), workspace.inputs.read("mailboxes")
        )
        records_df = encode_records(
            extraction.build_transactions(labelled_df, batch_time),
            time_literal(batch_time),
        )
        run_together(
            workspace.spark,
            lambda: workspace.topic(TRANSACTIONS).publish(records_df, batch_name),
            lambda: quarantine_rejects(workspace, labelled_df),
        )

    parsed_df = extraction.parse_mail(
        workspace.inputs.stream("mail_messages"), keep=["label_ids"]
    )
    deduplicated_df = deduplicate_stream(
        parsed_df.where(col("kind") != extraction.OTHER), ["message_id"]
    )
    return run_stream(
        deduplicated_df, workspace.checkpoint("mail"), process_batch, interval
    )


def stream_manual_entries(
    workspace: Workspace, run_time: datetime | None = None, interval: str | None = None
) -> StreamingQuery:
    """Publish every entry form response once, so none is lost when responses arrive in quick succession."""

    def publish_responses(responses_df: DataFrame, files_df: DataFrame) -> DataFrame:
        entries_df = materialize(
            manual_entries.parse_entries(
                manual_entries.with_form_metadata(responses_df, files_df)
            )
        )
        publish_entries(
            workspace,
            entries_df.where(manual_entries.IS_ENTRY_FORM),
            run_time or utc_now(),
        )
        is_unknown_or_entry_form = (
            f"mailbox_id IS NULL OR {manual_entries.IS_ENTRY_FORM}"
        )
        return entries_df.withColumn(
            "reason", expr(f"if({is_unknown_or_entry_form}, reason, NULL)")
        )

    return consume_responses(
        workspace,
        "manual_entries",
        workspace.quarantine("entry_responses"),
        publish_responses,
        interval,
    )
