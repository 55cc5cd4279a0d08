"""Streaming consumer for forms and their responses, which may arrive in either order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.domain import UNKNOWN_FORM
from ledgerspark.plans.forms import add_to_catalogue, update_response_quarantine
from ledgerspark.schemas import FORM_RESPONSES
from ledgerspark.sources.scratch import materialize, scratch_scope
from ledgerspark.sources.tables import KeyedTable
from ledgerspark.sources.workspace import Workspace
from ledgerspark.streaming.runner import run_stream

# Takes deduplicated responses and the catalogue entries of their forms, and processes the valid responses.
# Must be idempotent. Returns every response, with a ``reason`` on those that should be quarantined.
ResponseHandler = Callable[[DataFrame, DataFrame], DataFrame]


def consume_responses(
    workspace: Workspace,
    group: str,
    quarantine: KeyedTable,
    handler: ResponseHandler,
    interval: str | None,
) -> StreamingQuery:
    """Add incoming forms to the catalogue and process each response as soon as its form is available.

    Until then, the response is held in ``quarantine``. The stream itself is stateless.
    """

    def read_pending_responses() -> DataFrame:
        return quarantine.read().where(col("reason") == UNKNOWN_FORM)

    def lookup_forms(responses_df: DataFrame) -> DataFrame:
        return workspace.catalogue.latest().candidates(
            responses_df.selectExpr("form_id AS file_id")
        )

    def get_retryable_responses(files_df: DataFrame) -> DataFrame:
        matched_df = read_pending_responses().join(
            files_df.selectExpr("file_id AS form_id"), "form_id", "left_semi"
        )
        return matched_df.select(FORM_RESPONSES.names)

    def process_responses(responses_df: DataFrame) -> None:
        deduplicated_df = materialize(responses_df.distinct())
        if not deduplicated_df.isEmpty():
            update_response_quarantine(
                quarantine, handler(deduplicated_df, lookup_forms(deduplicated_df))
            )

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        files_df, responses_df = (
            batch_df.where(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in batch_df.columns
        )
        if not files_df.isEmpty():
            add_to_catalogue(workspace, files_df)
            responses_df = responses_df.union(get_retryable_responses(files_df))
        process_responses(responses_df)

    # Other jobs may have added forms while this one was not running.
    if quarantine.latest().number:
        with scratch_scope(workspace.spark):
            process_responses(
                get_retryable_responses(lookup_forms(read_pending_responses()))
            )
    form_stream_df, response_stream_df = (
        workspace.inputs.stream(table).select(struct("*").alias(table))
        for table in ("drive_files", "form_responses")
    )
    stream_df = form_stream_df.unionByName(response_stream_df, allowMissingColumns=True)
    return run_stream(stream_df, workspace.checkpoint(group), process_batch, interval)
