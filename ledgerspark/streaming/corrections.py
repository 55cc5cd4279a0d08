"""Streaming job that applies corrections to the ledger as review answers arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.corrections import (
    get_latest_corrections,
    parse_review_responses,
    rows_with_newer_answers,
)
from ledgerspark.sources.scratch import materialize
from ledgerspark.sources.workspace import Workspace
from ledgerspark.streaming.responses import consume_responses


def stream_corrections(
    workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Set each record's category from its latest answer, regardless of the arrival order of answers and forms.

    Each ledger row tracks the last answer applied to it, so stale and duplicate answers are ignored.
    """

    def merge_corrections(responses_df: DataFrame, files_df: DataFrame) -> DataFrame:
        answers_df = materialize(parse_review_responses(responses_df, files_df))
        ledger = workspace.ledger.latest()
        corrections_df = materialize(get_latest_corrections(answers_df))
        ledger.merge(
            materialize(
                rows_with_newer_answers(
                    ledger.candidates(corrections_df), corrections_df
                )
            )
        )
        return answers_df

    return consume_responses(
        workspace,
        "corrections",
        workspace.quarantine("review_responses"),
        merge_corrections,
        interval,
    )
