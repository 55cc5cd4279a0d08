"""Streaming topic consumers: the classifier, the ledger writer and its post-write hooks.

A ``group`` identifies a consumer's checkpoint. Each topic that a job reads needs its own group.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.times import utc_now
from ledgerspark.operators.records import offset_ranges, decode_descriptions
from ledgerspark.plans.classifier import Predictor, by_newest_weights, classify_messages
from ledgerspark.plans.concurrency import committing_after
from ledgerspark.plans.training import retrain_on_ledger
from ledgerspark.plans.writer import (
    AfterWrite,
    open_review_forms,
    post_notices,
    refresh_totals,
    write_messages,
)
from ledgerspark.schemas import LONG, MESSAGE_KEY, TOPIC, struct
from ledgerspark.sources.folders import Folder
from ledgerspark.sources.scratch import materialize
from ledgerspark.sources.workspace import Workspace
from ledgerspark.streaming.runner import run_stream

START_POSITIONS = ("earliest", "latest")


def classify(
    workspace: Workspace,
    messages: DataFrame,
    predictor: Predictor = by_newest_weights,
    *,
    may_repeat: bool = True,
    group: str = "classifier",
    interval: str | None = None,
) -> StreamingQuery:
    """Predict a category once for each message in a topic stream and publish the classified record.

    Set ``may_repeat`` if the stream can contain duplicates, as an exported backlog does. The keys of processed
    messages are then stored in a table for deduplication. A workspace's own transactions topic has no duplicates.
    """
    processed_keys = workspace.table(
        f"passed_on/{group}", struct(**dict.fromkeys(MESSAGE_KEY, LONG)), MESSAGE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        snapshot = processed_keys.latest()
        new_df = materialize(
            decode_descriptions(
                snapshot.absent(batch_df).distinct() if may_repeat else batch_df
            )
        )
        with committing_after(
            workspace.spark,
            lambda: classify_messages(workspace, new_df, batch_name, predictor),
        ):
            if may_repeat:
                snapshot.insert(new_df)

    return run_stream(messages, workspace.checkpoint(group), process_batch, interval)


def write_ledger(
    workspace: Workspace,
    messages: DataFrame,
    after_write: Sequence[AfterWrite] = (),
    *,
    group: str = "writer",
    interval: str | None = None,
) -> StreamingQuery:
    """Write a topic stream to the ledger, recording outcomes and queueing new mail rows for review.

    The stream is stateless. Duplicates, replays and late messages are resolved using the ledger's lineage.
    """

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        write_messages(
            workspace, batch_df, outcomes=True, reviews=True, after_write=after_write
        )

    return run_stream(messages, workspace.checkpoint(group), process_batch, interval)


def build_review_hooks(
    workspace: Workspace, link: str, run_time: datetime | None = None
) -> list[AfterWrite]:
    """Build hooks that create a review form for each new mail row, then post a notification with its ``link``.

    The hooks look up stored review requests by the batch's record ids, so a replay completes any partial work.
    Both hooks share one cached lookup.
    """

    @lru_cache(maxsize=1)
    def get_review_requests(changes_df: DataFrame) -> DataFrame:
        return materialize(workspace.reviews.latest().rows_of(changes_df))

    return [
        lambda _, changes_df: open_review_forms(
            workspace, get_review_requests(changes_df), run_time or utc_now()
        ),
        lambda _, changes_df: post_notices(
            workspace, get_review_requests(changes_df), link
        ),
    ]


def keeping_totals(workspace: Workspace) -> AfterWrite:
    """Refresh the stored monthly totals from the ledger and return a hook that keeps them up to date."""
    refresh_totals(workspace, workspace.ledger.latest())
    return partial(refresh_totals, workspace)


def retraining(workspace: Workspace) -> AfterWrite:
    """Sync the model with the ledger and return a hook that retrains when a training row changes.

    The initial sync recovers from an interruption between the ledger write and the model write.
    """
    retrain_on_ledger(workspace)
    return partial(retrain_on_ledger, workspace)


def drain(
    workspace: Workspace, messages: DataFrame, group: str, start: str = "earliest"
) -> DataFrame:
    """Append a consumer group's unconsumed messages from a topic stream to the group's log, then stop.

    ``start`` sets the starting position of a new group: "latest" skips the messages already in the topic.
    Returns the count and offset range of this run's distinct messages for each partition.
    """
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
    checkpoint_path = workspace.checkpoint(f"groups/{group}")
    skip_existing = (
        start == "latest" and not Folder(workspace.spark, checkpoint_path).names()
    )
    consumed_log = workspace.log(f"consumed/{group}", TOPIC)
    batch_names = []

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not skip_existing:
            consumed_log.append(batch_df, batch_name)
            batch_names.append(batch_name)

    run_stream(messages, checkpoint_path, process_batch)
    return offset_ranges(consumed_log.read(batch_names))
