"""Jobs that write topic messages to the ledger and export the ledger to a topic."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerspark.functions.times import time_literal
from ledgerspark.operators import dashboards, review
from ledgerspark.operators.joins import build_key_prefilter
from ledgerspark.operators.ledger import (
    BY_SOURCE,
    WritePolicy,
    message_outcomes,
    row_changes,
)
from ledgerspark.operators.records import (
    decode_records,
    encode_records,
    invalid_messages,
    nullify_valid_documents,
)
from ledgerspark.plans.concurrency import committing_after
from ledgerspark.plans.forms import add_to_catalogue
from ledgerspark.plans.sums import refresh_aggregates
from ledgerspark.sources.inputs import repartition_if_small
from ledgerspark.sources.scratch import materialize, scratch_scope
from ledgerspark.sources.tables import DELETED, KeyedTable, TableVersion
from ledgerspark.sources.workspace import Workspace

LOG = logging.getLogger(__name__)
LEDGER_EXPORT = "ledger_export"


@dataclass(frozen=True)
class LedgerWrite:
    """A staged write: one batch's decoded ``records`` and their ``changes`` to the ``base`` ledger version."""

    records: DataFrame
    policy: WritePolicy
    base: TableVersion
    changes: DataFrame


AfterWrite = Callable[[TableVersion, DataFrame], None]


def write_messages(
    workspace: Workspace,
    messages: DataFrame,
    policy: WritePolicy = BY_SOURCE,
    *,
    outcomes: bool = False,
    reviews: bool = False,
    after_write: Sequence[AfterWrite] = (),
) -> None:
    """Apply topic messages to the ledger and quarantine the invalid ones.

    Set ``outcomes`` to record each message's outcome, and ``reviews`` to queue rows inserted from mail for review.
    The ledger commits last, so retries are idempotent. After a failure before the commit, a retry computes the
    same changes and writes the same side outputs under the same keys; after the commit, it finds no changes.
    Each ``after_write`` hook is called with the new ledger version and the changes that produced it.
    """
    with staged_write(workspace, messages, policy, keep_documents=reviews) as staged:
        side_writes = [lambda: quarantine_invalid(workspace, staged.records)]
        if outcomes:
            side_writes.append(lambda: record_outcomes(workspace, staged))
        if reviews:
            side_writes.append(lambda: queue_reviews(workspace, staged))
        with committing_after(workspace.spark, *side_writes):
            new_version = staged.base.merge(staged.changes)
        for hook in after_write:
            hook(new_version, staged.changes)


@contextmanager
def staged_write(
    workspace: Workspace,
    messages: DataFrame,
    policy: WritePolicy = BY_SOURCE,
    keep_documents: bool = False,
) -> Iterator[LedgerWrite]:
    """Compute the changes that messages would make to the latest ledger version, without committing them.

    Set ``keep_documents`` when building review requests, which quote the original records verbatim.
    """
    with scratch_scope(workspace.spark):
        decoded = decode_records(messages)
        records = materialize(
            decoded if keep_documents else nullify_valid_documents(decoded)
        )
        base = workspace.ledger.latest()
        candidate_rows = base.candidates(records.where("id IS NOT NULL"))
        yield LedgerWrite(
            records,
            policy,
            base,
            materialize(row_changes(candidate_rows, records, policy)),
        )


def quarantine_invalid(workspace: Workspace, records: DataFrame) -> None:
    """Append the invalid messages in ``records`` to the quarantine table, deduplicating redeliveries."""
    workspace.quarantine("writer").append_new(invalid_messages(records))


def record_outcomes(workspace: Workspace, staged: LedgerWrite) -> None:
    """Upsert each message's write outcome into the outcomes table."""
    workspace.outcomes.latest().merge(
        message_outcomes(staged.records, staged.changes, staged.policy)
    )


def queue_reviews(workspace: Workspace, staged: LedgerWrite) -> None:
    """Upsert a review request for each row inserted from mail.

    The request is deleted if a late-arriving user record turns out to be the earliest record for that row.
    """
    requests = review.review_candidates(
        repartition_if_small(staged.changes, like=staged.changes)
    ).where("wanted OR replaces")
    workspace.reviews.latest().merge(requests.withColumn(DELETED, ~col("wanted")))


def open_review_forms(
    workspace: Workspace, requests: DataFrame, run_time: datetime
) -> None:
    """Add a form to the catalogue for each review request, unless one was already created."""
    add_to_catalogue(workspace, review.review_form_files(requests, run_time))


def post_notices(workspace: Workspace, requests: DataFrame, link_template: str) -> None:
    """Append a notice to the outbox for each review request that does not already have one."""
    mailboxes = workspace.inputs.read("mailboxes").where(
        build_key_prefilter(requests.select("mailbox_id"))
    )
    workspace.outbox.append_new(
        review.review_notices(requests, mailboxes, link_template)
    )


def report_outcomes(workspace: Workspace) -> dict[str, int]:
    """Log and return message counts by outcome status."""
    counts = dict(workspace.outcomes.read().groupBy("status").count().collect())
    LOG.info("messages by outcome: %s", counts)
    return counts


def read_totals(workspace: Workspace) -> DataFrame:
    """Read the stored monthly totals in the output format of ``dashboards.monthly_totals``."""
    return dashboards.finalize_monthly_totals(_monthly_sums(workspace).read())


def refresh_totals(
    workspace: Workspace, ledger: TableVersion, changes: DataFrame | None = None
) -> None:
    """Refresh the stored monthly totals to a ledger version, incrementally if its ``changes`` are provided."""
    refresh_aggregates(
        _monthly_sums(workspace), dashboards.monthly_sums, ledger, changes
    )


def _monthly_sums(workspace: Workspace) -> KeyedTable:
    return workspace.table(
        "monthly_totals", dashboards.MONTHLY_SUMS_SCHEMA, dashboards.TOTALS_KEY
    )


def export_ledger(
    workspace: Workspace, run_time: datetime, topic: str = LEDGER_EXPORT
) -> None:
    """Publish every ledger row as a JSON record with all ten keys, so that it can be replayed."""
    ledger = workspace.ledger.latest()
    workspace.topic(topic).publish(
        encode_records(ledger.rows(), time_literal(run_time)), f"ledger-{ledger.number}"
    )
