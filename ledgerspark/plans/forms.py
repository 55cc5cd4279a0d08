"""Jobs that process form submission notifications."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from ledgerspark.domain import ENDPOINT_CORRECTION, ENDPOINT_MANUAL, UNKNOWN_FORM
from ledgerspark.functions.times import time_literal
from ledgerspark.operators import corrections, manual_entries
from ledgerspark.operators.envelopes import get_invalid_envelopes, decode_envelopes
from ledgerspark.operators.joins import distinct_semi_join
from ledgerspark.operators.records import encode_records
from ledgerspark.plans.concurrency import committing_after, run_together
from ledgerspark.schemas import RETIRED_FORMS
from ledgerspark.sources.scratch import materialize, scratch_scope
from ledgerspark.sources.tables import DELETED, KeyedTable, TableVersion
from ledgerspark.sources.workspace import TRANSACTIONS, Workspace


def check_envelopes(workspace: Workspace, endpoint: str | None = None) -> DataFrame:
    """Decode the envelopes of one or all endpoints, and quarantine those whose status is not "ok"."""
    decoded_df = _decoded_envelopes(workspace, endpoint)
    _quarantine_envelopes(workspace, decoded_df)
    return decoded_df


@contextmanager
def _notifications(workspace: Workspace, endpoint: str) -> Iterator[DataFrame]:
    """Yield an endpoint's valid envelopes while quarantining the invalid ones concurrently."""
    with scratch_scope(workspace.spark):
        decoded_df = _decoded_envelopes(workspace, endpoint)
        with committing_after(
            workspace.spark, lambda: _quarantine_envelopes(workspace, decoded_df)
        ):
            yield decoded_df.where("status = 'ok'")


def _decoded_envelopes(workspace: Workspace, endpoint: str | None) -> DataFrame:
    envelopes = workspace.inputs.read("push_envelopes")
    if endpoint:
        envelopes = envelopes.where(col("endpoint") == endpoint)
    return materialize(
        decode_envelopes(envelopes).withColumn(
            "body", expr("if(status = 'ok', NULL, body)")
        )
    )


def _quarantine_envelopes(workspace: Workspace, decoded_df: DataFrame) -> None:
    workspace.quarantine("envelopes").append_new(get_invalid_envelopes(decoded_df))


def add_to_catalogue(workspace: Workspace, files: DataFrame) -> None:
    """Append the files that are not yet in the catalogue, excluding retired forms."""
    workspace.catalogue.append_new(workspace.unretired(files))


def current_catalogue(workspace: Workspace) -> TableVersion:
    """Return the latest catalogue version, after adding input files that arrived since it was first written."""
    if workspace.catalogue.latest().number:
        add_to_catalogue(workspace, workspace.inputs.read("drive_files"))
    return workspace.catalogue.latest()


def publish_manual_entries(
    workspace: Workspace, run_time: datetime, produced_at: datetime | None = None
) -> None:
    """For each notification, publish its form's latest response at that time as a transaction.

    A response whose form has not arrived yet is quarantined, then published by the first run that has the form.
    """
    with _notifications(workspace, ENDPOINT_MANUAL) as notifications:
        responses = workspace.inputs.read("form_responses")
        selection_counts = manual_entries.count_response_selections(
            notifications, responses
        )
        selected_df = distinct_semi_join(responses, selection_counts, ["response_id"])
        enriched_df = manual_entries.with_form_metadata(
            selected_df, current_catalogue(workspace).rows()
        )
        entries = materialize(manual_entries.parse_entries(enriched_df))
        run_together(
            workspace.spark,
            lambda: publish_entries(workspace, entries, run_time, produced_at),
            lambda: update_response_quarantine(
                workspace.quarantine("entry_responses"), entries
            ),
        )


def publish_entries(
    workspace: Workspace,
    entries: DataFrame,
    run_time: datetime,
    produced_at: datetime | None = None,
) -> None:
    """Publish the valid entries with their response ids.

    No entry is published twice, even across jobs, as that would overwrite any correction made in between.
    """
    transactions = manual_entries.entry_transactions(entries, run_time)
    records = encode_records(
        transactions, time_literal(produced_at or run_time), keep=["response_id"]
    )
    workspace.topic(TRANSACTIONS).publish_new(records, "manual")


def update_response_quarantine(quarantine: KeyedTable, validated_df: DataFrame) -> None:
    """Quarantine responses that have a rejection ``reason``, and release those no longer waiting for their form."""
    snapshot = quarantine.latest()
    previous_reasons = snapshot.candidates(validated_df).selectExpr(
        "response_id", "reason AS earlier"
    )
    changed_df = validated_df.join(previous_reasons, "response_id", "left").where(
        f"reason IS DISTINCT FROM earlier AND (reason IS NOT NULL OR earlier = '{UNKNOWN_FORM}')"
    )
    snapshot.merge(changed_df.withColumn(DELETED, isnull("reason")))


def apply_corrections(workspace: Workspace) -> None:
    """Patch the ledger from the latest response to each notified review form, then retire those forms.

    The ledger commits first, so a form left in the catalogue by an interrupted run is simply reprocessed.
    """
    with _notifications(workspace, ENDPOINT_CORRECTION) as notifications:
        ledger = workspace.ledger.latest()
        catalogue = current_catalogue(workspace)
        patches = corrections.build_form_patches(
            catalogue.rows(), workspace.inputs.read("form_responses")
        )
        notified_df = materialize(
            corrections.get_notified_patches(notifications, patches)
        )
        valid_forms = notified_df.where("status = 'ok'").select(RETIRED_FORMS.names)
        retired_table = workspace.retired_forms
        candidates = ledger.candidates(valid_forms.selectExpr("record_id AS id"))
        changes = materialize(
            corrections.build_corrected_rows(
                candidates, corrections.merge_notified_corrections(notified_df)
            )
        )
        invalid_forms = retired_table.latest().absent(
            notified_df.where("status != 'ok'")
        )
        with committing_after(
            workspace.spark,
            lambda: ledger.merge(changes),
            lambda: retired_table.append_new(valid_forms),
            lambda: workspace.quarantine("review_forms").append_new(invalid_forms),
        ):
            catalogue.delete(valid_forms.selectExpr("form_id AS file_id"))
