"""Queries for notifications, forms, manual entries and corrections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.domain import ENDPOINT_MANUAL, FORM_TYPE
from ledgerspark.operators import corrections, forms, manual_entries
from ledgerspark.operators.envelopes import decode_envelopes
from ledgerspark.plans import forms as jobs
from ledgerspark.queries.common import (
    RUN_TIME,
    Data,
    new_workspace,
    published_entries,
    read,
    read_all,
)


def envelope_decode(spark: SparkSession, data: Data) -> DataFrame:
    """Decode each push notification and return its status and its form id or payload."""
    decoded = jobs.check_envelopes(new_workspace(spark, data))
    return decoded.select("request_id", "endpoint", "status", "form_id", "data_text")


def file_catalog_filter(spark: SparkSession, data: Data) -> DataFrame:
    """Filter the file catalogue by type, name and age to find older manual entry forms."""
    files = read(spark, data, "drive_files")
    return forms.search_files(
        files, FORM_TYPE, "Log a transaction", datetime(2024, 5, 14)
    )


def form_latest_response(spark: SparkSession, data: Data) -> DataFrame:
    """Return the latest response and the response count for each form."""
    return forms.latest_responses(read(spark, data, "form_responses"))


def form_answers_flat(spark: SparkSession, data: Data) -> DataFrame:
    """Flatten answers to one row per response and question, for arbitrary question ids."""
    return forms.flatten_answers(read(spark, data, "form_responses"))


def manual_entry_run(spark: SparkSession, data: Data) -> DataFrame:
    """Run the manual entry job and return the published records."""
    workspace = new_workspace(spark, data)
    jobs.publish_manual_entries(workspace, RUN_TIME)
    return published_entries(workspace)


def manual_entry_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Report which manual entries reach the ledger and why the others are dropped."""
    envelopes, files, responses = read_all(
        spark, data, "push_envelopes", "drive_files", "form_responses"
    )
    notifications = decode_envelopes(
        envelopes.where(col("endpoint") == ENDPOINT_MANUAL)
    ).where("status = 'ok'")
    return manual_entries.audit_entries(
        manual_entries.count_response_selections(notifications, responses),
        files,
        responses,
    )


def correction_patches(spark: SparkSession, data: Data) -> DataFrame:
    """Return the category patch from each review form's latest response, or the reason there is none."""
    patches = corrections.build_form_patches(
        *read_all(spark, data, "drive_files", "form_responses")
    )
    return patches.select("form_id", "record_id", "response_id", "category", "status")


def correction_run(spark: SparkSession, data: Data) -> DataFrame:
    """Run the correction job and return the updated ledger."""
    workspace = new_workspace(spark, data)
    jobs.apply_corrections(workspace)
    return workspace.read_ledger()


def review_backlog(spark: SparkSession, data: Data) -> DataFrame:
    """Report each owner's open, answered and invalid review forms, and how often answers override the model."""
    files, responses, ledger = read_all(
        spark, data, "drive_files", "form_responses", "ledger"
    )
    return corrections.summarize_review_backlog(
        corrections.build_form_patches(files, responses), ledger
    )
