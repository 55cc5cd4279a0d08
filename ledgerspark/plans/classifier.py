"""Jobs that apply the published model."""

from bisect import bisect_right
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerspark.functions.documents import set_json_fields
from ledgerspark.functions.text import tokens_and_pairs
from ledgerspark.functions.times import time_literal
from ledgerspark.ml import scoring
from ledgerspark.operators.records import IS_VALID, invalid_messages
from ledgerspark.operators.triggers import trigger_messages
from ledgerspark.plans.concurrency import committing_after
from ledgerspark.schemas import MESSAGE_KEY
from ledgerspark.sources.scratch import scratch_scope
from ledgerspark.sources.workspace import CLASSIFIED, TRIGGERS, Workspace

# Takes distinct valid messages from ``records.decode_descriptions``. Returns each of them
# with its ``category_ml`` and the ``model_published_at`` of the version that predicted it.
Predictor = Callable[[Workspace, DataFrame], DataFrame]


def by_newest_weights(workspace: Workspace, messages: DataFrame) -> DataFrame:
    """``Predictor`` that uses the latest token weights."""
    return _predict_with_weights(
        workspace, messages, _list_model_versions(workspace)[-1:]
    )


def by_weights_in_force(workspace: Workspace, messages: DataFrame) -> DataFrame:
    """``Predictor`` that uses the weights as of each message's timestamp, so replays are deterministic."""
    versions = _list_model_versions(workspace)
    min_produced_at = messages.agg(F.min("produced_at")).first()[0] or versions[-1]
    start_index = max(bisect_right(versions, min_produced_at) - 1, 0)
    return _predict_with_weights(workspace, messages, versions[start_index:])


def by_newest_pairs(workspace: Workspace, messages: DataFrame) -> DataFrame:
    """``Predictor`` that uses the latest unigram and bigram model, which captures word order."""
    version = workspace.pair_models.newest()
    predictions = scoring.with_predictions(
        messages, workspace.pair_models.weights(version), features=tokens_and_pairs
    )
    versioned_df = predictions.withColumn("model_published_at", time_literal(version))
    return versioned_df.withColumnRenamed("predicted", "category_ml")


def _list_model_versions(workspace: Workspace) -> list[datetime]:
    versions = workspace.published_versions()
    if not versions:
        raise LookupError("no model version has been published")
    return versions


def _predict_with_weights(
    workspace: Workspace, messages: DataFrame, versions: list[datetime]
) -> DataFrame:
    versioned_df = messages.withColumn(
        "published_at", scoring.version_as_of(versions, col("produced_at"))
    )
    predictions = scoring.with_predictions(
        versioned_df, workspace.published_weights(versions[0]), ["published_at"]
    )
    return predictions.withColumnsRenamed(
        {"published_at": "model_published_at", "predicted": "category_ml"}
    )


def classify_messages(
    workspace: Workspace,
    messages: DataFrame,
    batch: str,
    predictor: Predictor = by_newest_weights,
) -> None:
    """Publish one batch of distinct messages with their predictions, followed by their triggers.

    Model versions are looked up for every batch, so a version is used as soon as it is published.
    """
    with scratch_scope(workspace.spark):
        scored_df = predictor(workspace, messages.where(IS_VALID))
        prediction = col("category_ml")
        category = scoring.coalesce_category(col("category"), prediction)
        records = scored_df.select(
            *MESSAGE_KEY,
            "produced_at",
            "mailbox_id",
            set_json_fields(
                col("doc"), category=category, category_ml=prediction
            ).alias("doc"),
            col("id").alias("record_id"),
            "model_published_at",
        )
        with committing_after(
            workspace.spark,
            lambda: workspace.topic(CLASSIFIED).publish(records, batch),
            lambda: workspace.quarantine("classifier").append_new(
                invalid_messages(messages)
            ),
        ):
            workspace.topic(TRIGGERS).publish(trigger_messages(scored_df), batch)


def reclassify_ledger(workspace: Workspace) -> None:
    """Backfill the ledger with the latest model's predictions, preserving user-assigned categories."""
    ledger = workspace.ledger.latest()
    weights = workspace.published_weights(_list_model_versions(workspace)[-1])
    with scratch_scope(workspace.spark):
        ledger.replace(scoring.reclassified_rows(ledger.rows(), weights))
