"""Jobs that prepare examples, train the token weights and publish them."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from ledgerspark.domain import CATEGORIES
from ledgerspark.functions.text import tokens_and_pairs, uuid5
from ledgerspark.ml import evaluation, examples, splits, training
from ledgerspark.ml.vocabulary import build_vocabulary
from ledgerspark.plans.concurrency import run_together
from ledgerspark.plans.sums import refresh_aggregates, format_version_name
from ledgerspark.sources.files import read_csv_records
from ledgerspark.sources.models import ModelStore
from ledgerspark.sources.scratch import materialize, scratch_scope
from ledgerspark.sources.tables import TableVersion
from ledgerspark.sources.workspace import Workspace

LOG = logging.getLogger(__name__)

_CHANGES_TRAINING_ROW = f"""
    if(description IS NOT NULL AND category IN {CATEGORIES}, array(description, category), NULL)
    IS DISTINCT FROM
    if(before.description IS NOT NULL AND before.category IN {CATEGORIES},
       array(before.description, before.category), NULL)"""


def load_csv_examples(workspace: Workspace) -> DataFrame:
    """Store valid CSV examples and quarantine invalid records. Returns all records with their validation status."""
    validated_df = materialize(
        examples.validate_csv_records(workspace.inputs.read("training_lines"))
    )
    invalid_df = validated_df.where("status NOT IN ('ok', 'header')").select(
        "line_id", "file_name", "csv_text", "status"
    )
    run_together(
        workspace.spark,
        lambda: workspace.store(
            "training_examples",
            examples.filter_valid_examples(validated_df),
            ["line_id"],
        ),
        lambda: workspace.quarantine("training_lines").append_new(invalid_df),
    )
    return validated_df


def import_csv_files(workspace: Workspace, folder: str) -> None:
    """Import new records from a folder of hand-labelled CSV files, and quarantine the invalid ones.

    A record's id is derived from its file, line number and text, so re-importing a file adds only
    new records and existing examples keep their ids.
    """
    with scratch_scope(workspace.spark):
        snapshot = workspace.imported_records.latest()
        id_columns = {
            "record_id": uuid5(concat_ws("\n", "file", "line_number", "csv_text")),
            "import_number": lit(snapshot.number + 1),
        }
        records = read_csv_records(workspace.spark, folder).withColumns(id_columns)
        validated_df = materialize(examples.validate_csv_records(records))
        run_together(
            workspace.spark,
            lambda: snapshot.insert(snapshot.absent(validated_df)),
            lambda: workspace.quarantine("csv_files").append_new(
                validated_df.where("status NOT IN ('ok', 'header')")
            ),
        )


def read_labelled_examples(workspace: Workspace) -> DataFrame:
    """Return the valid examples from the input CSV records and all imported files.

    Splits and scores are keyed by ``line_id``. For imported examples, it is a negative hash of the record id.
    """
    line_id = bitwise_not(shiftrightunsigned(xxhash64("record_id"), 1))
    imported_df = examples.filter_valid_examples(
        workspace.imported_records.read().withColumn("line_id", line_id)
    )
    return examples.parse_csv_examples(workspace.inputs.read("training_lines")).union(
        imported_df
    )


def training_set(
    workspace: Workspace,
    table: DataFrame,
    description_column: str = "description",
    category_column: str = "category",
) -> DataFrame:
    """Return the labelled rows of a table and quarantine the rest. The table must have an ``id`` column."""
    validated_df = examples.validate_labels(table, description_column, category_column)
    invalid_df = validated_df.where("reason IS NOT NULL").select(
        [col(name).cast("string") for name in validated_df.columns]
    )
    workspace.quarantine("training_rows").append_new(invalid_df)
    return examples.filter_labelled_rows(validated_df.drop("reason"))


def retrain(
    workspace: Workspace,
    table: DataFrame,
    description_column: str = "description",
    category_column: str = "category",
    *,
    seed: int = 0,
    models: ModelStore | None = None,
    source: str = "table",
) -> datetime:
    """Train on all labelled rows of a table and publish the model. Returns the new version.

    It is published to ``models``, by default the workspace's store, where a running classifier picks it up.
    """
    training_df = training_set(workspace, table, description_column, category_column)
    return (models or workspace.models).publish(training.fit(training_df, seed), source)


def retrain_on_ledger(
    workspace: Workspace,
    ledger: TableVersion | None = None,
    changes: DataFrame | None = None,
) -> None:
    """Publish a model trained on a ledger version (default: latest), unless the latest model already covers it.

    Token votes are persisted, so only rows changed since the last run are read. If this version's ``changes``
    are given, nothing is published when they are the only unprocessed changes and affect no training row.
    """

    def compute_token_votes(df: DataFrame) -> DataFrame:
        return training.token_votes(examples.filter_labelled_rows(df))

    ledger = ledger or workspace.ledger.latest()
    votes_table = workspace.table("token_votes", training.TOKEN_VOTES, ["token"])
    source = format_version_name(ledger.number)
    has_all_changes = (
        changes is not None
        and votes_table.latest().batch == format_version_name(ledger.number - 1)
    )
    with scratch_scope(workspace.spark):
        snapshot = refresh_aggregates(
            votes_table,
            compute_token_votes,
            ledger,
            changes,
            on_new_rows=partial(training_set, workspace),
        )
    training_data_unchanged = (
        has_all_changes and changes.where(_CHANGES_TRAINING_ROW).isEmpty()
    )
    if not training_data_unchanged and workspace.models.newest_source() != source:
        workspace.models.publish(training.weights_from(snapshot.rows()), source)


def train_on_csv(
    workspace: Workspace, seed: int = 0, models: ModelStore | None = None
) -> datetime:
    """Train on all hand-labelled examples and publish the model. Returns the new version."""
    return (models or workspace.models).publish(
        training.fit(read_labelled_examples(workspace), seed)
    )


def import_and_train(
    workspace: Workspace, folder: str, seed: int = 0, models: ModelStore | None = None
) -> datetime:
    """Import a folder of CSV files, then train on both new and existing examples. Returns the new version."""
    import_csv_files(workspace, folder)
    return train_on_csv(workspace, seed, models)


def train_with_word_order(workspace: Workspace, seed: int = 0) -> datetime:
    """Train a unigram and bigram model on the ledger and publish it. Returns the new version."""
    training_df = training_set(workspace, workspace.read_ledger())
    return workspace.pair_models.publish(
        training.fit(training_df, seed, tokens_and_pairs), "ledger"
    )


def store_vocabulary(workspace: Workspace) -> DataFrame:
    """Assign ids to the tokens in the ledger's descriptions, and return the stored vocabulary table."""
    return workspace.store(
        "vocabulary", build_vocabulary(workspace.read_ledger()), ["token_id"]
    )


def holdout_test(workspace: Workspace, seed: int = 1) -> DataFrame:
    """Evaluate on a 60/20/20 train/validation/test split of the hand-labelled examples. Returns test predictions."""
    split_df = splits.holdout_split(read_labelled_examples(workspace), seed)
    return holdout_report(workspace, split_df, evaluation.holdout_predictions(split_df))


def holdout_report(
    workspace: Workspace, split_df: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Store and log the validation and test metrics. Returns the test examples with their predictions."""
    predictions = materialize(predictions)
    metrics = predictions.groupBy("split_name").agg(*evaluation.quality())
    metrics_by_split = {
        row.split_name: row
        for row in workspace.store("holdout_quality", metrics, ["split_name"]).collect()
    }
    for name, row in metrics_by_split.items():
        LOG.info(
            "%s: accuracy %.4f and loss %.4f on %d examples",
            name,
            row.accuracy,
            row.loss,
            row.examples,
        )
    test_metrics = metrics_by_split.get(splits.TEST)
    descriptions = splits.filter_by_split(split_df, splits.TEST).select(
        "line_id", "description"
    )
    return descriptions.join(
        splits.filter_by_split(predictions, splits.TEST), "line_id"
    ).select(
        "line_id",
        "description",
        expr("category AS actual_category"),
        expr("predicted AS predicted_category"),
        expr("probabilities[class_num] AS actual_probability"),
        lit(test_metrics.accuracy if test_metrics else None)
        .cast("double")
        .alias("test_accuracy"),
        lit(test_metrics.loss if test_metrics else None)
        .cast("double")
        .alias("test_loss"),
    )
