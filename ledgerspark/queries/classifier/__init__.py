"""Queries for the category models: training data, vocabulary, training, prediction and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ledgerspark.ml import examples, regression, scoring, splits, vocabulary
from ledgerspark.operators import triggers
from ledgerspark.operators.records import IS_VALID, decode_descriptions
from ledgerspark.plans import classifier, training
from ledgerspark.plans.forms import apply_corrections
from ledgerspark.queries.common import (
    Data,
    new_workspace,
    read,
    read_all,
    with_parsed_record,
)
from ledgerspark.schemas import MESSAGE_KEY
from ledgerspark.sources.files import read_training_csv, write_training_csv
from ledgerspark.sources.workspace import TRIGGERS


def training_csv_load(spark: SparkSession, data: Data) -> DataFrame:
    """Load the hand-labelled CSV and return each record's status and, if valid, its training example."""
    return training.load_csv_examples(new_workspace(spark, data)).drop(
        "file_name", "csv_text"
    )


def training_set_from_ledger(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ledger rows usable for training, with their class indices."""
    workspace = new_workspace(spark, data)
    return training.training_set(workspace, workspace.read_ledger())


def training_csv_files_roundtrip(spark: SparkSession, data: Data) -> DataFrame:
    """Export the ledger's training set to CSV, read it back and count the occurrences of each example."""
    workspace = new_workspace(spark, data)
    csv_dir = f"{workspace.output}/training_csv"
    write_training_csv(examples.filter_labelled_rows(workspace.read_ledger()), csv_dir)
    reloaded = examples.filter_labelled_rows(read_training_csv(spark, csv_dir))
    return reloaded.groupBy("description", "category", "class_num").agg(
        count("*").alias("examples")
    )


def stratified_folds(spark: SparkSession, data: Data) -> DataFrame:
    """Assign the labelled examples to five shuffled folds, stratified by category."""
    return splits.stratified_folds(
        _read_examples(spark, data).select("line_id", "class_num")
    )


def split_train_validation_test(spark: SparkSession, data: Data) -> DataFrame:
    """Randomly split the labelled examples into 60% training, 20% validation and 20% test."""
    return splits.holdout_split(
        _read_examples(spark, data).select("line_id", "class_num")
    )


def vocabulary_build(spark: SparkSession, data: Data) -> DataFrame:
    """Build, store and return the vocabulary of ledger descriptions, indexed by descending token frequency."""
    return training.store_vocabulary(new_workspace(spark, data))


def sequence_encode(spark: SparkSession, data: Data) -> DataFrame:
    """Encode each incoming description as a sequence of token ids from the ledger's vocabulary."""
    vocab = vocabulary.build_vocabulary(read(spark, data, "ledger"))
    return vocabulary.encode_sequences(
        _read_incoming_messages(spark, data), vocab, [*MESSAGE_KEY, "id"]
    )


def unknown_token_rate(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of incoming text. A high rate is a signal to retrain."""
    token_counts = vocabulary.count_token_frequencies(read(spark, data, "ledger"))
    return vocabulary.unknown_token_rate(
        _read_incoming_messages(spark, data), token_counts
    )


def predict_category(spark: SparkSession, data: Data) -> DataFrame:
    """Predict the most likely category for each ledger row using the latest published model."""
    ledger, weights = read_all(spark, data, "ledger", "model_weights")
    return scoring.predict(ledger, scoring.get_latest_weights(weights), ["id"]).drop(
        "probabilities"
    )


def trigger_messages(spark: SparkSession, data: Data) -> DataFrame:
    """Publish and return the trigger messages that notify the writer of classified transactions."""
    workspace = new_workspace(spark, data)
    topic = workspace.topic(TRIGGERS)
    predictions = classifier.by_newest_weights(
        workspace, _read_incoming_messages(spark, data)
    )
    topic.publish(triggers.trigger_messages(predictions), "backlog")
    return with_parsed_record(topic.read(), triggers.TRIGGER).selectExpr(
        *MESSAGE_KEY, "record.transaction_id", "record.category", "doc AS trigger_json"
    )


def ledger_reclassify(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ledger after a backfill with the latest model, preserving user-assigned categories."""
    workspace = new_workspace(spark, data)
    classifier.reclassify_ledger(workspace)
    return workspace.read_ledger()


def retrain_and_publish(spark: SparkSession, data: Data) -> DataFrame:
    """Run the retrain job, reload the published model and return its predictions on the training set."""
    workspace = new_workspace(spark, data)
    ledger = workspace.read_ledger()
    weights = workspace.models.weights(training.retrain(workspace, ledger))
    return scoring.predict(
        examples.filter_labelled_rows(ledger), weights, ["id", "category"]
    ).drop("probabilities")


def train_save_predict(spark: SparkSession, data: Data) -> DataFrame:
    """Train on the hand-labelled examples, save and reload the model, and predict categories for the ledger."""
    workspace = new_workspace(spark, data)
    weights = workspace.models.weights(training.train_on_csv(workspace))
    descriptions = (
        workspace.read_ledger()
        .where("description IS NOT NULL")
        .select("id", "description")
    )
    return descriptions.join(
        scoring.predict(descriptions, weights, ["id"]).select("id", "predicted"), "id"
    )


def holdout_train_and_test(spark: SparkSession, data: Data) -> DataFrame:
    """Train and validate on a 60/20/20 split, then compare actual and predicted categories on the test set."""
    return training.holdout_test(new_workspace(spark, data))


def training_epoch_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return training and validation loss and accuracy for each of ten epochs of softmax regression."""
    return regression.epoch_history(_read_examples(spark, data))


def _read_examples(spark: SparkSession, data: Data) -> DataFrame:
    return examples.parse_csv_examples(read(spark, data, "training_lines"))


def _read_incoming_messages(spark: SparkSession, data: Data) -> DataFrame:
    """Read the valid messages from the classifier's input topic, deduplicated by message key."""
    return (
        decode_descriptions(read(spark, data, "txn_topic"))
        .where(IS_VALID)
        .dropDuplicates(list(MESSAGE_KEY))
    )
