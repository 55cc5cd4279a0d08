"""Tests for softmax regression training, the bigram model, and retraining on the sample data."""

import math
from statistics import fmean

import numpy as np
import pytest

from ledgerspark.domain import CATEGORIES
from ledgerspark.ml import regression
from ledgerspark.ml.scoring import predict
from ledgerspark.plans.classifier import by_newest_pairs
from ledgerspark.plans.training import train_with_word_order
from ledgerspark.queries.classifier import training_epoch_history
from ledgerspark.queries.common import with_parsed_record
from ledgerspark.queries.expected import expected_sql
from ledgerspark.queries.streams import word_order_classify_stream
from ledgerspark.sources.workspace import CLASSIFIED
from ledgerspark.streaming.consumers import classify
from tests.rows import make_ledger_row, make_topic_message
from tests.support import settings, tuples


def test_training_matches_numpy_gradient_descent_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.4, (200, 10))
    classes = rng.integers(0, 9, 200)
    texts = [
        " ".join(f"t{token} " * count for token, count in enumerate(row))
        for row in counts
    ]
    train_df = spark.createDataFrame(
        zip(range(200), texts, classes.tolist()),
        "line_id long, description string, class_num int",
    )

    term_freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = np.zeros((10, 9))
    for _ in range(2):
        exp_logits = np.exp(term_freqs @ expected)
        expected += (
            3.5
            * term_freqs.T
            @ (np.eye(9)[classes] - exp_logits / exp_logits.sum(axis=1, keepdims=True))
            / term_freqs.sum(axis=0)[:, None]
        )

    def train_weights(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            return tuples(
                [*regression.train(train_df.repartition(num_partitions), 2)][-1]
            )

    assert (weights := train_weights(1)) == train_weights(5)
    assert [weight / 1000 for *_, weight in weights] == pytest.approx(
        expected.ravel(), abs=0.004
    )


def test_large_vocabulary_has_no_token_weight_collisions(spark):
    train_df = spark.range(140_000).selectExpr(
        "id AS line_id",
        "concat('t', id) AS description",
        "pmod(hash(id), 9) AS class_num",
    )
    predictions_df = predict(
        train_df,
        next(regression.train(train_df, 1)),
        ["line_id", "class_num"],
        averaged=True,
    )
    assert tuples(predictions_df.select("class_num", "predicted").distinct()) == list(
        enumerate(CATEGORIES)
    )


def test_training_loss_decreases_each_epoch(spark, data_dir):
    epochs = sorted(training_epoch_history(spark, data_dir).collect())
    losses = [math.log(9), *(row.train_loss for row in epochs)]
    assert [row.epoch for row in epochs] == list(range(1, 11))
    assert losses == sorted(set(losses), reverse=True)
    assert epochs[-1].validation_accuracy > 0.6


def test_classifier_distinguishes_word_order_with_published_bigram_model(site):
    labels = {"air taxi": "Travel", "taxi air": "Transportation"}
    texts = {"a": "AIR taxi!", "b": "taxi air", "mute": None}
    site.add(
        ledger=[
            make_ledger_row(text, description=text, category=category)
            for text, category in labels.items()
        ],
        txn_topic=[
            make_topic_message(n, {"id": key, "description": texts[key]})
            for n, key in enumerate(texts)
        ],
    )
    train_with_word_order(site.workspace)
    classify(site.workspace, site.workspace.inputs.stream("txn_topic"), by_newest_pairs)
    classified_df = with_parsed_record(site.workspace.topic(CLASSIFIED).read())
    assert tuples(classified_df, "record.id", "record.category_ml") == [
        ("a", "Travel"),
        ("b", "Transportation"),
        ("mute", None),
    ]


def test_bigram_model_mostly_agrees_with_baseline_on_new_records(spark, data_dir, duck):
    actual = tuples(word_order_classify_stream(spark, data_dir))
    baseline = (
        duck.sql(expected_sql("classify_stream"))
        .order("log_partition, log_offset")
        .fetchall()
    )
    assert [row[:5] for row in actual] == [row[:5] for row in baseline]
    assert (
        fmean(
            row[5] == baseline_row[5]
            for row, baseline_row in zip(actual, baseline, strict=True)
        )
        > 0.6
    )
