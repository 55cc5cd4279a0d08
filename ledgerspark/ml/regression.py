"""Softmax regression on description tokens, trained with full-batch gradient descent.

Weights use the same table format as ``scoring``, with nine rows (one per class) for each training
token. A description's scores are the mean of its token weights. Each epoch aggregates the gradient
over all examples. The gradient terms are integers, so the result is independent of partitioning.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, posexplode, sequence

from ledgerspark.domain import CLASSES
from ledgerspark.ml import splits
from ledgerspark.ml.evaluation import quality
from ledgerspark.ml.scoring import WEIGHT_UNIT, predict
from ledgerspark.ml.training import token_shares
from ledgerspark.sources.scratch import materialize

# The loss curvature for a token is bounded by half the sum of its shares (Böhning, 1992). Any step below
# four times the mean error of the token's examples therefore reduces the loss, so the rate needs no tuning.
_LEARNING_RATE = 3.5


def train(examples: DataFrame, epochs: int) -> Iterator[DataFrame]:
    """Train on ``description`` and ``class_num``, keyed by ``line_id``, and yield the weights after each epoch."""
    weights = examples.sparkSession.sql(
        "SELECT '' AS token, 0 AS class_num, 0L AS weight LIMIT 0"
    )
    error_exprs = [
        f"sum(bigint(share * (int(class_num = {c}) - probabilities[{c}])))"
        for c in CLASSES
    ]
    steps_sql = ", ".join(
        f"bigint({_LEARNING_RATE * WEIGHT_UNIT}D * {error} / sum(share))"
        for error in error_exprs
    )
    for _ in range(epochs):
        predictions = examples.join(
            predict(examples, weights, ["line_id"], averaged=True), "line_id"
        )
        updates = (
            token_shares(predictions, ["class_num", "probabilities"])
            .groupBy("token")
            .agg(expr(f"array({steps_sql}) AS steps"))
            .select("token", posexplode("steps"))
        )
        weights = materialize(
            weights.union(updates)
            .groupBy("token", "class_num")
            .agg(F.sum("weight").alias("weight"))
        )
        yield weights


def epoch_history(examples: DataFrame, epochs: int = 10, seed: int = 1) -> DataFrame:
    """Train on 60% of the hand-labelled examples, validate on 20%, and return per-epoch metrics for both."""
    split_names = [splits.TRAIN, splits.VALIDATION]
    dataset = splits.filter_by_split(splits.holdout_split(examples, seed), *split_names)
    history = enumerate(
        train(splits.filter_by_split(dataset, splits.TRAIN), epochs), start=1
    )
    weights = reduce(
        DataFrame.union, [df.withColumn("epoch", lit(epoch)) for epoch, df in history]
    )
    epoch_column = explode(sequence(lit(1), lit(epochs))).alias("epoch")
    keys = ["line_id", "split_name", "category", "class_num"]
    metrics = (
        predict(
            dataset.select("*", epoch_column), weights, keys, ["epoch"], averaged=True
        )
        .groupBy("epoch", "split_name")
        .agg(*quality())
        .groupBy("epoch")
        .pivot("split_name", split_names)
        .agg(
            F.max("examples").alias("rows"),
            F.max("loss").alias("loss"),
            F.max("accuracy").alias("accuracy"),
        )
    )
    count_columns = [f"{split}_rows" for split in split_names]
    metric_columns = [
        f"{split}_{metric}" for split in split_names for metric in ("loss", "accuracy")
    ]
    all_epochs = examples.sparkSession.range(1).select(epoch_column)
    return (
        all_epochs.join(metrics, "epoch", "left")
        .fillna(0, count_columns)
        .select("epoch", *count_columns, *metric_columns)
    )
