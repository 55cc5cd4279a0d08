"""Predict categories from a weights table holding each ``token``'s contribution to each class score, in thousandths.

The model is applied with a regular join on tokens. Spark broadcasts small models and shuffles
large ones, so there is no limit on vocabulary size.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    expr,
    get,
    sha2,
    unhex,
    when,
)

from ledgerspark.domain import CLASSES, SOURCE_MAIL
from ledgerspark.functions.text import FeatureExtractor, category_name, tokens
from ledgerspark.functions.times import time_literal
from ledgerspark.ml.vocabulary import explode_tokens
from ledgerspark.operators.joins import lookup_join
from ledgerspark.sources.scratch import materialize

WEIGHT_UNIT = 1000


def predict(
    df: DataFrame,
    weights: DataFrame,
    keys: Sequence[str],
    model_keys: Sequence[str] = (),
    *,
    features: FeatureExtractor = tokens,
    averaged: bool = False,
) -> DataFrame:
    """Score each ``description`` by its token weights, summed or ``averaged``. Null descriptions yield nulls.

    ``model_keys`` are columns in both tables that select which model to apply. Together with ``keys``
    they must uniquely identify each row. The result has these columns, the nine ``probabilities``,
    the ``predicted`` category (ties go to the lowest class) and its ``confidence``.
    """
    weights_by_token = weights.groupBy(*model_keys, "token").agg(
        *[
            expr(f"max(if(class_num = {c}, weight, NULL)) AS weight_{c}")
            for c in CLASSES
        ]
    )
    divisor_sql = " / count(*)" if averaged else ""
    scores_sql = ", ".join(
        f"coalesce(sum(weight_{c}), 0){divisor_sql}" for c in CLASSES
    )
    scored = (
        lookup_join(
            explode_tokens(df, [*keys, *model_keys], features),
            weights_by_token,
            [*model_keys, "token"],
            "left",
        )
        .groupBy(*keys, *model_keys)
        .agg(expr(f"if(bool_or(described), array({scores_sql}), NULL) AS scores"))
        .withColumn("best", array_max("scores"))
    )
    # Subtract the maximum score so the softmax cannot overflow, however long the description.
    exp_scores = [f"exp((scores[{c}] - best) / {WEIGHT_UNIT})" for c in CLASSES]
    return scored.withColumn(
        "confidence", expr(f"1 / ({' + '.join(exp_scores)})")
    ).select(
        *keys,
        *model_keys,
        category_name(expr("int(array_position(scores, best)) - 1")).alias("predicted"),
        "confidence",
        array(*[expr(f"{exp_score} * confidence") for exp_score in exp_scores]).alias(
            "probabilities"
        ),
    )


def with_predictions(
    df: DataFrame,
    weights: DataFrame,
    model_keys: Sequence[str] = (),
    features: FeatureExtractor = tokens,
) -> DataFrame:
    """Add the ``predicted`` category to wide rows. Descriptions repeat often, so they are deduplicated for scoring."""
    hashed = df.withColumn("_text", unhex(sha2("description", 256)))
    distinct = hashed.select("_text", "description", *model_keys).distinct()
    scored = predict(
        distinct, weights, ["_text"], model_keys, features=features
    ).select("_text", *model_keys, "predicted")
    return lookup_join(
        hashed, materialize(scored), ["_text", *model_keys], "left"
    ).select(*df.columns, "predicted")


def get_latest_weights(weights: DataFrame) -> DataFrame:
    """Return the most recently published weights."""
    return weights.where(
        col("published_at") == weights.agg(F.max("published_at")).scalar()
    )


def version_array(versions: Sequence[datetime]) -> Column:
    """Return the publication timestamps as an array literal."""
    return array(*map(time_literal, versions)).cast("array<timestamp_ntz>")


def version_as_of(versions: Sequence[datetime], timestamp: Column) -> Column:
    """Return the latest of the sorted ``versions`` as of ``timestamp``, falling back to the earliest."""
    published = version_array(versions)
    return coalesce(
        array_max(F.filter(published, lambda version: version <= timestamp)),
        get(published, 0),
    )


def coalesce_category(category: Column, predicted: Column) -> Column:
    """Return ``category``, falling back to ``predicted`` if it is null or empty."""
    return when(category != "", category).otherwise(predicted)


def reclassified_rows(ledger: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the ledger with updated predictions, preserving manually assigned categories."""
    manual_category = expr(f"if(pipeline_source = '{SOURCE_MAIL}', NULL, category)")
    updates = {
        "category_ml": coalesce("predicted", "category_ml"),
        "category": coalesce(
            coalesce_category(manual_category, col("predicted")), "category"
        ),
    }
    return with_predictions(ledger, weights).withColumns(updates).drop("predicted")
