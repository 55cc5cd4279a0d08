"""Detect duplicate purchases in the ledger.

Rows can match only if they share a charge key (owner, type and amount) and have nearby dates. Any
number of rows may qualify, so they are aggregated by day instead of being compared pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
)

from ledgerspark.domain import SOURCE_MANUAL
from ledgerspark.functions.numbers import is_finite
from ledgerspark.functions.text import tokens
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.joins import lookup_join
from ledgerspark.sources.scratch import materialize

_CHARGE_KEY = ("mailbox_id", "transaction_type", "amount")


def manual_entries_matching_alerts(ledger: DataFrame, max_days: int = 3) -> DataFrame:
    """Match manual entries to mail rows with the same charge key within ``max_days``.

    Return the nearest mail row and the candidate count for each matched entry.
    """
    charges = _prepare_charges(ledger)
    daily_mail_charges = (
        charges.where("message_id IS NOT NULL")
        .groupBy(*_CHARGE_KEY, "day")
        .agg(F.min("id").alias("mail_id"), count("*").alias("mail_rows"))
    )
    candidate_days = (
        charges.where(f"pipeline_source = '{SOURCE_MANUAL}' AND message_id IS NULL")
        .withColumn("shift", explode(sequence(lit(-max_days), lit(max_days))))
        .selectExpr(
            "id AS manual_id",
            *_CHARGE_KEY,
            "day + shift AS day",
            "abs(shift) AS days_apart",
        )
    )
    return (
        lookup_join(candidate_days, daily_mail_charges, [*_CHARGE_KEY, "day"])
        .groupBy("manual_id")
        .agg(
            expr("min(struct(days_apart, mail_id)) AS nearest"),
            expr("sum(mail_rows) AS candidates"),
        )
        .select("manual_id", "nearest.mail_id", "nearest.days_apart", "candidates")
    )


def duplicate_charge_groups(ledger: DataFrame, max_days: int = 3) -> DataFrame:
    """Group duplicate charges into connected components, each identified by its smallest id.

    Two rows are linked if they have the same charge key, are at most ``max_days`` apart and share a token.
    """
    # Tokenize only the few rows that have a matching charge on a nearby date.
    candidate_tokens = materialize(
        _find_duplicate_runs(_prepare_charges(ledger), _CHARGE_KEY, max_days).select(
            "id",
            "day",
            col("run").alias("charge"),
            explode(array_distinct(tokens(col("description")))).alias("token"),
        )
    )
    edges = _find_duplicate_runs(candidate_tokens, ["charge", "token"], max_days).where(
        "id != run"
    )
    groups = connected_components(edges.selectExpr("id AS node", "run AS parent"))
    sizes = groups.groupBy("component").agg(count("*").alias("group_size"))
    return lookup_join(groups, sizes, ["component"]).selectExpr(
        "node AS id", "component AS group_id", "group_size"
    )


def _prepare_charges(ledger: DataFrame) -> DataFrame:
    valid_charges = ledger.dropna(
        subset=["transaction_type", "transaction_date"]
    ).where(is_finite(col("amount")))
    return valid_charges.withColumn("day", expr("unix_date(date(transaction_date))"))


def _find_duplicate_runs(
    df: DataFrame, keys: Sequence[str], max_days: int
) -> DataFrame:
    """Sessionize rows into runs and drop single-row runs. Each ``run`` is identified by its smallest id.

    A run is a sequence of rows with equal keys and no gap longer than ``max_days``. Each window
    partition holds at most one row per calendar day.
    """
    day_window = Window.partitionBy(*keys).orderBy("day")
    run_window = Window.partitionBy(*keys, "run_number")
    runs = (
        df.groupBy(*keys, "day")
        .agg(F.min("id").alias("lowest"), count("*").alias("size"))
        .withColumn("after_gap", col("day") - lag("day").over(day_window) > max_days)
        .withColumn("run_number", count_if("after_gap").over(day_window))
        .withColumns(
            {
                "run": F.min("lowest").over(run_window),
                "run_size": F.sum("size").over(run_window),
            }
        )
        .where("run_size > 1")
        .select(*keys, "day", "run")
    )
    return lookup_join(df, runs, [*keys, "day"])
