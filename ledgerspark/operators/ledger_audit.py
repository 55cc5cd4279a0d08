"""Read-only audit queries over the ledger and a backlog of records."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from ledgerspark.functions.times import time_literal
from ledgerspark.operators.ledger import BY_SOURCE, filter_eligible_records
from ledgerspark.operators.ordered import Running, Timeline
from ledgerspark.operators.records import IS_VALID
from ledgerspark.schemas import LEDGER, MESSAGE_KEY, primary_key
from ledgerspark.sources.scratch import materialize


def find_by_id(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up the ledger row for each distinct, non-null ``id``. Unmatched ids get ``found`` false and nulls."""
    requested_ids = ids.select("id").where("id IS NOT NULL").distinct()
    # The semi join lets Spark broadcast a few ids rather than shuffle the whole ledger.
    matched = ledger.join(requested_ids, "id", "left_semi").selectExpr(
        "true AS found", "*"
    )
    return requested_ids.join(matched, "id", "left").fillna({"found": False})


def run_sql(
    ledger: DataFrame, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL against the ``ledger`` view. ``:name`` parameters are bound, never interpolated."""
    ledger.createOrReplaceTempView("ledger")
    values = {
        name: time_literal(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    return ledger.sparkSession.sql(statement, args=values)


def key_collisions(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Find primary keys that occur more than once across the ledger and the decoded records."""
    key = primary_key(LEDGER)
    incoming = materialize(
        records.where(IS_VALID)
        .select(key, "amount", "category", *MESSAGE_KEY)
        .distinct()
    )
    existing = ledger.select(key, "amount", "category").join(
        incoming.select(key).distinct(), key, "left_semi"
    )
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            expr("bool_or(log_offset IS NULL) AS in_ledger"),
            expr("count(log_offset) AS records"),
            expr("count(DISTINCT log_partition) AS partition_count"),
            expr("count(DISTINCT amount) AS distinct_amounts"),
            expr("count(DISTINCT category) AS distinct_categories"),
        )
        .where("in_ledger OR records > 1")
    )


def category_history(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Build each id's category validity intervals (SCD Type 2) by applying decoded records in order."""
    events = materialize(
        filter_eligible_records(records, BY_SOURCE).selectExpr(
            "id",
            "position",
            "category",
            "patches AND array_contains(present, 'category') AS sets_category",
        )
    )
    inserted = (
        events.groupBy("id")
        .agg(F.min(struct("position", "category")).alias("head"))
        .select("id", "head.*")
        .join(ledger, "id", "left_anti")
    )
    initial_states = inserted.unionByName(
        ledger.select("id", "category"), allowMissingColumns=True
    )
    patches = events.where("sets_category").drop("sets_category").distinct()
    patched_ids = patches.select("id").distinct()

    # Most ids are never patched. They have a single revision and can skip the sort.
    unpatched = initial_states.join(patched_ids, "id", "left_anti").selectExpr(
        "*", "1L AS revision"
    )
    revisions = (
        Timeline.of(
            initial_states.join(patched_ids, "id", "left_semi").unionByName(patches),
            ["id"],
            ["position"],
        )
        .with_running(
            previous=Running(F.max, struct("position", "category"), inclusive=False)
        )
        .where("previous IS NULL OR previous.category IS DISTINCT FROM category")
        .with_running(
            revision=Running(F.sum, lit(1)),
            valid_to=Running(
                F.min, col("position.produced_at"), backwards=True, inclusive=False
            ),
        )
        .rows()
    )
    return revisions.unionByName(unpatched, allowMissingColumns=True).selectExpr(
        "id", "revision", "category", "position.produced_at AS valid_from", "valid_to"
    )
