"""Merge records into the ledger in one aggregation, equivalent to applying them sequentially in topic order.

Only a few of an id's records determine its row: the first, which inserts it, and for each column the
latest patch containing that key. Both are a minimum or maximum over topic positions, so they support
partial aggregation even for a hot id, and are unaffected by duplicate messages or the order
in which batches arrive.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, min_by, struct

from ledgerspark.domain import DUPLICATE, FAILED, INSERTED, SOURCE_MAIL, UPDATED
from ledgerspark.operators.joins import never_broadcast
from ledgerspark.operators.records import IS_VALID
from ledgerspark.schemas import LINEAGE, MESSAGE_KEY, POSITION, VALUE_KEYS


@dataclass(frozen=True)
class WritePolicy:
    """SQL predicates for whether a record is eligible to be written (``offered``) and may update (``patches``).

    Any eligible record can insert a new id. Only those matching ``patches`` can update an existing row.
    """

    offered: str
    patches: str


_NOT_FROM_MAIL = f"pipeline_source IS DISTINCT FROM '{SOURCE_MAIL}'"
INSERT_IF_ABSENT = WritePolicy(offered="true", patches="false")
UPSERT = WritePolicy(offered="true", patches="true")
PATCH = WritePolicy(offered=_NOT_FROM_MAIL, patches="true")
# Mail can be reprocessed, so a mail record must never overwrite a later manual edit.
BY_SOURCE = WritePolicy(offered="true", patches=_NOT_FROM_MAIL)


def with_lineage(ledger: DataFrame) -> DataFrame:
    """Add ``lineage`` if missing, to match the stored schema. It is null for rows not written by a message."""
    return (
        ledger
        if "lineage" in ledger.columns
        else ledger.withColumn("lineage", lit(None).cast(LINEAGE))
    )


def filter_eligible_records(records: DataFrame, policy: WritePolicy) -> DataFrame:
    """Return the valid decoded records eligible under ``policy``, with their ``position`` and ``patches`` flag."""
    return records.where(f"{IS_VALID} AND {policy.offered}").withColumns(
        {"position": struct(POSITION.names), "patches": expr(policy.patches)}
    )


def row_changes(
    ledger: DataFrame, records: DataFrame, policy: WritePolicy = BY_SOURCE
) -> DataFrame:
    """Compute the merged ledger row and change metadata for each id in the decoded ``records``.

    ``before`` is the previous row, or null for a new id. ``inserts`` is true if this batch contains
    the id's first record, and ``doc`` is then that record's document. This includes a late-arriving
    record that precedes, and therefore supersedes, the one that inserted the row in an earlier batch.
    """
    eligible = filter_eligible_records(records, policy)
    first_record = min_by(
        struct("position", "patches", "mailbox_id", "doc", *VALUE_KEYS), "position"
    )
    latest_patches = [
        expr(
            f"max(if(patches AND array_contains(present, '{key}'), struct(position, {key}), NULL))"
        ).alias(f"patch_{key}")
        for key in VALUE_KEYS
    ]
    aggregated = eligible.groupBy("id").agg(first_record.alias("head"), *latest_patches)

    # The semi join lets Spark broadcast a small batch's ids rather than shuffle the whole ledger.
    existing = with_lineage(ledger).join(
        eligible.select("id").distinct(), "id", "left_semi"
    )
    joined = aggregated.join(
        existing.selectExpr("id", "struct(*) AS before"), "id", "left"
    )
    is_insert = "before IS NULL OR (head.position < before.lineage.inserted_by) IS TRUE"
    patched_by = ", ".join(
        f"greatest(before.lineage.{key}, patch_{key}.position) AS {key}"
        for key in VALUE_KEYS
    )
    return joined.withColumn("inserts", expr(is_insert)).selectExpr(
        "id",
        "if(inserts, head.mailbox_id, before.mailbox_id) AS mailbox_id",
        *map(_merged_value_sql, VALUE_KEYS),
        f"""struct(
            if(inserts, head.position, before.lineage.inserted_by) AS inserted_by,
            if(inserts, head.patches, before.lineage.inserter_patches) AS inserter_patches,
            {patched_by},
            before.lineage.answer AS answer) AS lineage""",
        "before",
        "inserts",
        "if(inserts, head.doc, NULL) AS doc",
    )


def _merged_value_sql(key: str) -> str:
    patch = f"patch_{key}"
    stored_position = f"before.lineage.{key}"
    return f"""
        CASE WHEN {patch} IS NOT NULL AND ({patch}.position <= {stored_position}) IS NOT TRUE THEN {patch}.{key}
             WHEN inserts AND {stored_position} IS NULL THEN head.{key}
             ELSE before.{key} END AS {key}"""


def message_outcomes(
    records: DataFrame, changes: DataFrame, policy: WritePolicy = BY_SOURCE
) -> DataFrame:
    """Return the write status of each distinct message, given the ``row_changes`` of the same records.

    A message from an earlier batch is reported again if its insert was superseded.
    """
    messages = (
        records.where(f"NOT {IS_VALID} OR {policy.offered}")
        .selectExpr(*MESSAGE_KEY, "id", f"{policy.patches} AS patches")
        .distinct()
    )
    inserts = changes.where("lineage.inserted_by IS NOT NULL").selectExpr(
        "lineage.inserted_by.*", "true AS inserts"
    )
    superseded = changes.where("inserts AND before IS NOT NULL").selectExpr(
        "before.lineage.inserted_by.*",
        "id",
        "before.lineage.inserter_patches AS patches",
    )
    status = f"""
        CASE WHEN id IS NULL THEN '{FAILED}' WHEN inserts THEN '{INSERTED}'
             WHEN patches THEN '{UPDATED}' ELSE '{DUPLICATE}' END AS status"""
    return (
        messages.join(never_broadcast(inserts), list(MESSAGE_KEY), "left")
        .unionByName(superseded, allowMissingColumns=True)
        .selectExpr(*MESSAGE_KEY, "id", status)
    )


def outcomes_by_id(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``message_outcomes`` by id into an inserted or updated status and a count of ``records``."""
    return (
        outcomes.where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr(
                f"if(bool_or(status = '{INSERTED}'), '{INSERTED}', '{UPDATED}') AS status"
            ),
            expr("count(*) AS records"),
        )
    )


def find_missing_rows(ledger: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``candidates`` (one per id) that are not in the ledger, filling missing columns with null."""
    missing = candidates.join(
        ledger.selectExpr("id", "true AS stored"), "id", "left"
    ).where("stored IS NULL")
    return (
        with_lineage(ledger)
        .limit(0)
        .unionByName(missing.drop("stored"), allowMissingColumns=True)
    )
