"""Maintain ledger aggregates incrementally, so that a micro-batch does not need a full scan."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, negative

from ledgerspark.sources.scratch import materialize
from ledgerspark.sources.tables import DELETED, KeyedTable, TableVersion

_PREFIX = "ledger-"


def format_version_name(ledger_version: int) -> str:
    """Return the name that identifies data derived from a ledger version."""
    return f"{_PREFIX}{ledger_version}"


def refresh_aggregates(
    table: KeyedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    ledger: TableVersion,
    changes: DataFrame | None = None,
    on_new_rows: Callable[[DataFrame], object] = lambda _: None,
) -> TableVersion:
    """Refresh ``table`` to match ``aggregate(rows)`` of a ledger version. Its first non-key column must be a count.

    Each aggregate version is named after the ledger version it covers, so no write is counted twice.
    For each row changed since then, the old contribution is subtracted and the new one added. The changed rows
    come from ``changes`` if it is given and the table is exactly one version behind. Otherwise, e.g. after a crash
    or another job's write, they are read from the ledger. ``on_new_rows`` is called with the new rows first.
    """
    snapshot = table.latest()
    batch_name = format_version_name(ledger.number)
    if snapshot.batch == batch_name:
        return snapshot
    if changes is not None and snapshot.batch == format_version_name(ledger.number - 1):
        old_df = changes.where("before IS NOT NULL").select("before.*")
        new_df = changes
    else:
        old_df, new_df = ledger.changed_since(
            int(snapshot.batch.removeprefix(_PREFIX) or 0)
        ) or (None, ledger.rows())
    on_new_rows(new_df)
    if old_df is None:
        return snapshot.replace(aggregate(new_df), batch_name)

    measures = [column for column in table.schema.names if column not in table.keys]

    def sum_by_key(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            left.unionByName(right)
            .groupBy(table.keys)
            .agg(*[F.sum(column).alias(column) for column in measures])
        )

    deltas = sum_by_key(
        aggregate(new_df),
        aggregate(old_df).withColumns(
            {column: negative(column) for column in measures}
        ),
    )
    deltas = materialize(
        deltas.where(" OR ".join(f"{column} != 0" for column in measures))
    )
    return snapshot.merge(
        sum_by_key(snapshot.rows_of(deltas), deltas).withColumn(
            DELETED, col(measures[0]) == 0
        ),
        batch_name,
    )
