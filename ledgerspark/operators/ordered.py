"""Compute row numbers and running aggregates without forcing a whole table or key into one task.

A window sends all rows for a key to one task. These helpers use evenly sized range partitions
(*slices*) instead. Each is processed independently, and only its totals carry over to later partitions.
Range bounds come from sampling and may differ on a retry, so the partitions are always materialized first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from ledgerspark.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    slices: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a global, 0-based row number in the given order. Return the DataFrame and its row count."""
    sorted_df = _repartition_by_range(df, order, slices).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_place, {_ROW_BITS}))"
    sizes = dict(indexed_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    offset_sql = (
        f"array({','.join(f'{value}L' for value in offsets)})[{partition_id_sql}]"
    )
    row_number = expr(f"{offset_sql} + (_place & {2**_ROW_BITS - 1})")
    return indexed_df.withColumn(output_col, row_number).drop("_place"), offsets[-1]


@dataclass(frozen=True)
class Running:
    """A cumulative ``F.sum``, ``F.min`` or ``F.max`` of ``value`` within each key.

    ``backwards=True`` reverses the sort order, and ``inclusive=False`` excludes the current row.
    For an empty frame, the sum is 0 and the min and max are null.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    backwards: bool = False
    inclusive: bool = True

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window specification for this aggregate."""
        ordering = [desc(name) if self.backwards else asc(name) for name in order]
        end = Window.currentRow if self.inclusive else -1
        return (
            Window.partitionBy(*keys)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, end)
        )

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.aggregate is F.sum:
            return zeroifnull(left) + zeroifnull(right)
        return {F.min: least, F.max: greatest}[self.aggregate](left, right)


@dataclass(frozen=True)
class Timeline:
    """Range-partitioned rows, ordered within non-null keys. A hot key can span multiple partitions."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices: int | None = None,
    ) -> "Timeline":
        """Range-partition rows that are unique on ``keys`` and ``order``. By default Spark sizes the partitions."""
        partitioned = _repartition_by_range(df, [*keys, *order], slices)
        return cls(
            materialize(partitioned.withColumn("_slice", spark_partition_id())),
            keys,
            order,
        )

    def rows(self) -> DataFrame:
        """Return the rows, including any aggregates added so far."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column | str) -> "Timeline":
        """Return a new timeline filtered by ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_running(self, **measures: Running) -> "Timeline":
        """Add one column for each running aggregate."""
        partition_cols = ["_slice", *self.keys]
        totals, carry_cols, results = [], {}, {}
        for name, measure in measures.items():
            totals.append(measure.aggregate(measure.value).alias(name))
            carry_window = replace(measure, inclusive=False).window(
                self.keys, ["_slice"]
            )
            carry_cols[f"_carried_{name}"] = measure.aggregate(col(name)).over(
                carry_window
            )
            local_agg = measure.aggregate(measure.value).over(
                measure.window(partition_cols, self.order)
            )
            results[name] = measure.combine(local_agg, col(f"_carried_{name}"))

        # Only keys that cross a partition boundary have carry-over values. This limits the broadcast to
        # two rows per partition, regardless of the number of rows or keys.
        carry_df = (
            self.sliced.groupBy(partition_cols)
            .agg(*totals)
            .withColumns(carry_cols)
            .drop(*measures)
            .where(" OR ".join(f"{name} IS NOT NULL" for name in carry_cols))
        )
        joined = self.sliced.join(broadcast(carry_df), partition_cols, "left")
        return replace(self, sliced=joined.withColumns(results).drop(*carry_cols))


def _repartition_by_range(
    df: DataFrame, order: Sequence[Column | str], slices: int | None
) -> DataFrame:
    return (
        df.repartitionByRange(slices, *order)
        if slices
        else df.repartitionByRange(*order)
    )
