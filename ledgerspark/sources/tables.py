"""Append-only and keyed Parquet tables. Readers never see partial writes.

Every write commits one new subfolder (see ``Folder.publish``) and leaves existing ones unchanged.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from ledgerspark.operators.joins import (
    collect_if_small,
    in_bloom_filter,
    in_list,
    never_broadcast,
)
from ledgerspark.schemas import BOOLEAN, INT, LONG, extend_schema
from ledgerspark.sources.folders import Folder
from ledgerspark.sources.inputs import read_parquet
from ledgerspark.sources.scratch import materialize

DELETED = "_deleted"
# Maximum number of changed keys to broadcast, which avoids a shuffle on full table reads.
MAX_BROADCAST_CHANGES = 50_000
_SNAPSHOT, _CHANGES = "snapshot", "changes"


class AppendLog:
    """An append-only table, written one named batch at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.folder = Folder(spark, path)
        self.schema = schema

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the named batches, or the full table if ``batches`` is None."""
        if batches is None:
            return read_parquet(
                self.folder.spark,
                [self.folder.path] if self.folder.exists() else [],
                self.schema,
            )
        return read_parquet(
            self.folder.spark,
            [f"{self.folder.path}/{name}" for name in batches],
            self.schema,
        )

    def append(self, df: DataFrame, batch: str) -> None:
        """Append a batch unless one with that name already exists, so replays are idempotent."""
        if not self.folder.holds(batch):
            self.folder.publish(batch, df.write.parquet)


class KeyedTable:
    """A versioned table with one row per key. Before the first write, reads return ``initial()``.

    Rows are hash-partitioned into buckets and sorted by key. The bucket count is the session's number
    of shuffle partitions at the last full snapshot. A micro-batch reads only the buckets for its keys
    and appends only its changes to them. Once a bucket accumulates ``max_change_sets`` change sets,
    the next batch that touches it compacts that bucket on its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        initial: Callable[[], DataFrame] | None = None,
        max_change_sets: int = 32,
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.initial = initial
        self.max_change_sets = max_change_sets
        self._last_seen: TableVersion | None = None

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self.latest().rows()

    def latest(self) -> "TableVersion":
        """Return the latest version, which remains readable after later writes."""
        version = self._last_seen or self.as_of(math.inf)
        while self.folder.holds(_version_name(version.number + 1)):
            version = _Write.found_in(self.folder, version.number + 1).applied_to(
                version
            )
        self._last_seen = version
        return version

    def append_new(self, df: DataFrame) -> None:
        """Insert the rows of ``df`` (one per key) whose keys are new. Skip the table scan if ``df`` is empty."""
        version = self.latest()
        if version.number:
            df = materialize(df)
            if df.isEmpty():
                return
        version.insert(version.absent(df))

    def as_of(self, max_version: float) -> "TableVersion":
        """Return the latest version up to ``max_version``, replaying commits from each bucket's last snapshot."""
        numbers = [
            int(name.partition("=")[2]) for name in reversed(self.folder.names())
        ]
        commits, covered_buckets = [], set()
        for commit in (
            _Write.found_in(self.folder, number)
            for number in numbers
            if number <= max_version
        ):
            commits.append(commit)
            covered_buckets.update(commit.whole)
            if commit.kind == _SNAPSHOT or len(covered_buckets) == commit.buckets:
                break
        version = TableVersion(self)
        for commit in reversed(commits):
            version = commit.applied_to(version)
        return version


@dataclass(frozen=True)
class TableVersion:
    """One version of a ``KeyedTable``: each bucket's last snapshot (``whole``) and its later ``change_sets``.

    Writes use optimistic concurrency: if another job commits the next version first, writing raises
    ``FileExistsError``, which prevents a lost update. ``batch`` is the batch name supplied by the writer.
    """

    table: KeyedTable
    number: int = 0
    batch: str = ""
    buckets: int = 0
    whole: Mapping[int, str] = field(default_factory=dict)
    change_sets: Mapping[int, tuple[str, ...]] = field(default_factory=dict)

    def rows(self) -> DataFrame:
        """Return all rows in this version."""
        if not self.number and self.table.initial is not None:
            return self.table.initial()
        return self._rows_in(range(self.buckets))

    def candidates(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows matching ``lookup_keys``, plus a few false positives for a later join to remove.

        Only the buckets for these keys are read, and they are filtered before any shuffle.
        """
        if not self.number:
            return self.rows()
        keys = lookup_keys.select(self._typed_keys())
        collected_keys = collect_if_small(keys.select("*", self._bucket(self.buckets)))
        if collected_keys is None:
            buckets = self._buckets_of(keys)
            condition = in_bloom_filter(keys)
        else:
            buckets = {row.bucket for row in collected_keys}
            condition = in_list(self.table.keys, collected_keys)
        return self._rows_in(buckets, _in_buckets(buckets) & condition)

    def rows_of(self, lookup_keys: DataFrame) -> DataFrame:
        """Return exactly the rows matching ``lookup_keys``."""
        return self._by_key(self.candidates(lookup_keys), lookup_keys, "left_semi")

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in this version."""
        return self._by_key(df, self.candidates(df), "left_anti")

    def changed_since(self, version_number: int) -> tuple[DataFrame, DataFrame] | None:
        """Return before and after images of rows that may have changed since a version, or None if all may have."""
        previous = self.table.as_of(version_number)
        if not self.whole.items() & previous.whole.items():
            return None
        rewritten = {
            bucket for bucket, _ in self.whole.items() - previous.whole.items()
        }
        new_paths = [
            path
            for bucket in self.change_sets.keys() - rewritten
            for path in self.change_sets[bucket][
                len(previous.change_sets.get(bucket, ())) :
            ]
        ]
        before, after = (
            v.rows_of(self._scan(new_paths)).union(v._rows_in(rewritten))
            for v in (previous, self)
        )
        return before, after

    def replace(self, df: DataFrame, batch: str = "") -> "TableVersion":
        """Write the next version as a full snapshot of ``df``."""
        spark = self.table.folder.spark
        num_buckets = int(
            spark.conf.get("spark.sql.shuffle.partitions", None)
            or spark.sparkContext.defaultParallelism
        )
        return self._write(
            self._stored(df.select(self.table.schema.names), num_buckets, True),
            _SNAPSHOT,
            num_buckets,
            batch,
        )

    def merge(self, changes: DataFrame, batch: str = "") -> "TableVersion":
        """Write the next version by upserting ``changes``, which must have one row per key.

        A change whose optional ``DELETED`` column is true deletes the matching row.
        """
        if not self.number:
            return self.replace(
                self._overlay(self.rows(), self._stored(changes, 1, False)), batch
            )
        changes = self._stored(changes, self.buckets, False)
        at_limit = {
            bucket
            for bucket, paths in self.change_sets.items()
            if len(paths) >= self.table.max_change_sets
        }
        if to_compact := at_limit and at_limit.intersection(self._buckets_of(changes)):
            compacted = self._overlay(
                self._rows_in(to_compact), changes.where(_in_buckets(to_compact))
            )
            changes = changes.where(~_in_buckets(to_compact)).union(
                self._stored(compacted, self.buckets, True)
            )
        return self._write(changes, _CHANGES, self.buckets, batch, rewritten=to_compact)

    def insert(self, df: DataFrame) -> "TableVersion":
        """Write the next version by inserting ``df``. Its keys must be new, so no join is needed."""
        df = df.select(self.table.schema.names)
        return self.merge(df) if self.number else self.replace(self.rows().union(df))

    def delete(self, keys: DataFrame) -> "TableVersion":
        """Write the next version by deleting the rows matching ``keys``."""
        return self.merge(keys.to(self.table.schema).withColumn(DELETED, lit(True)))

    def _rows_in(
        self, buckets: Collection[int], condition: Column | None = None
    ) -> DataFrame:
        """Return the current rows in ``buckets``, optionally filtered by a condition on their keys."""
        columns = self.table.schema.names
        predicate = "true" if condition is None else condition
        snapshot = self._scan(
            [self.whole[bucket] for bucket in buckets if bucket in self.whole]
        ).where(predicate)
        if not (
            paths := [
                path for bucket in buckets for path in self.change_sets.get(bucket, ())
            ]
        ):
            return snapshot.select(columns)
        latest_row = max_by(struct(*columns, DELETED), "version").alias("row")
        change_log = self._scan(paths)
        changes = (
            change_log.where(predicate)
            .groupBy(self.table.keys)
            .agg(latest_row)
            .select("row.*")
        )
        allow_broadcast = (
            condition is None and change_log.count() <= MAX_BROADCAST_CHANGES
        )
        return self._overlay(snapshot.select(columns), changes, allow_broadcast)

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = extend_schema(
            self.table.schema, **{DELETED: BOOLEAN}, version=LONG, bucket=INT
        )
        if not paths:
            return read_parquet(self.table.folder.spark, [], schema)
        return (
            self.table.folder.spark.read.schema(schema)
            .option("basePath", self.table.folder.path)
            .parquet(*paths)
        )

    def _overlay(
        self, base: DataFrame, changes: DataFrame, allow_broadcast: bool = False
    ) -> DataFrame:
        unchanged = self._by_key(base, changes, "left_anti", allow_broadcast)
        return unchanged.union(changes.where(f"NOT {DELETED}").select(base.columns))

    def _by_key(
        self, left: DataFrame, right: DataFrame, how: str, allow_broadcast: bool = False
    ) -> DataFrame:
        """Null-safe join on the table's keys. Set ``allow_broadcast`` only if ``right`` is known to be small."""
        right = right if allow_broadcast else never_broadcast(right)
        join_condition = expr(
            " AND ".join(f"these.{key} <=> others.{key}" for key in self.table.keys)
        )
        return left.alias("these").join(right.alias("others"), join_condition, how)

    def _typed_keys(self) -> list[Column]:
        return [
            col(key).cast(self.table.schema[key].dataType) for key in self.table.keys
        ]

    def _bucket(self, num_buckets: int) -> Column:
        return (
            pmod(xxhash64(*self._typed_keys()), lit(num_buckets))
            .cast("int")
            .alias("bucket")
        )

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return [
            row.bucket
            for row in df.select(self._bucket(self.buckets)).distinct().collect()
        ]

    def _stored(self, df: DataFrame, num_buckets: int, is_snapshot: bool) -> DataFrame:
        deleted = DELETED if DELETED in df.columns else lit(False).alias(DELETED)
        return df.select(
            *self.table.schema.names,
            deleted,
            lit(is_snapshot).alias("whole"),
            self._bucket(num_buckets),
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        num_buckets: int,
        batch: str,
        rewritten: Collection[int] = (),
    ) -> "TableVersion":
        folder = self.table.folder
        # Snapshots use one task per bucket; for change sets, Spark sizes the tasks by data volume.
        partitioned = (
            df.repartitionById(num_buckets, "bucket")
            if kind == _SNAPSHOT
            else df.repartition("bucket")
        )

        def write_buckets(path: str) -> None:
            content_path = f"{path}/content={kind}-{num_buckets}-{batch}"
            sorted_df = partitioned.sortWithinPartitions(
                "whole", "bucket", *self.table.keys
            )
            sorted_df.write.partitionBy("whole", "bucket").parquet(content_path)
            # A bucket left empty by compaction still needs a folder to mark it as rewritten.
            for bucket in rewritten:
                Folder(
                    folder.spark, f"{content_path}/whole=true/bucket={bucket}"
                ).create()

        folder.publish(_version_name(self.number + 1), write_buckets)
        return _Write.found_in(folder, self.number + 1).applied_to(self)


@dataclass(frozen=True)
class _Write:
    """The contents of one commit: snapshots of some buckets (``whole``) and ``changes`` to others."""

    number: int
    kind: str
    buckets: int
    batch: str
    whole: dict[int, str]
    changes: dict[int, str]

    @classmethod
    def found_in(cls, table_folder: Folder, version_number: int) -> "_Write":
        version_folder = Folder(
            table_folder.spark, f"{table_folder.path}/{_version_name(version_number)}"
        )
        (content_name,) = version_folder.names()
        kind, num_buckets, batch = content_name.partition("=")[2].split("-", 2)

        def get_bucket_paths(partition_value: str) -> dict[int, str]:
            folder = Folder(
                table_folder.spark,
                f"{version_folder.path}/{content_name}/whole={partition_value}",
            )
            return {
                int(name.partition("=")[2]): f"{folder.path}/{name}"
                for name in folder.names()
            }

        return cls(
            version_number,
            kind,
            int(num_buckets),
            batch,
            get_bucket_paths("true"),
            get_bucket_paths("false"),
        )

    def applied_to(self, previous: TableVersion) -> TableVersion:
        if self.kind == _SNAPSHOT:
            previous = TableVersion(previous.table)
        change_sets = {
            bucket: paths
            for bucket, paths in previous.change_sets.items()
            if bucket not in self.whole
        }
        change_sets |= {
            bucket: (*change_sets.get(bucket, ()), path)
            for bucket, path in self.changes.items()
        }
        snapshot_paths = {**previous.whole, **self.whole}
        return TableVersion(
            previous.table,
            self.number,
            self.batch,
            self.buckets,
            snapshot_paths,
            change_sets,
        )


def _version_name(version_number: int) -> str:
    return f"version={version_number:010d}"


def _in_buckets(buckets: Collection[int]) -> Column:
    return expr(f"bucket IN ({', '.join(map(str, buckets))})" if buckets else "false")
