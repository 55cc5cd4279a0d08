"""Intermediate results, written to the cluster's shared checkpoint folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources.folders import ManagedFolder

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def new_shared_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """A fresh folder under ``spark.checkpoint.dir``, which only a local session may leave unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-"))
        root = sc.getCheckpointDir()
    return ManagedFolder(spark, root, purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files that ``materialize`` wrote within this context."""
    folder = new_shared_folder(spark, "scratch")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, freezes nondeterministic values, and gives Spark accurate size statistics
    for broadcast decisions. The files are deleted when the enclosing ``scratch_scope`` exits, or at
    application exit if there is none.
    """
    folder = _scope.get()
    if folder is None:
        folder = new_shared_folder(df.sparkSession, "scratch")
        folder.remove_at_exit()
    path = f"{folder.path}/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return folder.spark.read.schema(df.schema).parquet(path)
