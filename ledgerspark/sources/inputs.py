"""Batch and streaming readers for the input tables, using their declared schemas."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerspark.schemas import INPUT_SCHEMAS

# A large backlog is processed in micro-batches of this size, with a checkpoint after each.
MAX_BATCH_BYTES = 2**40
# By default, a file stream ignores files more than a week older than the latest file.
_MAX_FILE_AGE = "36500d"


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read Parquet files recursively. With no ``paths``, return a DataFrame the optimizer knows is empty."""
    df = spark.read.option("recursiveFileLookup", True).schema(schema).parquet(*paths)
    return df if paths else df.limit(0)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, oldest first."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)


def repartition_if_small(df: DataFrame, like: DataFrame) -> DataFrame:
    """Repartition ``df`` for CPU-bound work if its source table, ``like``, is small.

    A table is small if it has fewer partitions than half the core count, which means at most a few
    megabytes per core. Larger tables are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * like.rdd.getNumPartitions() < num_cores else df
    )


@dataclass(frozen=True)
class Inputs:
    """An input folder that stores each table as ``<name>.parquet``, either a file or a folder of files.

    ``locations`` overrides the paths of individual tables. ``tables`` supplies DataFrame factories that
    batch jobs use instead of reading files.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)
    files_per_batch: int | None = None
    tables: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return self.locations.get(table, f"{self.folder}/{table}.parquet")

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table's current contents using its declared schema or a wider ``schema``."""
        schema = schema or INPUT_SCHEMAS[table]
        if table in self.tables:
            return self.tables[table]().select(schema.names)
        return read_parquet(self.spark, [self.path(table)], schema)

    def raw_mail(self) -> DataFrame:
        """Read the mail table, repartitioned if small, for jobs that decode every message."""
        mail = self.read("mail_messages")
        return repartition_if_small(mail, like=mail)

    def stream(self, table: str) -> DataFrame:
        """Stream a table's files as they arrive."""
        return stream_parquet(
            self.spark, self.path(table), INPUT_SCHEMAS[table], self.files_per_batch
        )
