"""Helpers for running streaming queries and deduplicating streams."""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.session import with_defaults
from ledgerspark.sources.scratch import scratch_scope

LOG = logging.getLogger(__name__)
BatchHandler = Callable[[DataFrame, str], None]

_MAX_ATTEMPTS = 5
# State is never evicted, so it needs a disk-backed state store and changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_name)`` with the new or updated rows of each micro-batch.

    ``batch_name`` is unique across streams and stays the same when a micro-batch is replayed after a
    crash. Data materialized by the handler is cleaned up when it returns. On a concurrent write
    conflict, such as between the two streams that share the ledger, the batch is retried against the
    latest table version.

    The handler of a stateful stream should ``materialize`` its rows first. Spark commits the state only
    if they are fully evaluated, even in a replay whose output has already been written.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        for attempt in range(1, _MAX_ATTEMPTS + 1):
            try:
                with scratch_scope(spark):
                    handler(batch_df, f"{query_id}-{batch_id:010d}")
                return
            except FileExistsError as exc:
                if attempt == _MAX_ATTEMPTS:
                    raise
                LOG.warning("handling batch %d again: %s", batch_id, exc)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _stream_defaults(spark):
        query = writer.foreachBatch(process_batch).start()
    if not interval:
        query.awaitTermination()
    return query


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key and drop all duplicates, no matter how late they arrive.

    Streaming ``dropDuplicates`` has no partial aggregation, so all duplicates of a row would be shuffled to
    one task. Deduplicating per input partition first limits that task to one row per key from each partition.
    """
    partial_df = stream_df.withColumn("_origin", spark_partition_id()).dropDuplicates(
        [*keys, "_origin"]
    )
    return partial_df.drop("_origin").dropDuplicates(list(keys))


def _stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults for configs the user has not set, so a query can copy them at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return with_defaults(spark, defaults)
