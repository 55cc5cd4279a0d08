"""Topics of JSON records, backed by a folder or by Kafka.

Consumers receive rows matching ``schemas.TOPIC``. Producers supply rows with ``record_id``, ``mailbox_id``,
``produced_at`` and ``doc``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from ledgerspark.functions.times import instant_to_utc
from ledgerspark.schemas import POSITION, STRING, TIME, TOPIC, extend_schema, struct
from ledgerspark.sources.inputs import stream_parquet
from ledgerspark.sources.tables import AppendLog, KeyedTable

# Each record is stored with its id and, where applicable, its form response id and model version.
STORED_TOPIC = extend_schema(
    TOPIC, record_id=STRING, response_id=STRING, model_published_at=TIME
)


class FolderTopic:
    """A folder-backed topic that publishes each batch exactly once. ``publish_new`` tracks ids under ``sent_path``."""

    def __init__(self, spark: SparkSession, path: str, sent_path: str):
        self._log = AppendLog(spark, path, STORED_TOPIC)
        self._sent_path = sent_path

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._log.read()

    def stream(self) -> DataFrame:
        """Stream messages as they are published. A consumer may start before the first producer."""
        folder = self._log.folder
        folder.create()
        return stream_parquet(folder.spark, folder.path, TOPIC)

    def publish(self, records: DataFrame, batch: str) -> None:
        """Publish a batch unless one with that name already exists.

        Records forwarded from another topic keep their partition and offset. For new records,
        each batch gets its own partition, so producers do not need to coordinate offsets.
        """
        self._log.append(_assign_partitions_and_offsets(records, batch), batch)

    def publish_new(self, records: DataFrame, series: str) -> None:
        """Publish ``records`` (one per ``record_id``), deduplicated against earlier batches of this ``series``.

        Batches in a series are numbered, so if two producers publish concurrently, the second gets a
        ``FileExistsError``. A batch's ids are recorded just before the next batch, so a crash cannot lose them.
        """
        sent_ids = _sent_ids_table(
            self._log.folder.spark, self._sent_path, series
        ).latest()
        while self._log.folder.holds(batch := f"{series}-{sent_ids.number + 1:010d}"):
            sent_ids = sent_ids.insert(self._log.read([batch]))
        self._log.folder.publish(
            batch,
            _assign_partitions_and_offsets(
                sent_ids.absent(records), batch
            ).write.parquet,
        )


class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package; ``options`` are passed to that connector.

    Delivery is at least once. The ledger writer deduplicates redelivered records by id.
    Kafka has no lookup by record id, so ``publish_new`` tracks sent ids under ``path``.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str, options: Mapping[str, str]
    ):
        self.spark = spark
        self.path = path
        self.name = name
        self.options = options

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream messages as they are published."""
        return self._load(self.spark.readStream)

    def publish(self, records: DataFrame, batch: str) -> None:
        """Send a batch of records."""
        to_kafka_rows(records).write.format("kafka").options(
            **self.options, topic=self.name
        ).save()

    def publish_new(self, records: DataFrame, series: str) -> None:
        """Send the records not already marked as sent by an earlier batch of this ``series``."""
        sent_ids = _sent_ids_table(self.spark, self.path, series).latest()
        unsent = sent_ids.absent(records)
        batch = f"{series}-{sent_ids.number + 1:010d}"
        self.publish(
            (
                _assign_partitions_and_offsets(unsent, batch)
                if "log_offset" in unsent.columns
                else unsent
            ),
            batch,
        )
        sent_ids.insert(unsent)

    def _load(self, reader) -> DataFrame:
        options = {"startingOffsets": "earliest", **self.options}
        df = (
            reader.format("kafka")
            .options(**options, subscribe=self.name, includeHeaders=True)
            .load()
        )
        return from_kafka_rows(df)


Topic = FolderTopic | KafkaTopic


def _sent_ids_table(spark: SparkSession, path: str, series: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{path}/{series}", struct(record_id=STRING), ["record_id"]
    )


def _assign_partitions_and_offsets(records: DataFrame, batch: str) -> DataFrame:
    """Add the ``log_partition`` and ``log_offset`` columns if they are missing."""
    defaults = {
        "log_partition": shiftrightunsigned(xxhash64(lit(batch)), 1),
        "log_offset": monotonically_increasing_id(),
    }
    return records.withColumns(
        {name: value for name, value in defaults.items() if name not in records.columns}
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink format, keyed by record id with the mailbox id in a header.

    Send order across tasks is nondeterministic, so records forwarded from another topic also include
    their source position in headers, which consumers use for ordering.
    """
    header_columns = (
        ["mailbox_id", *POSITION.names]
        if "log_offset" in records.columns
        else ["mailbox_id"]
    )
    headers = ", ".join(
        f"struct('{name}' AS key, binary(string({name})) AS value)"
        for name in header_columns
    )
    return records.selectExpr(
        "binary(record_id) AS key",
        "binary(doc) AS value",
        f"array({headers}) AS headers",
    )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic messages."""

    def get_header(name: str, default: Column) -> Column:
        header_value = expr(
            f"string(get(filter(headers, header -> header.key = '{name}'), 0).value)"
        )
        return coalesce(header_value.try_cast(TOPIC[name].dataType), default).alias(
            name
        )

    return df.select(
        get_header("log_offset", col("offset")),
        get_header("log_partition", col("partition")),
        get_header("produced_at", instant_to_utc(col("timestamp"))),
        get_header("mailbox_id", lit(None)),
        col("value").cast("string").alias("doc"),
    )
