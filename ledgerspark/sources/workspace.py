"""Job inputs and the storage layout of all job outputs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerspark import schemas
from ledgerspark.functions.times import time_literal
from ledgerspark.sources.inputs import Inputs
from ledgerspark.sources.models import ModelStore, list_model_versions
from ledgerspark.sources.tables import AppendLog, KeyedTable
from ledgerspark.sources.topics import FolderTopic, KafkaTopic, Topic

TRANSACTIONS = "transactions"
CLASSIFIED = "classified_transactions"
TRIGGERS = "writer_triggers"


class Workspace:
    """Read-only input tables and an ``output`` directory where jobs persist their state.

    The ledger, bookmarks and file catalogue are initialized from the corresponding input tables and
    stored in the output directory after their first write. Topics are also backed by directories, unless
    ``kafka`` provides connector options such as ``kafka.bootstrap.servers``.
    """

    def __init__(
        self, inputs: Inputs, output: str, kafka: Mapping[str, str] | None = None
    ):
        self.spark = inputs.spark
        self.inputs = inputs
        self.output = str(output).rstrip("/")
        self.kafka = kafka
        self._tables: dict[str, KeyedTable] = {}

    @cached_property
    def ledger(self) -> KeyedTable:
        """The ledger table, including the lineage column, which is null in the input table."""
        load_initial = partial(self.inputs.read, "ledger", schemas.STORED_LEDGER)
        return self.table(
            "ledger",
            schemas.STORED_LEDGER,
            [schemas.primary_key(schemas.LEDGER)],
            load_initial,
        )

    def read_ledger(self) -> DataFrame:
        """Read the ledger without its internal lineage column."""
        return self.ledger.read().drop("lineage")

    @cached_property
    def catalogue(self) -> KeyedTable:
        """The catalogue of the owners' Drive files."""
        return self.table(
            "drive_files",
            schemas.DRIVE_FILES,
            ["file_id"],
            partial(self.inputs.read, "drive_files"),
        )

    def read_catalogue(self) -> DataFrame:
        """Read the entries for input files and forms created in this workspace, excluding retired forms."""
        input_df = self.unretired(self.inputs.read("drive_files"))
        stored_df = self.catalogue.read()
        return stored_df.union(input_df.join(stored_df, "file_id", "left_anti"))

    @cached_property
    def retired_forms(self) -> KeyedTable:
        """Review forms removed from the catalogue after their corrections were applied, with their answers."""
        return self.table("retired_forms", schemas.RETIRED_FORMS, ["form_id"])

    def unretired(self, files_df: DataFrame) -> DataFrame:
        """Filter retired forms out of the given catalogue entries."""
        active_df = self.retired_forms.latest().absent(
            files_df.withColumnRenamed("file_id", "form_id")
        )
        return active_df.withColumnRenamed("form_id", "file_id")

    @cached_property
    def bookmarks(self) -> KeyedTable:
        """The log of read positions for each mailbox."""
        return self.table(
            "bookmarks",
            schemas.BOOKMARKS,
            ["id"],
            partial(self.inputs.read, "bookmarks"),
        )

    @cached_property
    def anchors(self) -> KeyedTable:
        """The received timestamp of each mailbox's bookmarked message, stored to avoid a lookup during ingestion."""
        return self.table("anchors", schemas.ANCHORS, ["mailbox_id"])

    @cached_property
    def outbox(self) -> KeyedTable:
        """One notification per review request, queued for delivery."""
        return self.table("outbox", schemas.NOTICES, ["id"])

    @cached_property
    def imported_records(self) -> KeyedTable:
        """Records from all imported CSV files. Those with status "ok" are used as training examples."""
        return self.table("imported_records", schemas.IMPORTED_RECORDS, ["record_id"])

    @cached_property
    def reviews(self) -> KeyedTable:
        """One review request per ledger row inserted from a mail record."""
        return self.table("review_requests", schemas.REVIEW_REQUESTS, ["id"])

    @cached_property
    def outcomes(self) -> KeyedTable:
        """The write outcome of each message."""
        return self.table("write_outcomes", schemas.WRITE_OUTCOMES, schemas.MESSAGE_KEY)

    @cached_property
    def models(self) -> ModelStore:
        """The model versions trained in this workspace."""
        return ModelStore(self.spark, f"{self.output}/models")

    @cached_property
    def pair_models(self) -> ModelStore:
        """The versions of the model that also uses bigram features."""
        return ModelStore(self.spark, f"{self.output}/pair_models")

    def published_versions(self) -> list[datetime]:
        """List the token weight versions from the inputs and this workspace, oldest first."""
        return sorted(
            {
                *list_model_versions(self.inputs.read("model_weights")),
                *self.models.versions(),
            }
        )

    def published_weights(self, since: datetime) -> DataFrame:
        """Return the weights of all ``published_versions`` at or after ``since``."""
        input_df = self.inputs.read("model_weights").where(
            col("published_at") >= time_literal(since)
        )
        return input_df.unionByName(
            self.models.weights(*[v for v in self.models.versions() if v >= since])
        )

    def as_inputs(self) -> Inputs:
        """Return query inputs backed by this workspace's current ledger, bookmarks, catalogue and models."""
        overrides = {
            "ledger": self.ledger.read,
            "bookmarks": self.bookmarks.read,
            "drive_files": self.read_catalogue,
            "model_weights": partial(self.published_weights, datetime.min),
        }
        return replace(self.inputs, tables={**self.inputs.tables, **overrides})

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        load_initial: Callable[[], DataFrame] | None = None,
    ) -> KeyedTable:
        """Return the named table, which has one row per key."""
        if name not in self._tables:
            self._tables[name] = KeyedTable(
                self.spark, f"{self.output}/{name}", schema, keys, load_initial
            )
        return self._tables[name]

    def store(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Write ``df`` as the next version of a table and return the stored rows."""
        return self.table(name, df.schema, keys).latest().replace(df).rows()

    def log(self, name: str, schema: StructType) -> AppendLog:
        """Return the named append-only table."""
        return AppendLog(self.spark, f"{self.output}/{name}", schema)

    def quarantine(self, name: str) -> KeyedTable:
        """Return the named quarantine table of rejected input rows and their rejection reasons."""
        return self.table(f"quarantine/{name}", *schemas.QUARANTINES[name])

    def topic(self, name: str) -> Topic:
        """Return the named topic of JSON records."""
        if self.kafka:
            return KafkaTopic(
                self.spark, f"{self.output}/sent/{name}", name, self.kafka
            )
        return FolderTopic(
            self.spark, f"{self.output}/topics/{name}", f"{self.output}/sent/{name}"
        )

    def checkpoint(self, consumer: str) -> str:
        """Return the checkpoint location for a streaming consumer."""
        return f"{self.output}/checkpoints/{consumer}"
