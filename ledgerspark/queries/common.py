"""Shared query helpers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StructType

from ledgerspark.domain import ENTRY_QUESTIONS
from ledgerspark.functions.binding import compute_once
from ledgerspark.operators.records import record_members
from ledgerspark.schemas import LEDGER, VALUE_KEYS
from ledgerspark.sources.inputs import Inputs
from ledgerspark.sources.scratch import new_shared_folder
from ledgerspark.sources.workspace import TRANSACTIONS, Workspace

# Queries use a fixed record timestamp so that their results are reproducible.
RUN_TIME = datetime(2024, 7, 1)

# The input table directory, or an ``Inputs`` instance such as the result of ``Workspace.as_inputs``.
Data = str | Inputs


def inputs(spark: SparkSession, data: Data) -> Inputs:
    """Resolve ``data`` to an ``Inputs`` instance."""
    return data if isinstance(data, Inputs) else Inputs(spark, data)


def read(spark: SparkSession, data: Data, table: str) -> DataFrame:
    """Read an input table by name."""
    return inputs(spark, data).read(table)


def read_all(spark: SparkSession, data: Data, *tables: str) -> list[DataFrame]:
    """Read the named input tables, in the order given."""
    return [read(spark, data, table) for table in tables]


def raw_mail(spark: SparkSession, data: Data) -> DataFrame:
    """Read the raw mail table, for queries that decode every message."""
    return inputs(spark, data).raw_mail()


def new_workspace(spark: SparkSession, data: Data) -> Workspace:
    """Create a temporary workspace over the input tables. It is deleted when the application exits."""
    folder = new_shared_folder(spark, "workspace")
    folder.remove_at_exit()
    return Workspace(inputs(spark, data), folder.path)


def with_parsed_record(
    messages: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Parse JSON written by this library into a ``record`` column. Fields are strings unless ``schema`` is given."""
    options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    record = from_json("doc", schema, options) if schema else record_members(col("doc"))
    return compute_once(messages, record=record)


def published_mail_records(workspace: Workspace) -> DataFrame:
    """Read the records that mail ingestion published to the workspace's transactions topic."""
    value_columns = [f"record.{key}" for key in VALUE_KEYS if key != "category_ml"]
    return with_parsed_record(workspace.topic(TRANSACTIONS).read(), LEDGER).select(
        "record.id", "mailbox_id", *value_columns
    )


def published_entries(workspace: Workspace) -> DataFrame:
    """Read the manual entries published to the workspace's transactions topic."""
    return with_parsed_record(workspace.topic(TRANSACTIONS).read()).selectExpr(
        "response_id",
        "record.id",
        "mailbox_id",
        *[f"record.{field}" for field in ENTRY_QUESTIONS],
        "CAST(record.updated_at AS timestamp_ntz) AS updated_at",
        "record.pipeline_source",
    )
