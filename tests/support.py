"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerspark.schemas import INPUT_SCHEMAS
from ledgerspark.sources.inputs import Inputs
from ledgerspark.sources.workspace import Workspace


class Site:
    """A test workspace whose input tables start empty and are appended to one file at a time."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.inputs = root / "inputs"
        self.output = root / "output"
        for table in INPUT_SCHEMAS:
            (self.inputs / f"{table}.parquet").mkdir(parents=True)

    def add(self, **tables: list[dict]) -> "Site":
        """Append one Parquet file to each named table. Columns omitted from a row are null."""
        for table, rows in tables.items():
            table_dir = self.inputs / f"{table}.parquet"
            arrow_table = pa.Table.from_pylist(
                rows, to_arrow_schema(INPUT_SCHEMAS[table])
            )
            pq.write_table(arrow_table, table_dir / ".arriving")
            (table_dir / ".arriving").rename(
                table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
            )
        return self

    def read(self, table: str):
        """Read an input table."""
        return self.workspace.inputs.read(table)

    @property
    def workspace(self) -> Workspace:
        """Return a fresh workspace, as a newly started job would see it. Streams read one file per micro-batch."""
        return Workspace(
            Inputs(self.spark, str(self.inputs), files_per_batch=1), str(self.output)
        )


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate ``expression(column)`` for each of ``values`` and return the results in input order."""
    input_df = spark.createDataFrame(
        pa.table({"place": range(len(values)), "value": list(values)})
    )
    # Repartition to prevent constant folding, which would bypass Spark's generated code.
    result_df = input_df.repartition(2).select(
        "place", expression(col("value").cast(data_type)).alias("result")
    )
    return [
        row.result for row in sorted(result_df.collect(), key=lambda row: row.place)
    ]


def tuples(rows, *columns) -> list[tuple]:
    """Collect the given DataFrame columns (all by default) as sorted tuples, nulls first."""
    collected = map(tuple, rows.select(*columns or ["*"]).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def index_by_key(rows, key: str, column: str | None = None) -> dict:
    """Collect a DataFrame into a dict of rows, or of one column's values, by ``key``. Keys must be unique."""
    collected = rows.collect()
    result = {row[key]: row[column] if column else row.asDict() for row in collected}
    assert len(result) == len(collected), f"{key} is not unique"
    return result


def connect_duckdb(data_dir):
    """Open a DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for table, schema in INPUT_SCHEMAS.items():
        connection.register(
            table,
            pq.read_table(
                f"{data_dir}/{table}.parquet", schema=to_arrow_schema(schema)
            ),
        )
    return connection


def assert_equals_sql(rows, connection, sql: str) -> None:
    """Assert that the DataFrame's columns and rows match DuckDB's result for ``sql``, ignoring row order."""
    relation = connection.sql(sql)
    assert rows.columns == relation.columns
    actual, expected = (
        Counter(map(_comparable, records))
        for records in (rows.collect(), relation.fetchall())
    )
    assert expected, "an empty result proves nothing"
    assert (actual - expected, expected - actual) == (Counter(), Counter())


def _comparable(value):
    if isinstance(value, tuple | list):
        return tuple(map(_comparable, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return value


def get_executed_plan(rows) -> str:
    """Return the executed physical plan of a collected DataFrame."""
    return rows._jdf.queryExecution().executedPlan().executedPlan().toString()


def count_shuffled_rows(rows) -> int:
    """Count the shuffle records written while collecting a DataFrame."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(rows._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a job crash."""


def simulate_crash_at(owner, name: str, after: bool = False):
    """Patch a function or method to raise ``Stop``. If ``after`` is true, call the original first."""
    original = getattr(owner, name)

    def raise_crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise Stop("stopped on purpose")

    return mock.patch.object(owner, name, raise_crash)


@contextmanager
def crashing_at(owner, name, after=False):
    """Inject a crash into the given function and assert that it fails the streaming query during a micro-batch."""
    with simulate_crash_at(owner, name, after), pytest.raises(
        StreamingQueryException, match=Stop.__name__
    ):
        yield
