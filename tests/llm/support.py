"""Helpers for testing the training data operators on small tables. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS_SCHEMA = "doc_id long, text string"


def table(spark, rows, schema_ddl: str, partitions: int = 3):
    """Create a repartitioned DataFrame from tuples. Missing trailing values are null."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).repartition(partitions)


def with_placeholder_columns(df, *names: str):
    """Add placeholder columns to ``df``, each containing its own name as a literal."""
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in names])


def words(count: int, seed: int, vocab_size: int = 10**6) -> list[str]:
    """Generate random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def connected_components(nodes, edges) -> dict[int, tuple[int, int]]:
    """Return each node's component id (its smallest reachable node) and degree, using depth-first search."""
    adjacency = {node: set() for node in nodes}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return {
        node: (component_ids[node], len(neighbours))
        for node, neighbours in adjacency.items()
    }


def plan(df) -> str:
    """Return the physical plan of a DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame and return the total number of shuffle records written by its plan."""

    def sum_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def runs_python(df) -> bool:
    """Return whether the physical plan processes any rows in Python."""
    return any(
        node in plan(df) for node in ("Python", "InArrow", "InPandas", "ExistingRDD")
    )
