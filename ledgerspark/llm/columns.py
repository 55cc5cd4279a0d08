"""Column expressions shared by several operators."""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, from_json, lit, struct


def row_as_struct(df: DataFrame, exclude: Collection[str]) -> Column:
    """Pack the input columns into a struct named ``row`` to avoid name collisions with intermediate columns.

    ``exclude`` lists the operator's output columns, which replace input columns of the same name.
    """
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in exclude
    ]
    return struct(*[f"`{name}`" for name in escaped_names]).alias("row")


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of any size from one JSON string, avoiding a Spark call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def all_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )
