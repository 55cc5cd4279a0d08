"""Join helpers that handle skewed keys and lookup tables of any size."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    get,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

NUM_SALTS = 32
MAX_IN_LIST_KEYS = 256
# A Bloom filter has one 64-bit word for every two keys, up to 16 MB.
MAX_BLOOM_FILTER_WORDS = 2**21
_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` with one row per key.

    Spark broadcasts the lookup if it is under the session's broadcast threshold. Otherwise, hot keys
    are split across tasks by adaptive query execution (AQE) if enabled, or by salting if not.

    AQE only splits a skewed join if no other operator relies on either of its shuffles. It skips the
    optimization when the lookup or the result is grouped by the join keys, which is the usual
    case. Adding a derived join key prevents Spark from sharing those shuffles.
    """
    conf = rows.sparkSession.conf
    if all(conf.get(name).lower() == "true" for name in _SKEW_SETTINGS):
        row_salt = xxhash64(*keys)
        key_types = dict(rows.dtypes)
        lookup_salt = xxhash64(*[col(key).try_cast(key_types[key]) for key in keys])
    else:
        row_salt = spark_partition_id() % NUM_SALTS
        lookup_salt = explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    salted_lookup = lookup.withColumn("_route", lookup_salt)
    return (
        rows.withColumn("_route", row_salt)
        .join(salted_lookup, [*keys, "_route"], how)
        .drop("_route")
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, for joins where both sides grow with the data.

    Spark estimates a narrow projection of a wide table as a proportional share of its compressed size. Ids
    compress poorly, so millions of them can be mistaken for a small table and broadcast through the driver.
    """
    return rows.hint("merge")


def distinct_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate ``rows`` by key and semi join to ``keys_df``, which has one row per key.

    If Spark can broadcast ``keys_df``, it pushes the join below the aggregation. Otherwise both
    share one shuffle, to which each task writes only one row per key.
    """
    return rows.dropDuplicates(list(keys)).join(keys_df, list(keys), "left_semi")


def build_key_prefilter(keys_df: DataFrame) -> Column:
    """Build a predicate that matches every row whose keys are in ``keys_df``, with few false positives.

    Applied before a join, it avoids shuffling a large table without broadcasting ``keys_df``. ``keys_df`` must
    have only the key columns, with the table's types. It may be read more than once, so it should be materialized.
    """
    key_rows = collect_if_small(keys_df)
    return (
        in_bloom_filter(keys_df)
        if key_rows is None
        else in_list(keys_df.columns, key_rows)
    )


def collect_if_small(rows: DataFrame) -> list[Row] | None:
    """Collect the rows if there are few enough to inline as literals in a plan; otherwise return None."""
    collected = rows.take(MAX_IN_LIST_KEYS + 1)
    return collected if len(collected) <= MAX_IN_LIST_KEYS else None


def in_list(keys: Sequence[str], key_rows: list[Row]) -> Column:
    """Build an IN-list prefilter from ``collect_if_small`` output. Literals let Parquet skip non-matching pages."""
    predicates = [
        col(key).isin(list({row[key] for row in key_rows} - {None})) | isnull(key)
        for key in keys
    ]
    return reduce(operator.and_, predicates, lit(bool(key_rows)))


def in_bloom_filter(keys_df: DataFrame) -> Column:
    """Build a Bloom prefilter for any key count. Its size is capped, so false positives rise past a few million."""
    keys = keys_df.columns
    count, *ranges = keys_df.agg(
        F.count("*"), *[array(F.min(key), F.max(key)) for key in keys]
    ).first()
    in_range = [
        col(key).between(*bounds) | isnull(key) for key, bounds in zip(keys, ranges)
    ]
    num_words = min(count // 2 + 1, MAX_BLOOM_FILTER_WORDS)
    hash_sql = f"xxhash64('filter', {', '.join(keys)})"
    word_index = expr(f"int(shiftrightunsigned({hash_sql}, 24) % {num_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bitset = (
        keys_df.select(word_index.alias("word"), mask.alias("bits"))
        .union(
            keys_df.sparkSession.range(num_words, numPartitions=1).selectExpr(
                "int(id)", "0L"
            )
        )
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .selectExpr("sort_array(collect_list(struct(word, bits))).bits")
    )
    return reduce(operator.and_, in_range) & (
        get(bitset.scalar(), word_index).bitwiseAND(mask) == mask
    )
