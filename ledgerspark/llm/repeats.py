"""Prefiltering that lets rows with unique keys bypass a group-by."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, xxhash64

from ledgerspark.operators.joins import build_key_prefilter
from ledgerspark.sources.scratch import materialize


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with guaranteed unique ``keys`` and duplicate candidates, shuffling only the keys.

    The candidates include every row with duplicate keys, plus a few Bloom filter false positives.
    Null keys compare equal.
    """
    key_hash = xxhash64(*keys).alias("_keys")
    duplicate_keys = materialize(
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
        .select(key_hash)
    )
    keyed_df = df.select("*", key_hash)
    is_candidate = build_key_prefilter(duplicate_keys)
    return keyed_df.where(~is_candidate).drop("_keys"), keyed_df.where(
        is_candidate
    ).drop("_keys")
