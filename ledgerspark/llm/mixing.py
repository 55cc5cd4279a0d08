"""Mix sources to target weights by Poisson resampling.

A source's sampling *rate* is the average number of times each of its documents must appear for the source
to reach its target share. Each document's copy count is drawn from a Poisson distribution with that mean.
The draw applies the inverse CDF to a hash of the document id, so it needs no coordination between tasks
and is deterministic across retries and partitionings.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerspark.llm.columns import nested_literal, row_as_struct

# Maximum number of copies of a document that a task generates at a time.
_COPIES_PER_CHUNK = 1024


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float],
    rest_weight: float = 0.0,
    scale: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample and downsample ``documents`` (doc_id, source) so that the sources match the given ``weights``.

    Shares are measured by ``size``, which defaults to the character count of ``text``. The expected output
    size is ``scale`` times the input size. All unlisted sources, including the null source, share
    ``rest_weight`` in proportion to their sizes. A source of size 0 gets no copies, and its weight is
    redistributed to the others.

    Returns one row per copy, sorted by ascending ``shuffle_key``, which gives a global random order. The
    output has the input columns plus a zero-based ``copy`` index; existing ``copy`` and ``shuffle_key``
    columns are overwritten. A null or empty text has size 0 and is sampled like the rest of its source.
    Rows with the same id are treated as one document: they get the same copies and are adjacent in the
    output. A row with a null id is sampled by a hash of its content. Empty input produces an empty result.
    """
    target_weights = [rest_weight, *weights.values()]
    if not all(0 <= value < math.inf for value in [*target_weights, scale]) or not any(
        target_weights
    ):
        raise ValueError(
            "weights and scale must be finite and not negative, and some weight must be positive"
        )
    source_names = nested_literal(list(weights), "array<string>")
    pool = zeroifnull(array_position(source_names, col("source").cast("string"))).cast(
        "int"
    )
    doc_size = greatest(length("text") if size is None else size, lit(0))
    # Collects at most one row per weight, regardless of the number of sources.
    sizes = dict(documents.groupBy(pool).agg(F.sum(doc_size).cast("double")).collect())
    cdfs = [
        build_poisson_cdf(rate)
        for rate in _compute_sampling_rates(target_weights, sizes, scale)
    ]

    cdf = get(
        nested_literal(cdfs, "array<struct<least: bigint, cumulative: array<double>>>"),
        col("pool"),
    )
    num_copies = cdf.least + F.size(
        F.filter(cdf.cumulative, lambda probability: probability <= col("uniform"))
    )
    fallback_key = when(isnull("row.doc_id"), to_json("row", {"timeZone": "UTC"}))
    sampled_df = (
        documents.select(
            row_as_struct(documents, ["copy", "shuffle_key"]), pool.alias("pool")
        )
        .withColumn("draw", xxhash64(lit(seed), "row.doc_id", fallback_key))
        .withColumn("uniform", shiftrightunsigned("draw", 11) / 2.0**53)
        .select("row", "draw", num_copies.alias("copies"))
    )
    chunk_starts = when(
        col("copies") > 0, sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_CHUNK))
    )
    chunks_df = sampled_df.withColumn("first", explode(chunk_starts))
    if any(cdf["least"] > _COPIES_PER_CHUNK for cdf in cdfs):
        chunks_df = chunks_df.repartition(
            int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "draw",
            "first",
        )
    last_copy = least(col("first") + _COPIES_PER_CHUNK, col("copies")) - 1
    # Break ties by input partition id so that a skewed id is spread across many tasks.
    return (
        chunks_df.withColumn("copy", explode(sequence("first", last_copy)))
        .select("row.*", "copy", xxhash64("draw", "copy").alias("shuffle_key"))
        .orderBy("shuffle_key", spark_partition_id())
    )


def build_poisson_cdf(rate: float) -> dict:
    """Return a Poisson CDF table with the ``cumulative`` probabilities of the counts starting at ``least``.

    The table spans nine standard deviations on either side of the mean, more than a 53-bit draw can reach.
    Terms are computed relative to the first one to avoid underflow at large rates.
    """
    half_width = 9 * math.sqrt(rate)
    min_count = max(0, math.floor(rate - half_width))
    max_count = math.ceil(rate + half_width) + 12
    terms = accumulate(
        range(min_count + 1, max_count + 1),
        lambda term, count: term * rate / count,
        initial=1.0,
    )
    cumulative_sums = list(accumulate(terms))
    return {
        "least": min_count,
        "cumulative": [value / cumulative_sums[-1] for value in cumulative_sums],
    }


def _compute_sampling_rates(
    target_weights: list[float], sizes: dict[int, float], scale: float
) -> list[float]:
    active_weights = {
        pool: weight
        for pool, weight in enumerate(target_weights)
        if weight and sizes.get(pool)
    }
    size_per_weight = (
        scale * math.fsum(sizes.values()) / sum(active_weights.values())
        if active_weights
        else 0.0
    )
    return [
        (
            size_per_weight * active_weights[pool] / sizes[pool]
            if pool in active_weights
            else 0.0
        )
        for pool in range(len(target_weights))
    ]
