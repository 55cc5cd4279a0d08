"""Near-duplicate detection for embeddings using spherical-cap filters.

Each distinct vector is mapped to the filters it matches (``cap_filters``). Candidate generation shuffles
only ids. Vectors are shuffled only for filters that match more than one vector, and are then compared
exactly. A pair that shares several filters is counted in the largest bucket. Vectors that share no id,
content or filter with another are pruned by Bloom filters and are not shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    exists,
    expr,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerspark.llm.arrays import flatten, groups, to_matrix
from ledgerspark.llm.cap_filters import CapFilters, build_cap_filters, normalize_rows
from ledgerspark.llm.columns import all_finite
from ledgerspark.llm.links import (
    TILE_SUMMARY_SCHEMA,
    deduplicate_by_digest,
    summarize_tile,
    with_components,
)
from ledgerspark.llm.repeats import split_duplicate_candidates
from ledgerspark.operators.joins import lookup_join, build_key_prefilter
from ledgerspark.sources.scratch import materialize

_DECODE_BATCH_SIZE = 2048


def deduplicate_embeddings(
    embeddings: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.995,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link ``embeddings`` (vec_id, embedding, label) with the same label and cosine similarity >= ``cosine``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of directly linked vectors), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).
    Every link is verified in double precision, so there are no false positives. A pair exactly at the
    threshold is found with probability ``recall``, more similar pairs with higher probability, and identical
    vectors always. ``tile_rows`` limits the work per task and does not affect the result.

    A vector has no links if its label is null, or if it is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions never link. For duplicate ids, the greatest valid (label, vector)
    is used, and rows with a null id are dropped. Other columns are ignored, and empty input produces an
    empty result.
    """
    if not (0 < cosine < 1 and 0 < recall < 1):
        raise ValueError("cosine and recall must lie between 0 and 1")
    vectors_df = _prepare_vectors(embeddings)
    distinct_df = _deduplicate_vectors(vectors_df)
    buckets_df = materialize(
        _assign_candidate_buckets(distinct_df, cosine, recall, seed)
    )
    assignments_df = (
        distinct_df.where(build_key_prefilter(buckets_df.select("node")))
        # Force a sort-merge join: bucket lists compress so well that file size understates the broadcast cost.
        .join(buckets_df.hint("merge"), "node")
        .select("*", posexplode("buckets").alias("place", "this"))
        .selectExpr(
            "node",
            "copies",
            "vector",
            "this.*",
            "slice(buckets.bucket, 1, place) AS earlier",
        )
        .withColumn("parts", ceil(col("members") / tile_rows))
        .withColumn("part", pmod(xxhash64("node"), col("parts")))
        # Split large buckets into parts. Each tile compares one part with itself or with one other part.
        .withColumn("other", expr("explode(sequence(0, parts - 1))"))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("members", "parts", "other")
    )
    tiles = assignments_df.groupBy("bucket", "low", "high")
    summaries_df = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, cosine), TILE_SUMMARY_SCHEMA
    )
    components_df = with_components(
        vectors_df.select("node", "digest"), distinct_df, summaries_df
    )
    return components_df.selectExpr(
        "node AS vec_id", "n_links", "component_id", "node = component_id AS kept"
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per id, with a ``digest`` of its label and vector if both are valid."""
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull() & all_finite(vector) & exists(vector, lambda x: x != 0)
    )
    content = when(is_valid, struct("label", vector.alias("vector"))).alias("content")
    df = embeddings.where("vec_id IS NOT NULL").select(
        col("vec_id").cast("long").alias("node"), content
    )
    unique_df, candidates_df = split_duplicate_candidates(df, ["node"])
    nodes_df = unique_df.union(candidates_df.groupBy("node").agg(F.max("content")))
    digest = struct(
        *[xxhash64(lit(half), "content").alias(half) for half in ("upper", "lower")]
    )
    return materialize(
        nodes_df.select(
            "node",
            "content.*",
            when(col("content").isNotNull(), digest).alias("digest"),
        )
    )


def _deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    """Apply ``deduplicate_by_digest``, shuffling only the vectors that may have a duplicate."""
    unique_df, candidates_df = split_duplicate_candidates(
        vectors_df.where("digest IS NOT NULL"), ["digest"]
    )
    return deduplicate_by_digest(candidates_df, "label", "vector").unionByName(
        unique_df.withColumn("copies", lit(1))
    )


def _assign_candidate_buckets(
    distinct_df: DataFrame, cosine: float, recall: float, seed: int
) -> DataFrame:
    """Return the candidate ``buckets`` (members, bucket) of each node that shares a filter, largest first.

    A bucket id is a hash of its member set, so filters with identical members are deduplicated. A bucket is
    dropped if all its members rank the same other bucket first, since that bucket covers all its pairs.
    """
    filter_keys = ["label", "dimension", "filter"]
    _, matches_df = split_duplicate_candidates(
        materialize(_match_cap_filters(distinct_df, cosine, recall, seed)), filter_keys
    )
    buckets_df = materialize(
        matches_df.groupBy(filter_keys)
        .agg(bit_xor(xxhash64("node")).alias("bucket"), count("*").alias("members"))
        .where("members > 1")
    )
    joined_df = lookup_join(matches_df, buckets_df, filter_keys)
    members_df = materialize(joined_df.select("node", "members", "bucket").distinct())
    sort_key = struct("members", "bucket")
    required_buckets_df = (
        members_df.withColumn(
            "first", max_by("bucket", sort_key).over(Window.partitionBy("node"))
        )
        .groupBy("bucket")
        .agg(expr("min(first) != max(first) OR min(first) = bucket AS needed"))
        .where("needed")
    )
    by_node = lookup_join(members_df, required_buckets_df, ["bucket"]).groupBy("node")
    return by_node.agg(sort_array(collect_list(sort_key), asc=False).alias("buckets"))


def _match_cap_filters(
    distinct_df: DataFrame, cosine: float, recall: float, seed: int
) -> DataFrame:
    """Return one row per vector and matching filter.

    Dimensions with the same bit length share a filter set, sized for their largest label group. This leaves
    only a few filter sets to broadcast, and their size is determined by the longest vector.
    """
    dimension = size("vector")
    vectors_df = distinct_df.select(
        "node",
        "label",
        dimension.alias("dimension"),
        "vector",
        length(F.bin(dimension)).alias("design"),
    )
    label_counts_df = vectors_df.groupBy("design", "dimension", "label").count()
    filters_by_design = {
        design: tuple(build_cap_filters(max_dimension, max_count, cosine, recall, seed))
        for design, max_dimension, max_count in label_counts_df.groupBy("design")
        .max("dimension", "count")
        .collect()
        if max_count > 1
    }
    broadcast_filters = distinct_df.sparkSession.sparkContext.broadcast(
        filters_by_design
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for design, indices in groups(batch["design"].to_numpy()):
                filters = CapFilters(*broadcast_filters.value[design])
                for start in range(0, len(indices), _DECODE_BATCH_SIZE):
                    chunk = batch.take(indices[start : start + _DECODE_BATCH_SIZE])
                    unit_vectors = normalize_rows(
                        to_matrix(chunk["vector"], len(filters.rotation)).astype(
                            np.float64
                        )
                    )
                    rows, filter_ids = filters.passed_by(unit_vectors)
                    yield chunk.drop_columns(["vector", "design"]).take(
                        rows
                    ).append_column("filter", pa.array(filter_ids))

    output_schema = (
        vectors_df.drop("vector", "design")
        .withColumn("filter", lit(None).cast("long"))
        .schema
    )
    return vectors_df.where(col("design").isin(list(filters_by_design))).mapInArrow(
        match_batches, output_schema
    )


def _verify_tile(tile: pa.Table, cosine: float) -> pa.Table:
    """Verify and summarize the links between a tile's two parts, skipping pairs that share an earlier bucket."""
    tile = tile.sort_by("node")
    unit_vectors = normalize_rows(to_matrix(tile["vector"]).astype(np.float64))
    low_rows, high_rows = (
        np.flatnonzero(pc.equal(tile["part"], tile[side]).to_numpy())
        for side in ("low", "high")
    )
    is_similar = unit_vectors[low_rows] @ unit_vectors[high_rows].T >= cosine
    if tile["low"][0] == tile["high"][0]:
        is_similar = np.triu(is_similar, 1)

    earlier_buckets, counts = flatten(tile["earlier"])
    bucket_ids, bucket_indices = np.unique(earlier_buckets, return_inverse=True)
    membership = np.zeros((len(unit_vectors), len(bucket_ids)), np.float32)
    membership[np.repeat(np.arange(len(unit_vectors)), counts), bucket_indices] = 1
    left, right = np.nonzero(
        is_similar & (membership[low_rows] @ membership[high_rows].T == 0)
    )
    return summarize_tile(tile, low_rows[left], high_rows[right])
