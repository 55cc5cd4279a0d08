"""Exact top-k inner product search with pivot-based pruning.

Implements LAESA, from Micó, Oncina and Vidal (1994). The index stores each vector's distances to
a set of pivots. By the triangle inequality, the largest difference between a query's and a candidate's
pivot distances is a lower bound on the distance d between them. Since 2 q·x = |q|² + |x|² - d²,
this gives an upper bound on their score. Candidates are scored in descending order of that bound, until
the next bound is below the k-th best score.

Pruning depends on the data: it skips most of the work for clustered or low-dimensional vectors, and none
for vectors spread uniformly over many dimensions. The result is exact either way.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgerspark.llm.arrays import to_list_array, to_matrix
from ledgerspark.llm.columns import all_finite
from ledgerspark.sources.scratch import materialize

# The inner product of two vectors with squared norms below this limit cannot overflow its type.
_MAX_SQUARED_LENGTH = {"bigint": 9e18, "double": 1e300}
# Relative tolerance that loosens the bounds enough to absorb floating-point rounding error.
_TOLERANCE = 1e-9
# Approximate maximum block size. A task holds one index block and one query block in memory.
_BLOCK_BYTES = 24 * 2**20
# Cap on the task count. Beyond it, each task processes several tiles sequentially.
_MAX_TASKS = 2**16
_PAIR_BATCH_SIZE = 2**16
_COMPONENT_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class PivotIndex:
    """The ``pivots`` and a materialized ``table`` of (id, vector, distances to the pivots)."""

    pivots: np.ndarray
    table: DataFrame


def build_pivot_index(
    vectors: DataFrame, pivots: int = 32, sample_size: int = 1024
) -> PivotIndex:
    """Build a pivot index over ``vectors`` (vec_id, embedding).

    Pivots are selected by farthest-first traversal of ``sample_size`` rows; they affect only search speed.
    A row is dropped if its id or vector is null, if a component is null or not finite, or if its norm is
    large enough for scores to overflow. Duplicate ids keep the lexicographically greatest vector. Short
    vectors are zero-padded. Other columns are ignored, and the input may be empty.
    """
    valid_df = _filter_valid_vectors(vectors)
    sample = (
        valid_df.orderBy(xxhash64("id")).limit(sample_size).select("vector").toArrow()
    )
    pivot_vectors = _select_pivots(
        to_matrix(sample["vector"], 1).astype(np.float64), pivots
    )
    return PivotIndex(pivot_vectors, _build_pivot_table(valid_df, pivot_vectors))


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the top ``k`` indexed rows by inner product for each row of ``queries`` (vec_id, embedding).

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and a
    query returns all rows if there are fewer than ``k``. Scores are exact integers if both sides hold integers,
    and doubles otherwise. Queries are validated, deduplicated and padded as in ``build_pivot_index``.

    Neither side is broadcast. Both are partitioned into blocks, and each task searches one tile (an index block
    and a query block) at a time. A row is shuffled once per block of the other side, so a block holds as many
    rows as fit in 24 MB unless ``block_rows`` overrides this. The block size does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_table = _build_pivot_table(_filter_valid_vectors(queries), index.pivots)
    index_blocks, query_blocks = _choose_block_counts(
        index.table, query_table, block_rows
    )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("id"), lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    index_df = index.table.withColumns(
        {
            "asks": lit(False),
            "block": hash_to_block(index_blocks),
            "batch": explode_blocks(query_blocks),
        }
    )
    query_df = query_table.withColumns(
        {
            "asks": lit(True),
            "block": explode_blocks(index_blocks),
            "batch": hash_to_block(query_blocks),
        }
    )
    # Tiles are small but compute-heavy. An explicit partition count stops AQE from coalescing them by size.
    tiles = index_df.unionByName(query_df).repartition(
        min(2 * index_blocks * query_blocks, _MAX_TASKS), "block", "batch"
    )
    schema = f"query_id long, vec_id long, score {tiles.schema['vector'].dataType.elementType.simpleString()}"
    tile_top_k = tiles.groupBy("block", "batch").applyInArrow(
        lambda tile: _search_tile(tile, k, skip_own_id), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def compute_score_upper_bounds(
    query_distances: np.ndarray,
    query_sq_norms: np.ndarray,
    candidate_distances: np.ndarray,
    candidate_sq_norms: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on the score of each query-candidate pair.

    Each side is given as its pivot distances, with one row per pivot, and its squared norms.
    """
    lower_bounds = np.zeros((len(query_sq_norms), len(candidate_sq_norms)))
    diff = np.empty_like(lower_bounds)
    for query_dist, candidate_dist in zip(query_distances, candidate_distances):
        np.maximum(
            lower_bounds,
            np.abs(np.subtract.outer(query_dist, candidate_dist, out=diff), out=diff),
            out=lower_bounds,
        )
    lower_bounds = np.maximum(
        lower_bounds - _TOLERANCE * candidate_distances.max(axis=0), 0
    )
    return (
        np.add.outer(query_sq_norms, candidate_sq_norms) * (1 + _TOLERANCE)
        - lower_bounds**2
    ) / 2


def scan_in_bound_order(
    queries: np.ndarray, candidates: np.ndarray, bounds: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score candidates by descending upper bound, in growing batches, until no query's top ``k`` can change.

    Each batch yields the query indices, candidate indices and scores that reach the current k-th best score.
    """
    order = np.argsort(-bounds, axis=1)
    active = np.arange(len(queries))
    top_scores = np.empty((len(queries), 0), queries.dtype)
    offset, batch_size = 0, k
    while len(active) and offset < len(candidates):
        candidate_rows = order[active, offset : offset + batch_size]
        scores = (candidates.take(candidate_rows, axis=0) @ queries[active, :, None])[
            :, :, 0
        ]
        top_scores = np.sort(np.hstack([top_scores, scores]), axis=1)[:, -k:]
        hits = np.nonzero(scores >= top_scores[:, :1])
        yield active[hits[0]], candidate_rows[hits], scores[hits]
        offset = offset + batch_size
        batch_size = max(1, min(2 * batch_size, _COMPONENT_BATCH_SIZE // queries.size))
        if offset < len(candidates):
            # A candidate whose bound equals the k-th score could still tie and win with a smaller id.
            can_improve = bounds[active, order[active, offset]] >= top_scores[:, 0]
            active = active[can_improve]
            top_scores = top_scores[can_improve]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = (
        "bigint"
        if isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)
        else "double"
    )
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS id",
        f"CAST(embedding AS array<{element_type}>) AS vector",
    )
    sq_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    is_valid_vector = all_finite(col("vector")) & (
        sq_norm < _MAX_SQUARED_LENGTH[element_type]
    )
    return typed_df.where(col("id").isNotNull() & is_valid_vector)


def _select_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots from ``sample`` by farthest-first traversal, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _build_pivot_table(valid_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def compute_pivot_distances(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, pivots.shape[1]).astype(np.float64)
        padded_pivots = np.pad(pivots, [(0, 0), (0, matrix.shape[1] - pivots.shape[1])])
        distances = np.stack(
            [np.linalg.norm(matrix - pivot, axis=1) for pivot in padded_pivots], axis=1
        )
        return to_list_array(distances.ravel(), np.full(len(matrix), len(pivots)))

    deduplicated_df = valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    return materialize(
        deduplicated_df.withColumn("distances", compute_pivot_distances("vector"))
    )


def _choose_block_counts(
    offered: DataFrame, query_table: DataFrame, block_rows: int | None
) -> tuple[int, int]:
    """Return the index and query block counts, kept low while still giving every core a task."""
    combined_df = offered.withColumn("asks", lit(False)).unionByName(
        query_table.withColumn("asks", lit(True))
    )
    num_candidates, num_queries, values_per_row = combined_df.selectExpr(
        "count_if(NOT asks)",
        "count_if(asks)",
        "coalesce(max(size(vector) + size(distances)), 1)",
    ).first()
    rows_per_block = block_rows or math.ceil(_BLOCK_BYTES / (8 * values_per_row))
    query_blocks = max(1, math.ceil(num_queries / rows_per_block))
    parallelism = offered.sparkSession.sparkContext.defaultParallelism
    return (
        math.ceil(max(num_candidates / rows_per_block, parallelism / query_blocks)),
        query_blocks,
    )


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    """Return the top ``k`` candidates in the tile's index block for each query in its query block."""
    ids = tile["id"].to_numpy()
    vectors = to_matrix(tile["vector"], 1)
    distances = to_matrix(tile["distances"])
    score_type = vectors.dtype
    sq_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    if score_type == np.int64 and sq_norms.max() < 2**24:
        # Products and sums of integers this small are exact in float32, which is faster.
        vectors = vectors.astype(np.float32)
    is_query = tile["asks"].to_numpy()
    query_indices = np.flatnonzero(is_query)
    candidate_indices = np.flatnonzero(~is_query)
    candidates = vectors[candidate_indices]
    candidate_distances = np.ascontiguousarray(distances[candidate_indices].T)

    results = [
        pa.table(
            {"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0, score_type)}
        )
    ]
    batch_size = math.ceil(_PAIR_BATCH_SIZE / max(len(candidate_indices), 1))
    for start in range(
        0, len(query_indices) if len(candidate_indices) else 0, batch_size
    ):
        batch_indices = query_indices[start : start + batch_size]
        bounds = compute_score_upper_bounds(
            distances[batch_indices].T,
            sq_norms[batch_indices],
            candidate_distances,
            sq_norms[candidate_indices],
        )
        hits = scan_in_bound_order(
            vectors[batch_indices], candidates, bounds, k + skip_own_id
        )
        query_rows, candidate_rows, scores = map(np.concatenate, zip(*hits))
        query_ids = ids[batch_indices[query_rows]]
        vec_ids = ids[candidate_indices[candidate_rows]]
        order = np.lexsort([vec_ids, -scores, query_ids])
        if skip_own_id:
            order = order[query_ids[order] != vec_ids[order]]
        order = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
        results.append(
            pa.table(
                [query_ids, vec_ids, scores.astype(score_type)],
                schema=results[0].schema,
            ).take(order)
        )
    return pa.concat_tables(results).combine_chunks()
