"""Test top-k search against a brute-force reference."""

import math
from unittest import mock

import numpy as np
import pytest

from ledgerspark.llm import pivot_search, queries
from ledgerspark.llm.pivot_search import (
    build_pivot_index,
    scan_in_bound_order,
    compute_score_upper_bounds,
    top_k,
)
from tests.llm.support import count_shuffled_rows, table, with_placeholder_columns
from tests.support import tuples

WHOLE = "vec_id long, embedding array<long>"
REAL = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k):
    def find_top_k(query):
        scores = {
            other: sum(x * y for x, y in zip(vectors[query], vectors[other]))
            for other in vectors
            if other != query
        }
        return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]

    return [
        (query, rank, *entry)
        for query in sorted(query_ids)
        for rank, entry in enumerate(find_top_k(query), 1)
    ]


@pytest.mark.parametrize(
    "dimension, largest", [(3, 2), (2, 300), (24, 100), (4, 10**9)]
)
def test_integer_vectors_with_ties_duplicates_and_multiple_blocks(
    spark, dimension, largest
):
    matrix = np.random.default_rng(dimension).integers(
        -largest, largest + 1, (450, dimension)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = table(spark, vectors.items(), WHOLE)
    result_df = top_k(
        build_pivot_index(df, pivots=8), df.where("vec_id % 2 = 0"), 5, block_rows=100
    )
    assert tuples(result_df) == brute_force_knn(vectors, range(0, 450, 2), 5)


def test_index_is_shuffled_once_per_query_block(spark):
    df = table(
        spark,
        enumerate(np.random.default_rng(0).integers(-999, 1000, (300, 6)).tolist()),
        WHOLE,
    )
    index = build_pivot_index(df, pivots=4)
    num_tiles = spark.sparkContext.defaultParallelism
    single_block_df = top_k(index, df, 1)
    with mock.patch.object(pivot_search, "_BLOCK_BYTES", 25 * 8 * (6 + 4)):
        multi_block_df = top_k(index, df, 1)
    assert count_shuffled_rows(single_block_df) <= 300 + 2 * num_tiles * 300
    assert count_shuffled_rows(multi_block_df) >= 2 * 12 * 300
    assert tuples(single_block_df) == tuples(multi_block_df)


def test_upper_bounds_hold_and_prune_most_candidates_in_low_dimensions():
    candidates, query_vectors, pivots = (
        np.random.default_rng(n).normal(size=(n, 4)) for n in (4000, 30, 16)
    )

    def compute_bound_inputs(vectors):
        return np.linalg.norm(pivots[:, None] - vectors, axis=2), (vectors**2).sum(
            axis=1
        )

    class AccessCountingArray(np.ndarray):
        taken = 0

        def take(self, rows, axis):
            AccessCountingArray.taken += rows.size
            return candidates.take(rows, axis)

    bounds = compute_score_upper_bounds(
        *compute_bound_inputs(query_vectors), *compute_bound_inputs(candidates)
    )
    scores = query_vectors @ candidates.T
    steps = scan_in_bound_order(
        query_vectors, candidates.view(AccessCountingArray), bounds, 5
    )
    scored_pairs = {
        pair for query_rows, rows, _ in steps for pair in zip(query_rows, rows)
    }
    assert (bounds >= scores).all()
    assert scored_pairs >= {
        (query, row) for query in range(30) for row in np.argsort(-scores[query])[:5]
    }
    assert AccessCountingArray.taken < 0.02 * scores.size


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [0.0, 0.0],
        3: [],
        4: [-1.5],
        5: [0.5, 0.25, 8.0],
    }
    edge_cases = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e200]),
        (None, [9.0]),
        (1, [0.0]),
        (4, [-1.5]),
    ]
    df = with_placeholder_columns(
        table(spark, [*valid_vectors.items(), *edge_cases], REAL),
        "id",
        "vector",
        "score",
        "rank",
    )
    index = build_pivot_index(df)
    assert tuples(top_k(index, df, 9, block_rows=2)) == brute_force_knn(
        valid_vectors, valid_vectors, 9
    )
    assert tuples(top_k(index, df.where("vec_id = 1"), 1, skip_own_id=False)) == [
        (1, 1, 1, 5.0)
    ]
    assert top_k(index, df.limit(0), 3).isEmpty()
    assert top_k(build_pivot_index(df.limit(0)), df, 3).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    rows = tuples(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    assert tuples(queries.top_inner_products(spark, data_dir)) == brute_force_knn(
        vectors, [n for n in vectors if n % 50 == 0], 5
    )
