"""Test spherical-cap filters and embedding deduplication against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pytest

from ledgerspark.llm import queries
from ledgerspark.llm.cap_filters import build_cap_filters, list_decode, normalize_rows
from ledgerspark.llm.embedding_dedup import deduplicate_embeddings
from tests.llm.support import connected_components, table, with_placeholder_columns
from tests.support import settings, tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
    )
    components = connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (node, degree, min_id, node == min_id)
        for node, (min_id, degree) in sorted(components.items())
    ]


def rotate_vectors(unit_vectors, cosines, rng):
    """Return random unit vectors with the given cosine similarities to ``unit_vectors``."""
    directions = rng.normal(size=unit_vectors.shape)
    directions = normalize_rows(
        directions
        - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * directions


def test_list_decode_returns_exactly_the_directions_meeting_threshold():
    scores = np.random.default_rng(0).normal(size=(3, 40, 7))
    expected = {
        (row, direction_id)
        for row in range(40)
        for direction_id, codeword in enumerate(product(range(7), repeat=3))
        if scores[range(3), row, codeword].sum() >= 3.5
    }
    rows, direction_ids, _ = list_decode(scores, 3.5)
    assert sorted(zip(rows, direction_ids)) == sorted(expected)


@pytest.mark.parametrize("dimension, vectors", [(16, 100), (64, 5000), (200, 10**6)])
def test_filter_collision_rate_is_high_at_threshold_and_low_for_unrelated_pairs(
    dimension, vectors
):
    rng = np.random.default_rng(1)
    filters = build_cap_filters(dimension, vectors, 0.93, 0.995, seed=0)
    anchors = normalize_rows(rng.normal(size=(1000, dimension)))

    def count_collisions(others):
        return len(
            {
                row
                for row, _ in set(zip(*filters.passed_by(anchors)))
                & set(zip(*filters.passed_by(others)))
            }
        )

    assert count_collisions(rotate_vectors(anchors, 0.93, rng)) >= 985
    assert count_collisions(np.roll(anchors, 1, axis=0)) <= 150


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    anchors = normalize_rows(rng.normal(size=(600, 64)))
    neighbors = 7 * rotate_vectors(
        anchors, np.repeat([0.930001, 0.929999], 300)[:, None], rng
    )
    rows = [
        (n, vector, n % 600 % 3)
        for n, vector in enumerate(np.vstack([anchors, neighbors]).tolist())
    ]
    actual = tuples(deduplicate_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA)))
    expected = brute_force_dedup(rows)
    assert all(
        row == expected_row or row[1] == 0
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual)
        >= 0.98 * sum(row[1] for row in expected)
        == 0.98 * 600
    )


def test_skewed_groups_are_split_without_double_counting_edges(spark):
    rng = np.random.default_rng(3)
    centre = np.repeat(normalize_rows(rng.normal(size=(1, 64))), 150, axis=0)
    vectors = np.vstack(
        [centre, rotate_vectors(centre, 0.99, rng), rng.normal(size=(150, 64))]
    )
    rows = [
        (n, vector, int(n % 10 == 0))
        for n, vector in enumerate(rng.permutation(vectors).tolist())
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert tuples(
            deduplicate_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA), tile_rows=40)
        ) == brute_force_dedup(rows)


def test_chain_edges_are_counted_once_across_overlapping_buckets(spark):
    angles = 0.13 * np.arange(40)
    plane = np.linalg.qr(np.random.default_rng(4).normal(size=(64, 2)))[0].T
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            (np.stack([np.cos(angles), np.sin(angles)], 1) @ plane).tolist()
        )
    ]
    assert tuples(
        deduplicate_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA))
    ) == brute_force_dedup(rows)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
        (14, [1.0, 1.0], 2),
        (15, [1.0, 1.0, 0.0], 1),
    ]
    rows += [
        (20, [1.0, 1.0], 1),
        (20, [1.0, 1.0], 1),
        (20, None, 1),
        (21, [1e300, 1e300], 1),
        (22, [1e-300, 1e-300], 1),
    ]
    embeddings = with_placeholder_columns(
        table(spark, [*rows, (None, [1.0, 1.0], 1)], EMBEDDINGS_SCHEMA),
        "node",
        "kept",
        "vector",
    )
    expected_cluster = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert (
        tuples(deduplicate_embeddings(embeddings))
        == [(n, 0, n, True) for n in range(16)] + expected_cluster
    )
    assert deduplicate_embeddings(embeddings.limit(0)).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    rows = tuples(queries.read_table(spark, data_dir, "embeddings"))
    assert tuples(queries.embedding_classes(spark, data_dir)) == brute_force_dedup(rows)
