"""Locality-sensitive spherical-cap filters built from random product codes.

Implements Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving" (2016). Each filter is a direction, and a unit vector passes it when their
inner product is at least a threshold (``height``). Similar vectors are likely to collide, i.e. pass the same
filter. Each direction concatenates one random codeword per block of coordinates, so a code defines a very
large number of filters, yet those that a vector passes can be enumerated without scanning the rest.
"""

import math
from typing import NamedTuple

import numpy as np

from ledgerspark.llm.arrays import concat_ranges

# Vectors are embedded in at least this many dimensions so that blocks are wide enough to be discriminative.
_MIN_DIMENSION = 64
_MIN_WORDS, _MAX_WORDS = 16, 256
# Per code: the average number of filters a vector passes, and the number of directions per input vector.
_FILTERS_PER_CODE = 2
_DIRECTIONS_PER_VECTOR = 1024
_TRIAL_PAIRS = 2000
_MAX_CODES = 1024


class CapFilters(NamedTuple):
    """Spherical-cap filters from several independent product codes.

    Vectors are first multiplied by ``rotation``. Each code then partitions the coordinates into its own ``blocks``
    (axes: code, block, coordinate) and has its own codewords in ``words`` (axes: code, block, coordinate, codeword).
    """

    rotation: np.ndarray
    blocks: np.ndarray
    words: np.ndarray
    height: float

    def passed_by(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, with one entry for each filter a vector passes."""
        rotated = unit_vectors.astype(np.float32) @ self.rotation
        matches = [
            list_decode(_compute_block_scores(rotated, *code), self.height)
            for code in zip(self.blocks, self.words)
        ]
        filter_ids = [
            direction_ids * len(matches) + code_id
            for code_id, (_, direction_ids, _) in enumerate(matches)
        ]
        return np.concatenate([rows for rows, _, _ in matches]), np.concatenate(
            filter_ids
        )


def build_cap_filters(
    dimension: int, vector_count: int, cosine: float, recall: float, seed: int
) -> CapFilters:
    """Build filters where pairs at similarity ``cosine`` collide with probability ``recall`` and unrelated pairs rarely do.

    Code size scales with ``vector_count``. Codes are added until a ``recall`` fraction of simulated pairs collides.
    The rotation is random, so the simulation is valid for any data. More similar pairs collide more often.
    """
    rng = np.random.default_rng([seed, dimension])
    direction_count = _DIRECTIONS_PER_VECTOR * vector_count
    block_count = max(2, math.ceil(math.log(direction_count, _MAX_WORDS)))
    codeword_count = max(_MIN_WORDS, math.ceil(direction_count ** (1 / block_count)))
    block_width = math.ceil(max(dimension, _MIN_DIMENSION) / block_count)
    padded_dimension = block_count * block_width
    rotation = np.linalg.qr(rng.standard_normal((padded_dimension, dimension)))[
        0
    ].T.astype(np.float32)

    def sample_code() -> tuple[np.ndarray, np.ndarray]:
        codewords = normalize_rows(
            rng.standard_normal((block_count, codeword_count, block_width))
        ) / math.sqrt(block_count)
        return rng.permutation(padded_dimension).reshape(
            block_count, block_width
        ), codewords.swapaxes(1, 2).astype(np.float32)

    anchors, orthogonal = normalize_rows(
        rng.standard_normal((2, _TRIAL_PAIRS, padded_dimension), np.float32)
    )
    orthogonal = normalize_rows(
        orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
    )
    neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    threshold = _calibrate_threshold(_compute_block_scores(anchors, *sample_code()))
    codes = []
    while len(anchors) > (1 - recall) * _TRIAL_PAIRS:
        if len(codes) == _MAX_CODES:
            raise ValueError(
                f"a cosine of {cosine} is too low to be found by filters among {vector_count} vectors"
            )
        codes.append(sample_code())
        matches = (
            list_decode(_compute_block_scores(vectors, *codes[-1]), threshold)
            for vectors in (anchors, neighbors)
        )
        collided_rows = np.intersect1d(
            *[direction_ids * len(anchors) + rows for rows, direction_ids, _ in matches]
        ) % len(anchors)
        anchors, neighbors = np.delete(anchors, collided_rows, axis=0), np.delete(
            neighbors, collided_rows, axis=0
        )
    return CapFilters(rotation, *map(np.stack, zip(*codes)), threshold)


def list_decode(
    scores: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find all combinations of one codeword per block whose ``scores`` (block, vector, codeword) sum to at least ``threshold``.

    Returns row indices, direction ids and total scores. A partial combination is pruned if the best codewords
    of the remaining blocks cannot bring it to the threshold, so the cost is proportional to the output size.
    """
    max_scores = scores.max(axis=2)
    max_slack = max_scores.sum(axis=0) - threshold
    rows = np.flatnonzero(max_slack >= 0)
    direction_ids = np.zeros(len(rows), np.int64)
    slack = max_slack[rows]
    for block_scores, block_max in zip(scores, max_scores):
        candidate_rows, codeword_ids = np.divmod(
            np.flatnonzero(block_scores >= (block_max - max_slack)[:, None]),
            scores.shape[2],
        )
        starts = np.searchsorted(candidate_rows, rows)
        ends = np.searchsorted(candidate_rows, rows, "right")
        prefix_indices = np.repeat(np.arange(len(rows)), ends - starts)
        codeword_ids = codeword_ids[concat_ranges(starts, ends - starts)]
        rows = rows[prefix_indices]
        slack = slack[prefix_indices] - (
            block_max[rows] - block_scores[rows, codeword_ids]
        )
        direction_ids = direction_ids[prefix_indices] * scores.shape[2] + codeword_ids
        rows = rows[slack >= 0]
        direction_ids = direction_ids[slack >= 0]
        slack = slack[slack >= 0]
    return rows, direction_ids, slack + threshold


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize nonzero vectors, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _compute_block_scores(
    rotated: np.ndarray, blocks: np.ndarray, codewords: np.ndarray
) -> np.ndarray:
    return np.stack([rotated[:, block] for block in blocks]) @ codewords


def _calibrate_threshold(scores: np.ndarray) -> float:
    """Return the threshold at which the scored vectors pass ``_FILTERS_PER_CODE`` filters on average."""
    target_count = _FILTERS_PER_CODE * scores.shape[1]
    threshold = float(np.median(scores.max(axis=2).sum(axis=0)))
    while len(total_scores := list_decode(scores, threshold)[2]) < target_count:
        threshold *= 0.97
    return float(np.sort(total_scores)[-target_count])
