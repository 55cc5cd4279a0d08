"""Shared pure-Python, row-by-row reference implementations for verifying Spark results."""

import json
import math
import string

from ledgerspark.domain import CATEGORIES, CLASSES


def tokens(description: str) -> list[str]:
    """Tokenise a description, using ``bytes`` methods because the tokeniser must apply ASCII-only rules."""
    words = (
        description.encode()
        .lower()
        .translate(None, string.punctuation.encode())
        .split()
    )
    return [word.decode() for word in words]


def parse_json_object(text: str | None) -> dict | None:
    """Parse ``text`` as strict JSON, returning None if it is invalid or not an object."""
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def predict_category(
    description: str, weights: dict[tuple[str, int], int]
) -> tuple[str, list[float]]:
    """Return the top-scoring category and all class probabilities, given weights keyed by (token, class)."""
    scores = [
        sum(weights.get((token, class_id), 0) for token in tokens(description))
        for class_id in CLASSES
    ]
    exp_scores = [math.exp((score - max(scores)) / 1000) for score in scores]
    return CATEGORIES[scores.index(max(scores))], [
        value / sum(exp_scores) for value in exp_scores
    ]


def in_topic_order(messages: list[dict]) -> list[dict]:
    """Deduplicate and sort messages by timestamp, partition and offset."""
    by_position = {
        (row["produced_at"], row["log_partition"], row["log_offset"]): row
        for row in messages
    }
    return [by_position[position] for position in sorted(by_position)]
