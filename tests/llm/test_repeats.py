"""Tests for separating rows with unique keys from duplicate candidates."""

from collections import Counter

import pytest

from ledgerspark.llm.repeats import split_duplicate_candidates
from ledgerspark.operators.joins import MAX_IN_LIST_KEYS
from tests.llm.support import table
from tests.support import tuples


@pytest.mark.parametrize("repeats", [0, 5, 2 * MAX_IN_LIST_KEYS])
def test_preserves_all_rows_and_never_treats_duplicate_keys_as_unique(spark, repeats):
    keys = [(None, "a"), (0, None), *[(n, "a") for n in range(5000)]]
    rows = [(*key, "first") for key in keys] + [
        (*key, "again") for key in keys[:repeats]
    ]
    df = table(spark, rows, "id long, kind string, count string")
    unique_rows, candidate_rows = map(
        tuples, split_duplicate_candidates(df, ["id", "kind"])
    )
    assert Counter(unique_rows + candidate_rows) == Counter(rows)
    assert not {row[:2] for row in unique_rows} & set(keys[:repeats])
    assert len(candidate_rows) <= 2 * repeats + 10
