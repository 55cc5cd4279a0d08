"""Check each query that has a reference ``.sql`` file against that SQL's result on the sample tables."""

import pytest

from ledgerspark.queries.catalog import QUERIES
from ledgerspark.queries.expected import expected_sql, has_expected_sql
from tests.support import assert_equals_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if has_expected_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, duck, name):
    assert_equals_sql(QUERIES[name](spark, data_dir), duck, expected_sql(name))
