"""Test that task retries do not change the results of operators that read their input more than once."""

import pytest

from ledgerspark.llm.mixing import mix_sources
from ledgerspark.llm.secrets import scan_secrets
from ledgerspark.llm.urls import filter_urls, build_rule_table
from tests.llm.support import table
from tests.test_lost_tasks import fail_first_task_attempts

# These texts, credentials and URLs are synthetic.
TEXTS = ["plain words", "user: ann pwd: xyz", "token=madeup123", None]
ROWS = [
    (n % 50, TEXTS[n % 4], f"s{n % 3}", f"http://site{n % 7}.test/{n}")
    for n in range(120)
]
OPERATORS = {
    "mixing": lambda df: mix_sources(df, {"s0": 2}, rest_weight=1),
    "secrets": scan_secrets,
    "urls": lambda df: filter_urls(
        df, build_rule_table(df.sparkSession, [("block", "site3.test", "/")])
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, name):
    df = table(
        spark, ROWS, "doc_id long, text string, source string, url string", partitions=2
    )
    expected, actual = (
        OPERATORS[name](input_df).collect()
        for input_df in (df, fail_first_task_attempts(df))
    )
    assert expected and sorted(actual, key=repr) == sorted(expected, key=repr)
