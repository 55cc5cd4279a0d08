"""Physical plan checks that verify queries scale to large tables."""

import re

import pytest

from ledgerspark.queries.catalog import QUERIES
from tests.support import settings

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "BroadcastExchange",
)
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "8k",
    "spark.sql.maxMetadataStringLength": "10000",
}


@pytest.fixture
def plan(spark, data_dir, capsys):
    """Return a helper that captures a query's final plan with many input splits and auto-broadcast disabled."""

    def run_and_explain(query_name: str) -> str:
        with settings(spark, LARGE_TABLE_CONF):
            result_df = QUERIES[query_name](spark, data_dir)
            result_df.collect()
            result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("file_catalog_filter", 0),
        ("ledger_sql_query", 0),
        ("extract_transactions", 1),
        ("form_answers_flat", 1),
        ("spend_by_category_month", 1),
        ("frequent_merchants_estimate", 1),
        ("running_cash_flow", 2),
        ("top_merchants", 2),
        ("ledger_find_by_id", 2),
        ("mail_label_scan", 3),
    ],
)
def test_query_has_expected_shuffle_count_and_no_forbidden_operators(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert plan_text.count("- Exchange ") == shuffles
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan_text]


def test_extraction_decodes_each_message_once_without_shuffling_text(plan):
    plan_text = plan("extract_transactions")
    assert plan_text.count("unbase64(") == 1
    assert "mime_parts" not in plan_text
    assert not re.search(r"- Exchange .*\b(message|body|payload)#", plan_text)


def test_incremental_listing_prunes_body_columns(plan):
    schemas = re.findall(r"ReadSchema: (.*)", plan("mail_since_bookmark"))
    assert schemas and not [
        schema for schema in schemas if "raw_mime" in schema or "body" in schema
    ]


def test_parameterized_filters_are_pushed_down(plan):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan("ledger_sql_query"))
    assert (
        "EqualTo(category,Living Expenses)" in pushed_filters
        and "GreaterThanOrEqual(amount,100.0)" in pushed_filters
    )


def test_top_merchants_applies_window_group_limit_before_shuffle(plan):
    assert re.search(
        r"- Exchange .*\n.*WindowGroupLimit .*Partial", plan("top_merchants")
    )
