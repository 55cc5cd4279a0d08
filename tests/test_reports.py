"""Dashboards and duplicate detection on dirty ledger data, and error bounds of approximate aggregations."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ledgerspark.domain import SOURCE_MAIL, SOURCE_MANUAL
from ledgerspark.operators import dashboards, duplicates
from ledgerspark.queries.catalog import QUERIES
from ledgerspark.queries.expected import expected_sql
from tests import plain
from tests.rows import START, make_ledger_row, minute
from tests.support import Site, assert_equals_sql, index_by_key, connect_duckdb, tuples

MINUTES_PER_DAY = 24 * 60


@pytest.mark.parametrize(
    "name",
    [
        "classifier_agreement_by_month",
        "spend_by_category_month",
        "running_cash_flow",
        "top_merchants",
        "manual_entries_matching_alerts",
        "duplicate_charge_groups",
    ],
)
def test_report_matches_reference_sql_on_dirty_data(site, spark, name):
    rng = random.Random(7)
    values_by_column = {
        "mailbox_id": [1, 1, 2],
        "message_id": [None, "m"],
        "transaction_type": ["credit", "credit", "credit", "debit", "Credit", "", None],
        "amount": [
            5.0,
            5.0,
            5.0,
            0.0,
            -0.0,
            0.125,
            -0.125,
            math.nan,
            math.inf,
            -math.inf,
            None,
        ],
        "transaction_date": [
            None,
            *(minute(n * MINUTES_PER_DAY / 2) for n in range(-20, 90)),
        ],
        "description": [
            None,
            "",
            "!",
            "a",
            "A!",
            "a b",
            "b c",
            "c",
            "d  d",
            "é",
            "É",
            "￿",
            "🌮",
        ],
        "category": [None, "", " ", "Food", "food"],
        "category_ml": [None, "", "Food"],
        "pipeline_source": [None, SOURCE_MAIL, SOURCE_MANUAL],
    }
    site.add(
        ledger=[
            make_ledger_row(
                str(n),
                **{
                    column: rng.choice(values)
                    for column, values in values_by_column.items()
                },
            )
            for n in range(1500)
        ]
    )
    with connect_duckdb(site.inputs) as connection:
        assert_equals_sql(
            QUERIES[name](spark, str(site.inputs)), connection, expected_sql(name)
        )


def test_total_that_overflows_bigint_reports_reason_and_keeps_rank(site):
    amounts = {"usual": 2.5, "large": 1e17, "absurd": 1e40, "refunded": -1e17}
    days = {"usual": 0, "large": 1, "refunded": 2, "absurd": 3}
    charge_fields = {"transaction_type": "credit"}
    site.add(
        ledger=[
            make_ledger_row(
                key,
                **charge_fields,
                amount=amounts[key],
                description=key,
                transaction_date=minute(MINUTES_PER_DAY * days[key]),
            )
            for key in days
        ]
    )
    reason = dashboards.TOTAL_TOO_LARGE
    assert tuples(
        dashboards.top_merchants(site.read("ledger")),
        "place",
        "merchant",
        "spent_cents",
        "reason",
    ) == [
        (1, "absurd", None, reason),
        (2, "large", None, reason),
        (3, "usual", 250, None),
        (4, "refunded", None, reason),
    ]
    cash_flow_rows = tuples(
        dashboards.cash_flow(site.read("ledger")),
        "flow_date",
        "net_cents",
        "balance_cents",
        "reason",
    )
    assert [row[1:] for row in cash_flow_rows] == [
        (-250, -250, None),
        (None, None, reason),
        (None, -250, reason),
        (None, None, reason),
    ]


def test_groups_many_identical_charges_without_pairwise_join(site):
    charge_fields = {
        "transaction_type": "credit",
        "amount": 5.0,
        "transaction_date": START,
        "description": "cafe",
    }
    sources = [{"message_id": "m"}, {"pipeline_source": SOURCE_MANUAL}]
    site.add(
        ledger=[
            make_ledger_row(f"{n:06d}", **charge_fields, **sources[n % 2])
            for n in range(100_000)
        ]
    )
    groups_df = duplicates.duplicate_charge_groups(site.read("ledger"))
    assert tuples(groups_df.groupBy("group_id", "group_size").count()) == [
        ("000000", 100_000, 100_000)
    ]
    matches_df = duplicates.manual_entries_matching_alerts(site.read("ledger"))
    assert tuples(matches_df.groupBy("mail_id", "candidates").count()) == [
        ("000000", 50_000, 50_000)
    ]


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build a multi-file ledger with too many distinct merchants and amounts for the sketches to be exact."""
    rng = random.Random(8)
    rows = [
        make_ledger_row(
            str(n),
            mailbox_id=rng.randrange(30_000),
            transaction_type="credit",
            amount=round(rng.lognormvariate(3, 2) - 5, 2),
            transaction_date=minute(rng.randrange(70) * MINUTES_PER_DAY),
            description=f"Shop-{int(rng.paretovariate(0.8)) if n % 2 else n} ",
            category=rng.choice(["Food", "Food", None]),
        )
        for n in range(120_000)
    ]
    site = Site(spark, tmp_path_factory.mktemp("large"))
    for part in range(6):
        site.add(ledger=rows[part * 20_000 : (part + 1) * 20_000])
    return rows, site.read("ledger")


def test_quantile_rank_error_is_within_tolerance(large):
    rows, ledger_df = large
    estimates = index_by_key(dashboards.amount_quantiles(ledger_df), "category")
    assert estimates.keys() == {"Food", None}
    for category, estimate in estimates.items():
        amounts = sorted(row["amount"] for row in rows if row["category"] == category)
        assert estimate["transactions"] == len(amounts)
        for percentile in (50, 90, 99):
            lower_rank, upper_rank = (
                bisect_fn(amounts, estimate[f"p{percentile}"])
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert (
                lower_rank < upper_rank
                and lower_rank / len(amounts) - 0.001
                <= percentile / 100
                <= upper_rank / len(amounts) + 0.001
            )


def test_approx_distinct_counts_are_within_five_percent(large):
    rows, ledger_df = large
    estimates = index_by_key(dashboards.distinct_merchants(ledger_df), "period_name")
    assert estimates.keys() == {"all", "2024-06", "2024-07", "2024-08"}
    for period, estimate in estimates.items():
        period_rows = [
            row for row in rows if period in ("all", str(row["transaction_date"])[:7])
        ]
        assert estimate["transactions"] == len(period_rows)
        assert estimate["merchants"] == pytest.approx(
            len({row["description"] for row in period_rows}), rel=0.05
        )
        assert estimate["owners"] == pytest.approx(
            len({row["mailbox_id"] for row in period_rows}), rel=0.05
        )


def test_frequent_merchants_includes_all_heavy_hitters_and_excludes_rare_merchants(
    large,
):
    rows, ledger_df = large
    exact_counts = Counter(" ".join(plain.tokens(row["description"])) for row in rows)
    estimates = index_by_key(dashboards.frequent_merchants(ledger_df), "merchant")

    def get_merchants_with_share(min_share):
        return {
            merchant
            for merchant, count in exact_counts.items()
            if count >= min_share * len(rows)
        }

    assert (
        set()
        < get_merchants_with_share(0.005)
        <= estimates.keys()
        <= get_merchants_with_share(0.003)
    )
    for merchant, row in estimates.items():
        assert row["total"] == len(rows)
        assert row["transactions"] == pytest.approx(
            exact_counts[merchant], abs=0.001 * len(rows)
        )


def test_empty_ledger_returns_only_grand_total_row(site):
    assert tuples(dashboards.distinct_merchants(site.read("ledger"))) == [
        ("all", 0, 0, 0)
    ]
    assert dashboards.frequent_merchants(site.read("ledger")).isEmpty()
