"""Ledger reports. Amounts are summed in integer cents, so totals are independent of row order.

Amounts are entered manually and may be extremely large. A total that overflows a bigint is reported as
null, with a ``reason``. It is never truncated and does not prevent other groups from being reported.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, DecimalType

from ledgerspark.domain import RECEIVED, SPENT
from ledgerspark.functions.binding import compute_once
from ledgerspark.functions.numbers import cents, is_finite
from ledgerspark.functions.text import normalize_merchant
from ledgerspark.functions.times import period_start
from ledgerspark.schemas import LONG, STRING, struct

TOTALS_KEY = ("mailbox_id", "month_start", "category")
MONTHLY_SUMS_SCHEMA = struct(
    mailbox_id=LONG,
    month_start=DateType(),
    category=STRING,
    transactions=LONG,
    spent_cents=DecimalType(38),
    received_cents=DecimalType(38),
    oversized=LONG,
)
TOTAL_TOO_LARGE = "total_too_large"

# 2**14 registers give a standard error of 0.8% in 16 KB.
_SKETCH_BITS = 14


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate transaction counts and amounts spent and received by owner, month and category."""
    return finalize_monthly_totals(monthly_sums(ledger))


def monthly_sums(ledger: DataFrame) -> DataFrame:
    """Compute intermediate sums for ``monthly_totals`` that can be added and subtracted without overflow."""
    month_start = period_start(col("transaction_date"), "month").alias("month_start")
    grouped = _with_cash_flows(ledger).groupBy("mailbox_id", month_start, "category")
    return grouped.agg(
        count("*").alias("transactions"), *_sum_exprs("spent_cents", "received_cents")
    )


def finalize_monthly_totals(sums: DataFrame) -> DataFrame:
    """Convert the output of ``monthly_sums`` to the ``monthly_totals`` schema."""
    return _finalize_totals(sums, "spent_cents", "received_cents")


def _with_cash_flows(ledger: DataFrame) -> DataFrame:
    """Add ``spent_cents``, ``received_cents`` and an ``oversized`` flag for amounts that overflow a decimal."""
    is_cash_flow = col("transaction_type").isin(SPENT, RECEIVED) & is_finite(
        col("amount")
    )
    return ledger.withColumn(
        "cents", when(is_cash_flow, cents(col("amount"))).otherwise(0)
    ).selectExpr(
        "*",
        f"if(transaction_type = '{SPENT}', zeroifnull(cents), 0) AS spent_cents",
        f"if(transaction_type = '{RECEIVED}', zeroifnull(cents), 0) AS received_cents",
        "int(cents IS NULL) AS oversized",
    )


def _sum_exprs(*amount_columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in (*amount_columns, "oversized")]


def _finalize_totals(sums: DataFrame, *totals: str) -> DataFrame:
    bigint_totals = sums.withColumns(
        {
            name: expr(f"if(oversized = 0, try_cast({name} AS bigint), NULL)")
            for name in totals
        }
    )
    overflow_sql = " OR ".join(f"{name} IS NULL" for name in totals)
    return bigint_totals.drop("oversized").withColumn(
        "reason", when(expr(overflow_sql), TOTAL_TOO_LARGE)
    )


def agreement_by_month(ledger: DataFrame) -> DataFrame:
    """Compute how often the stored prediction matches the final category, by month and last pipeline source."""
    return (
        ledger.withColumn("month_start", period_start(col("transaction_date"), "month"))
        .groupBy("month_start", "pipeline_source")
        .agg(
            expr("count(*) AS transactions"),
            expr("count_if(category != '' AND category_ml != '') AS compared"),
            expr("count_if(category != '' AND category = category_ml) AS agreed"),
        )
        .withColumn("agreement", try_divide("agreed", "compared"))
    )


def cash_flow(ledger: DataFrame) -> DataFrame:
    """Compute each owner's daily net cash flow, running balance and rolling 30-day spending.

    Rows are pre-aggregated by day, so even the largest window partition has at most one row per calendar day.
    """
    is_cash_flow = col("transaction_type").isin(SPENT, RECEIVED) & is_finite(
        col("amount")
    )
    daily_totals = (
        _with_cash_flows(ledger.where(is_cash_flow & isnotnull("transaction_date")))
        .groupBy("mailbox_id", expr("date(transaction_date) AS flow_date"))
        .agg(*_sum_exprs("spent_cents", "received_cents"))
        .withColumns(
            {
                "net_cents": expr("received_cents - spent_cents"),
                "day_number": unix_date("flow_date"),
            }
        )
    )
    day_window = Window.partitionBy("mailbox_id").orderBy("day_number")

    def sum_over_window(window: WindowSpec, column_name: str) -> Column:
        return when(
            F.sum("oversized").over(window) == 0, F.sum(column_name).over(window)
        )

    running_totals = daily_totals.select(
        "mailbox_id",
        "flow_date",
        "net_cents",
        sum_over_window(day_window, "net_cents").alias("balance_cents"),
        sum_over_window(day_window.rangeBetween(-29, 0), "spent_cents").alias(
            "spent_30d_cents"
        ),
        "oversized",
    )
    return _finalize_totals(
        running_totals, "net_cents", "balance_cents", "spent_30d_cents"
    )


def top_merchants(ledger: DataFrame, places: int = 5) -> DataFrame:
    """Return each owner's top merchants by spending, breaking ties by name.

    Spark applies the limit inside each task before the window's shuffle, so each task shuffles at
    most ``places`` rows per owner, regardless of the number of merchants.
    """
    oversized_total = expr("sum(amount * oversized) AS beyond")
    rank_window = Window.partitionBy("mailbox_id").orderBy(
        desc("beyond"), desc("spent_cents"), "merchant"
    )
    return (
        _with_cash_flows(_with_merchant(_filter_purchases(ledger)))
        .groupBy("mailbox_id", "merchant")
        .agg(
            count("*").alias("transactions"),
            *_sum_exprs("spent_cents"),
            oversized_total,
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select(
            "mailbox_id",
            "place",
            "merchant",
            "transactions",
            "spent_cents",
            "oversized",
        )
        .transform(_finalize_totals, "spent_cents")
    )


def recipient_totals(transfers: DataFrame) -> DataFrame:
    """Aggregate extracted transfers by owner and recipient. The ledger does not store the recipient."""
    return (
        _with_cash_flows(
            transfers.where("recipient IS NOT NULL").withColumn(
                "transaction_type", lit(SPENT)
            )
        )
        .withColumnRenamed("spent_cents", "sent_cents")
        .groupBy("mailbox_id", "recipient")
        .agg(
            expr("count(*) AS transfers"),
            *_sum_exprs("sent_cents"),
            expr("date(min(transaction_date)) AS first_date"),
            expr("date(max(transaction_date)) AS last_date"),
        )
        .transform(_finalize_totals, "sent_cents")
    )


def amount_quantiles(ledger: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amounts per category, using mergeable summaries."""
    quantiles = percentile_approx("amount", [0.5, 0.9, 0.99], math.ceil(1 / rank_error))
    return (
        _filter_purchases(ledger)
        .groupBy("category")
        .agg(count("*").alias("transactions"), quantiles.alias("at"))
        .selectExpr(
            "category", "transactions", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def distinct_merchants(ledger: DataFrame) -> DataFrame:
    """Estimate distinct merchant and owner counts per month, plus an "all" row across months.

    The ledger is read once; the overall row merges the monthly HyperLogLog sketches.
    """
    monthly_sketches = (
        _with_merchant(ledger.where("transaction_date IS NOT NULL"))
        .groupBy(period_start(col("transaction_date"), "month").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("merchant", _SKETCH_BITS).alias("merchants"),
            hll_sketch_agg("mailbox_id", _SKETCH_BITS).alias("owners"),
        )
    )
    overall_sketches = monthly_sketches.selectExpr(
        "'all' AS period_name",
        "coalesce(sum(transactions), 0) AS transactions",
        "hll_union_agg(merchants) AS merchants",
        "hll_union_agg(owners) AS owners",
    )
    period_sketches = monthly_sketches.selectExpr(
        "substring_index(string(month_start), '-', 2) AS period_name", "*"
    )
    return overall_sketches.unionByName(
        period_sketches.drop("month_start")
    ).withColumns(
        {
            name: zeroifnull(hll_sketch_estimate(name))
            for name in ("merchants", "owners")
        }
    )


def frequent_merchants(
    ledger: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find merchants that appear in at least ``share`` of all transactions, using a frequent-items sketch.

    Counts are off by at most ``error`` times the total, so no merchant below ``share - 2 * error`` is
    reported. Only sketches are shuffled, regardless of merchant cardinality.
    """
    threshold = share - error
    # A sketch that tracks m items has a count error below 4 / m times the input size.
    top_k_sql = (
        f"approx_top_k(merchant, {math.ceil(2 / threshold)}, {math.ceil(4 / error)})"
    )
    return (
        _with_merchant(ledger)
        .selectExpr(f"{top_k_sql} AS candidates", "count(*) AS total")
        .selectExpr("inline(candidates) AS (merchant, transactions)", "total")
        .where(col("transactions") >= col("total") * threshold)
    )


def _filter_purchases(ledger: DataFrame) -> DataFrame:
    return ledger.where((col("transaction_type") == SPENT) & is_finite(col("amount")))


def _with_merchant(ledger: DataFrame) -> DataFrame:
    return compute_once(ledger, merchant=normalize_merchant(col("description"))).where(
        "merchant != ''"
    )
