"""Queries for ledger dashboards and duplicate purchase detection.

A total in cents is null only if it overflows a bigint.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import dashboards, duplicates, extraction
from ledgerspark.queries.common import Data, raw_mail, read


def classifier_agreement_by_month(spark: SparkSession, data: Data) -> DataFrame:
    """Compute how often the stored prediction matches the final category, by month and source."""
    return dashboards.agreement_by_month(read(spark, data, "ledger"))


def spend_by_category_month(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate spending and income by owner, month and category."""
    return dashboards.monthly_totals(read(spark, data, "ledger")).drop("reason")


def running_cash_flow(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each owner's daily net cash flow, running balance and rolling 30-day spend."""
    return dashboards.cash_flow(read(spark, data, "ledger")).drop("reason")


def top_merchants(spark: SparkSession, data: Data) -> DataFrame:
    """Return each owner's top five merchants by spend."""
    return dashboards.top_merchants(read(spark, data, "ledger")).drop("reason")


def transfer_recipient_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Sum outgoing transfers by owner and recipient."""
    return dashboards.recipient_totals(
        extraction.extract_alerts(raw_mail(spark, data), extraction.TRANSFER)
    ).drop("reason")


def manual_entries_matching_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Find manual entries that likely duplicate a transaction already ingested from mail."""
    return duplicates.manual_entries_matching_alerts(read(spark, data, "ledger"))


def duplicate_charge_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group ledger rows that have different ids but are likely duplicates of the same purchase."""
    return duplicates.duplicate_charge_groups(read(spark, data, "ledger"))


def amount_quantiles_estimate(spark: SparkSession, data: Data) -> DataFrame:
    """Compute approximate quantiles of purchase amounts for each category."""
    return dashboards.amount_quantiles(read(spark, data, "ledger"))


def distinct_merchants_estimate(spark: SparkSession, data: Data) -> DataFrame:
    """Compute approximate distinct counts of merchants and active owners, per month and overall."""
    return dashboards.distinct_merchants(read(spark, data, "ledger"))


def frequent_merchants_estimate(spark: SparkSession, data: Data) -> DataFrame:
    """Return the merchants that appear in at least 0.5% of all transactions, with approximate counts."""
    return dashboards.frequent_merchants(read(spark, data, "ledger"))
