"""Parsing and conversion helpers for monetary amounts and numeric ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, when


def parse_grouped_amount(text: Column) -> Column:
    """Parse an amount with thousands separators, such as "1,250.00", as a double."""
    digits = replace(text, lit(","), lit(""))
    # Only the decimal cast supports non-ASCII digits.
    return coalesce(
        digits.try_cast("double"), digits.try_cast("decimal(38,2)").cast("double")
    )


def parse_plain_amount(text: Column) -> Column:
    """Parse an amount such as "-12.5" as a double, allowing surrounding spaces. Return null for other formats."""
    return when(text.rlike(r"\A *+[+-]?\d++(\.\d++)? *+\z"), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a string of digits as a bigint. Return null for any other input."""
    return when(text.rlike(r"\A\d++\z"), text.try_cast("bigint"))


def is_finite(amount: Column) -> Column:
    """Check that an amount is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(amount) < float("inf")


def cents(amount: Column) -> Column:
    """Convert dollars to whole cents, rounding half away from zero, so that sums are exact.

    The result is a decimal with ten digits of headroom for sums. It is null if the amount is not finite or
    has more than 28 digits in cents.
    """
    rounded = F.round(amount * 100)
    decimal_cents = coalesce(
        rounded.try_cast("bigint").cast("decimal(28,0)"),
        rounded.try_cast("decimal(28,0)"),
    )
    return when(is_finite(amount), decimal_cents)
