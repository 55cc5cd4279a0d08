"""Build labelled examples from hand-labelled CSV records or from the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    replace,
    substring,
    when,
)

from ledgerspark.domain import CATEGORIES, CLASSES
from ledgerspark.functions.binding import compute_once
from ledgerspark.functions.patterns import CSV_FIELD_PATTERN, extract_first_match
from ledgerspark.functions.text import category_name, class_number

# from_csv silently repairs unclosed quotes, so parse with a regex in order to reject malformed records.
_TWO_FIELDS_PATTERN = rf"\A({CSV_FIELD_PATTERN}),({CSV_FIELD_PATTERN})\z"
_CLASS_NUMBER_STRINGS = tuple(map(str, CLASSES))
_STATUS_SQL = f"""
    CASE WHEN coalesce(csv_text, '') = '' THEN 'blank'
         WHEN text IS NULL THEN 'malformed'
         WHEN text = 'description' AND label IN ('category', 'category_num') THEN 'header'
         WHEN text = '' THEN 'no_description'
         WHEN label NOT IN {CATEGORIES + _CLASS_NUMBER_STRINGS} THEN 'bad_label'
         ELSE 'ok' END"""


def validate_csv_records(lines: DataFrame) -> DataFrame:
    """Add each CSV record's ``status`` and, if that is "ok", its description, category and class.

    A label may be a category's name or its class number.
    """
    record = col("csv_text")
    fields = lines.withColumns(
        {
            "_1": extract_first_match(record, _TWO_FIELDS_PATTERN),
            "_2": extract_first_match(record, _TWO_FIELDS_PATTERN, 2),
        }
    )
    unquoted = fields.withColumns(
        {"text": _unquote(col("_1")), "label": _unquote(col("_2"))}
    )
    is_valid = col("status") == "ok"
    label = col("label")
    class_num = when(is_valid, coalesce(class_number(label), label.try_cast("int")))
    return compute_once(unquoted, status=expr(_STATUS_SQL)).select(
        *lines.columns,
        "status",
        when(is_valid, col("text")).alias("description"),
        category_name(class_num).alias("category"),
        class_num.alias("class_num"),
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def filter_valid_examples(validated_records: DataFrame) -> DataFrame:
    """Return the CSV records that passed validation as examples, keeping duplicates."""
    return validated_records.where("status = 'ok'").select(
        "line_id", "description", "category", "class_num"
    )


def parse_csv_examples(lines: DataFrame) -> DataFrame:
    """Parse hand-labelled CSV records and return the valid examples."""
    return filter_valid_examples(validate_csv_records(lines))


def validate_labels(
    df: DataFrame,
    description_column: str = "description",
    category_column: str = "category",
) -> DataFrame:
    """Return each row's id, description and category, with a ``reason`` if it is invalid for training."""
    reason_sql = f"""
        CASE WHEN description IS NULL THEN 'no_description'
             WHEN category IS NULL OR category NOT IN {CATEGORIES} THEN 'unknown_category' END"""
    return df.select(
        "id",
        col(description_column).alias("description"),
        col(category_column).alias("category"),
    ).withColumn("reason", expr(reason_sql))


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``description`` and a known ``category``, and add ``class_num``."""
    labelled_rows = df.where(f"description IS NOT NULL AND category IN {CATEGORIES}")
    return labelled_rows.withColumn("class_num", class_number(col("category")))
