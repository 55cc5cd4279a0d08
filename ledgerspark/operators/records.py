"""Encode and decode transaction records as JSON topic messages."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from ledgerspark.functions.binding import compute_once, cached_column_expr
from ledgerspark.functions.documents import (
    members_as_written,
    get_number_field,
    get_string_field,
    to_json_object,
)
from ledgerspark.functions.numbers import is_finite, parse_plain_amount
from ledgerspark.functions.times import format_time, parse_record_time
from ledgerspark.schemas import DOUBLE, RECORD_KEYS, TIME, TOPIC, VALUE_KEYS

IS_VALID = "status = 'valid'"

_TYPED_KEYS = ("amount", "transaction_date", "updated_at")
_UNREADABLE = "WHEN members IS NULL THEN 'bad_json' WHEN id IS NULL THEN 'no_id'"
_STATUS = f"""
    CASE {_UNREADABLE}
         WHEN exists(map_keys(members), key -> key NOT IN {RECORD_KEYS}) THEN 'unknown_key'
         WHEN amount IS NULL AND members.amount IS NOT NULL THEN 'bad_amount'
         WHEN transaction_date IS NULL AND members.transaction_date IS NOT NULL THEN 'bad_date'
         WHEN updated_at IS NULL AND members.updated_at IS NOT NULL THEN 'bad_date'
         ELSE 'valid' END"""


def decode_descriptions(messages: DataFrame) -> DataFrame:
    """Add the columns the classifier needs: ``status``, ``id``, ``description`` and ``category``.

    Any JSON object with a non-empty string id is valid here; the writer validates the remaining fields.
    """
    return _with_json_members(messages).selectExpr(
        *messages.columns,
        f"CASE {_UNREADABLE} ELSE 'valid' END AS status",
        "id",
        "members.description AS description",
        "members.category AS category",
    )


def decode_records(messages: DataFrame) -> DataFrame:
    """Add a validation ``status`` and, for valid messages, the typed fields and the ``present`` keys.

    ``present`` distinguishes an explicit null, which overwrites a column, from a missing key.
    """
    amount = coalesce(
        cached_column_expr(parse_plain_amount, "members.amount"),
        get_number_field(col("doc"), "amount"),
    )
    typed_df = compute_once(
        _with_json_members(messages),
        amount=when(isnotnull("members.amount"), amount),
        transaction_date=cached_column_expr(
            parse_record_time, "members.transaction_date"
        ),
        updated_at=cached_column_expr(parse_record_time, "members.updated_at"),
    )
    column_exprs = {"id": "id"} | {
        key: key if key in _TYPED_KEYS else f"members.{key}" for key in VALUE_KEYS
    }
    column_exprs["present"] = "map_keys(members)"
    return compute_once(typed_df, status=F.expr(_STATUS)).selectExpr(
        *messages.columns,
        "status",
        *[
            f"if({IS_VALID}, {expr}, NULL) AS {name}"
            for name, expr in column_exprs.items()
        ],
    )


def nullify_valid_documents(decoded_df: DataFrame) -> DataFrame:
    """Set ``doc`` to null for valid messages, halving their size. Only the quarantine needs the raw document."""
    return decoded_df.withColumn("doc", F.expr(f"if({IS_VALID}, NULL, doc)"))


def invalid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the distinct invalid messages with their document and status."""
    return decoded_df.where(f"NOT {IS_VALID}").select(*TOPIC.names, "status").distinct()


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the distinct message count and the first and last offset of each partition."""
    return messages.groupBy("log_partition").agg(
        F.expr("count(DISTINCT log_offset) AS messages"),
        F.expr("min(log_offset) AS first_offset"),
        F.expr("max(log_offset) AS last_offset"),
    )


def encode_records(
    df: DataFrame, produced_at: Column, keep: Collection[str] = ()
) -> DataFrame:
    """Serialize rows as topic messages. Every column that is a record key is written, including nulls."""

    def to_json_value(name: str) -> Column:
        column = col(name)
        data_type = df.schema[name].dataType
        if data_type == TIME:
            return format_time(column)
        return when(is_finite(column), column) if data_type == DOUBLE else column

    doc = to_json_object(
        **{key: to_json_value(key) for key in RECORD_KEYS if key in df.columns}
    )
    return df.select(
        col("id").alias("record_id"),
        "mailbox_id",
        produced_at.alias("produced_at"),
        doc.alias("doc"),
        *keep,
    )


def record_members(doc: Column) -> Column:
    """Parse a record's fields as strings. Numbers keep their formatting, except the amount, which is read as a number."""
    return members_as_written(doc, except_for=["amount"])


def _with_json_members(messages: DataFrame) -> DataFrame:
    doc, parsed = col("doc"), col("members")
    record_id = when(parsed["id"] != "", get_string_field(doc, parsed, "id"))
    return compute_once(
        compute_once(messages, members=cached_column_expr(record_members, "doc")),
        id=record_id,
    )
