"""Derive added messages and current label state from mailbox change logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, explode, expr, inline, isnotnull

from ledgerspark.domain import HISTORY_BOOKMARK
from ledgerspark.functions.numbers import parse_whole_number
from ledgerspark.operators.bookmarks import get_latest_marks
from ledgerspark.operators.joins import distinct_semi_join, lookup_join
from ledgerspark.operators.mail import MAIL_KEY, first_part_bodies

# Maps each change list in a history record to its label action and the path to the affected label ids.
_LABEL_CHANGES = {
    "messages_added": ("give", "entry.message.label_ids"),
    "labels_added": ("give", "entry.label_ids"),
    "labels_removed": ("take", "entry.label_ids"),
}


def get_start_positions(bookmarks: DataFrame) -> DataFrame:
    """Return the record id to resume each mailbox's log from: its latest history bookmark."""
    latest_bookmarks = get_latest_marks(bookmarks, HISTORY_BOOKMARK)
    return latest_bookmarks.select(
        "mailbox_id", parse_whole_number(col("mark")).alias("start_id")
    )


def explode_history_records(history: DataFrame) -> DataFrame:
    """Explode history pages into one row per ``record``, with its numeric ``record_id``."""
    return (
        history.select("mailbox_id", explode("history").alias("record"))
        .withColumn("record_id", parse_whole_number(col("record.id")))
        .where("record_id IS NOT NULL")
    )


def filter_from_start_positions(df: DataFrame, start_positions: DataFrame) -> DataFrame:
    """Drop rows whose ``record_id`` is before their mailbox's ``start_id``, if it has one."""
    joined = lookup_join(df, start_positions, ["mailbox_id"], "left")
    return joined.where("(record_id < start_id) IS NOT TRUE").drop("start_id")


def added_messages(
    history: DataFrame, start_positions: DataFrame, label: str
) -> DataFrame:
    """Return messages added with ``label`` since the start positions, deduplicated across overlapping pages."""
    added = (
        explode_history_records(history)
        .select("mailbox_id", "record_id", inline("record.messages_added"))
        .where(array_contains("message.label_ids", label) & isnotnull("message.id"))
        .selectExpr("mailbox_id", "record_id", "message.id AS message_id")
    )
    return filter_from_start_positions(added, start_positions).distinct()


def with_bodies(added: DataFrame, mail: DataFrame) -> DataFrame:
    """Join added messages to their body text. Messages missing from ``mail`` are kept with ``found`` false."""
    bodies = distinct_semi_join(
        first_part_bodies(mail), added.select(*MAIL_KEY).distinct(), MAIL_KEY
    )
    joined = lookup_join(added, bodies, MAIL_KEY, "left")
    return joined.selectExpr(
        "mailbox_id", "record_id", "message_id", "origin IS NOT NULL AS found", "body"
    )


def label_state(history: DataFrame) -> DataFrame:
    """Return each message's labels after applying the full log, with the record that last added each one.

    The latest change to a label wins, and removal takes precedence within a single record. Deleted
    messages are excluded.
    """
    records = explode_history_records(history)
    changes_sql = ", ".join(
        f"coalesce(transform(record.{name}, entry ->"
        f" struct(entry.message.id AS message_id, '{effect}' AS effect, {labels} AS labels)), array())"
        for name, (effect, labels) in _LABEL_CHANGES.items()
    )
    current_labels = (
        records.selectExpr("mailbox_id", "record_id", f"inline(concat({changes_sql}))")
        .withColumn("label_id", explode("labels"))
        .dropna(subset=["message_id", "label_id"])
        .groupBy("mailbox_id", "message_id", "label_id")
        .agg(
            expr("max(record_id) FILTER (WHERE effect = 'give') AS given"),
            expr("max(record_id) FILTER (WHERE effect = 'take') AS taken"),
        )
        .where("given > coalesce(taken, -1)")
        .selectExpr("mailbox_id", "message_id", "label_id", "given AS record_id")
    )
    deleted = records.selectExpr(
        "mailbox_id", "explode(record.messages_deleted.message.id) AS message_id"
    )
    return lookup_join(current_labels, deleted.distinct(), MAIL_KEY, "left_anti")
