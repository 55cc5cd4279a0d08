"""Bookmark log that tracks each mailbox's read position."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    lit,
    struct,
)

from ledgerspark.domain import HISTORY_BOOKMARK, MESSAGE_BOOKMARK
from ledgerspark.functions.text import uuid5
from ledgerspark.functions.times import format_time, time_literal


def get_latest_bookmarks(bookmarks: DataFrame) -> DataFrame:
    """Return the latest ``mark`` and its ``updated_at`` per mailbox and kind, breaking ties by highest id."""
    latest = F.max(struct("updated_at", "id", "mark")).alias("newest")
    return (
        bookmarks.groupBy("mailbox_id", "kind")
        .agg(latest)
        .select("mailbox_id", "kind", "newest.mark", "newest.updated_at")
    )


def get_latest_marks(bookmarks: DataFrame, kind: str) -> DataFrame:
    """Return each mailbox's latest ``mark`` of the given kind."""
    return get_latest_bookmarks(bookmarks.where(col("kind") == kind)).select(
        "mailbox_id", "mark"
    )


def get_read_positions(bookmarks: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Return the latest message and history bookmarks for every mailbox, with nulls where missing."""
    kinds = explode(lit([MESSAGE_BOOKMARK, HISTORY_BOOKMARK])).alias("kind")
    mailbox_kinds = mailboxes.select("mailbox_id", kinds)
    return mailbox_kinds.join(
        get_latest_bookmarks(bookmarks), ["mailbox_id", "kind"], "left"
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return each mailbox's latest ``message_id`` and its time, ``anchor_at``. Ties go to the highest ``list_pos``."""
    return (
        messages.where("received_at IS NOT NULL")
        .groupBy("mailbox_id")
        .agg(expr("max(struct(received_at, list_pos, message_id)) AS latest"))
        .selectExpr(
            "mailbox_id", "latest.message_id", "latest.received_at AS anchor_at"
        )
    )


def next_message_bookmarks(messages: DataFrame, run_time: datetime) -> DataFrame:
    """Build a bookmark for each mailbox's latest message."""
    marks = get_latest_messages(messages).withColumnRenamed("message_id", "mark")
    return _build_bookmark_rows(marks, MESSAGE_BOOKMARK, col("mark"), run_time)


def next_history_bookmarks(records: DataFrame, run_time: datetime) -> DataFrame:
    """Build a bookmark for each mailbox's highest change log ``record_id``.

    Unlike message ids, record ids are not unique across mailboxes, so the UUID name includes the mailbox id.
    """
    marks = records.groupBy("mailbox_id").agg(
        F.max("record_id").cast("string").alias("mark")
    )
    return _build_bookmark_rows(
        marks, HISTORY_BOOKMARK, concat_ws("/", "mailbox_id", "mark"), run_time
    )


def _build_bookmark_rows(
    marks: DataFrame, kind: str, name: Column, run_time: datetime
) -> DataFrame:
    """Build log rows with deterministic ids derived from ``name`` and ``run_time``, so reruns are idempotent."""
    updated_at = time_literal(run_time.replace(microsecond=0))
    return marks.select(
        uuid5(format_string("%s-%s+0000", name, format_time(updated_at))).alias("id"),
        "mailbox_id",
        lit(kind).alias("kind"),
        "mark",
        updated_at.alias("updated_at"),
    )
