"""Extract text and received timestamps from fetched mail, and select the messages to ingest next.

Fetching an email twice produces duplicate rows. These operators project and deduplicate before
joining, so raw mail is never shuffled and no single task receives every duplicate of a message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from ledgerspark.domain import MESSAGE_BOOKMARK
from ledgerspark.functions import mime
from ledgerspark.functions.encoding import to_octets, from_base64url, decode_utf8
from ledgerspark.functions.times import epoch_seconds, parse_received_header
from ledgerspark.operators.bookmarks import get_latest_marks
from ledgerspark.operators.joins import (
    distinct_semi_join,
    lookup_join,
    build_key_prefilter,
)
from ledgerspark.sources.scratch import materialize

MAIL_KEY = ("mailbox_id", "message_id")
HAS_WATCHED_LABELS = (
    "size(array_except(wanted_labels, coalesce(label_ids, array()))) = 0"
)


def decode_raw_mime() -> Column:
    """Decode ``raw_mime`` into an RFC 822 message, or null if it is not valid base64url."""
    return to_octets(from_base64url(col("raw_mime")))


def received_at(headers_col: str = "payload.headers") -> Column:
    """Parse the timestamp in the first Received header, without falling back to later ones."""
    header = expr(
        f"get(filter({headers_col}, header -> header.name = 'Received'), 0).value"
    )
    return parse_received_header(header)


def received_times(mail: DataFrame) -> DataFrame:
    """Return each message's received time as a timestamp and as epoch seconds."""
    timestamps = mail.select(
        "message_id", received_at().alias("received_at")
    ).distinct()
    return timestamps.withColumn("received_epoch", epoch_seconds(col("received_at")))


def subjects_and_bodies(mail: DataFrame) -> DataFrame:
    """Decode each message's subject and body text from its raw MIME."""
    message = col("message")
    return (
        mail.withColumn("message", decode_raw_mime())
        .select(
            "message_id",
            message.isNotNull().alias("readable"),
            mime.subject(message).alias("subject"),
            mime.body_text(message).alias("body"),
        )
        .distinct()
    )


def first_part_bodies(mail: DataFrame) -> DataFrame:
    """Extract text from the mail service's parsed payload: the top-level body, or else the first MIME part."""
    parts = mail.selectExpr(
        "mailbox_id",
        "message_id",
        "payload.body.data AS own",
        "get(payload.mime_parts, 0).body.data AS part",
    )
    origin = "CASE WHEN own IS NOT NULL THEN 'body' WHEN part IS NOT NULL THEN 'first_part' ELSE 'none' END"
    body = decode_utf8(from_base64url(coalesce("own", "part")))
    return parts.withColumns({"origin": expr(origin), "body": body}).drop("own", "part")


def filter_by_watched_labels(messages: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Keep messages that have every label their mailbox watches. Messages from unknown mailboxes are dropped."""
    joined = lookup_join(messages, _parse_watched_labels(mailboxes), ["mailbox_id"])
    return joined.where(HAS_WATCHED_LABELS).drop("wanted_labels")


def build_ingest_cursors(
    mail: DataFrame,
    mailboxes: DataFrame,
    bookmarks: DataFrame,
    known_anchors: DataFrame | None = None,
) -> DataFrame:
    """Return each mailbox's ``wanted_labels`` and ``anchor_at``, the received time of its bookmarked message.

    Only timestamps missing from ``known_anchors`` (``schemas.ANCHORS``) are looked up in ``mail``.
    ``anchor_at`` is null if there is no bookmark, or if the looked-up message is missing or has no timestamp.
    """
    latest_bookmarks = get_latest_marks(bookmarks, MESSAGE_BOOKMARK).withColumnRenamed(
        "mark", "message_id"
    )
    timestamps = mail.select(*MAIL_KEY, received_at().alias("anchor_at"))
    if known_anchors is None:
        anchors = distinct_semi_join(timestamps, latest_bookmarks, MAIL_KEY)
    else:
        latest_bookmarks = materialize(
            latest_bookmarks.join(known_anchors, list(MAIL_KEY), "left")
        )
        unresolved = latest_bookmarks.where("anchor_at IS NULL").drop("anchor_at")
        resolved = distinct_semi_join(
            timestamps.where(build_key_prefilter(unresolved)), unresolved, MAIL_KEY
        )
        anchors = latest_bookmarks.where("anchor_at IS NOT NULL").unionByName(resolved)
    return _parse_watched_labels(mailboxes).join(
        anchors.drop("message_id"), "mailbox_id", "left"
    )


def select_mail_metadata(mail: DataFrame) -> DataFrame:
    """Select each message's list position, labels and received time without reading its body."""
    return mail.select(
        *MAIL_KEY, "list_pos", "label_ids", received_at().alias("received_at")
    ).distinct()


def filter_from_cursor(messages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Keep messages with the watched labels that were received at or after their mailbox's ``anchor_at``.

    The bound is inclusive, so mail that arrived in the same second but after the last run is not lost.
    Deterministic ids make the overlap idempotent. Mail without a timestamp always passes the time filter.
    """
    joined = lookup_join(messages, cursors, ["mailbox_id"])
    pending = joined.where(
        f"{HAS_WATCHED_LABELS} AND (received_at < anchor_at) IS NOT TRUE"
    )
    return pending.drop("wanted_labels", "label_ids")


def list_mail_since_bookmark(
    mail: DataFrame, mailboxes: DataFrame, bookmarks: DataFrame
) -> DataFrame:
    """Return metadata for the messages that the next ingest run will read."""
    return filter_from_cursor(
        select_mail_metadata(mail), build_ingest_cursors(mail, mailboxes, bookmarks)
    )


def _parse_watched_labels(mailboxes: DataFrame) -> DataFrame:
    return mailboxes.selectExpr(
        "mailbox_id",
        "array_remove(split(coalesce(watch_labels, ''), ','), '') AS wanted_labels",
    )
