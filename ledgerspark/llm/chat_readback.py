"""Reconstruct and hash conversations from their training windows to verify that formatting preserved their content.

SHA-256 must be computed sequentially. Single-segment conversations are hashed by the task that formatted
them. Only the windows of multi-segment conversations are reshuffled and streamed through one task in order.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerspark.llm.arrays import to_batches
from ledgerspark.llm.chat import WINDOW_SCHEMA, parse_turns, unescape

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.binary(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.binary(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
# Each row holds either a complete conversation digest or one window that has not been hashed yet.
_PARTIAL_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "digest": pa.struct(_DIGEST_SCHEMA),
        "unread": pa.struct(WINDOW_SCHEMA),
    }
)


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute one digest row per conversation. ``windows`` must keep the partitioning and order from ``format_chats``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. Repeated turns only count toward ``formatted_chars``.
    """
    digests = (
        windows.mapInArrow(
            lambda batches: to_batches(
                _digest_unsegmented(batches), _PARTIAL_DIGEST_SCHEMA
            ),
            from_arrow_schema(_PARTIAL_DIGEST_SCHEMA),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "unread.segment", "unread.window")
        .mapInArrow(
            lambda batches: to_batches(_finalize_digests(batches), _DIGEST_SCHEMA),
            from_arrow_schema(_DIGEST_SCHEMA),
        )
    )
    return digests.selectExpr(
        *[
            f"lower(hex({name})) AS {name}" if name.endswith("sha256") else name
            for name in _DIGEST_SCHEMA.names
        ]
    )


def _digest_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for (conv_id, is_segmented), windows in groupby(
        _iter_rows(batches), itemgetter("conv_id", "segmented")
    ):
        if is_segmented:
            yield from ({"conv_id": conv_id, "unread": window} for window in windows)
        else:
            yield {"conv_id": conv_id, "digest": _digest_conversation(conv_id, windows)}


def _finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for (conv_id, digest), rows in groupby(
        _iter_rows(batches), itemgetter("conv_id", "digest")
    ):
        yield digest or _digest_conversation(conv_id, map(itemgetter("unread"), rows))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _digest_conversation(conv_id: int | None, windows: Iterator[dict]) -> dict:
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    for window in windows:
        turns = parse_turns(window["text"])[window["repeated_turns"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        for name, increment in zip(
            counts, (len(turns), len(loss_text), len(window["text"]), 1)
        ):
            counts[name] += increment
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_digest.digest(),
        "loss_sha256": loss_digest.digest(),
        **counts,
    }
