"""Streams that monitor the traffic between jobs. Each maintains one table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.times import hour_start
from ledgerspark.operators import triggers
from ledgerspark.operators.envelopes import decode_envelopes
from ledgerspark.operators.records import IS_VALID, decode_descriptions
from ledgerspark.schemas import LONG, MESSAGE_KEY, POSITION, STRING, TIME, struct
from ledgerspark.sources.scratch import materialize
from ledgerspark.sources.tables import AppendLog, KeyedTable
from ledgerspark.sources.workspace import Workspace
from ledgerspark.streaming.runner import run_stream, deduplicate_stream

_FAILURES = ("no_message", "invalid_format", "bad_content")
_DELIVERIES_SCHEMA = struct(
    id=STRING,
    log_partition=LONG,
    log_offset=LONG,
    first_produced_at=TIME,
    last_produced_at=TIME,
    resends=LONG,
)
_REQUESTS_SCHEMA = struct(
    endpoint=STRING, hour_start=TIME, requests=LONG, **dict.fromkeys(_FAILURES, LONG)
)


def deliveries_table(workspace: Workspace) -> KeyedTable:
    """Return the table maintained by ``track_deliveries``."""
    return workspace.table("first_deliveries", _DELIVERIES_SCHEMA, ["id"])


def track_deliveries(
    workspace: Workspace, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track each record id's first message in topic order and its resend count."""
    valid_df = (
        decode_descriptions(messages).where(IS_VALID).select("id", *POSITION.names)
    )
    deliveries_df = (
        deduplicate_stream(valid_df, MESSAGE_KEY)
        .groupBy("id")
        .agg(
            F.min(F.struct(POSITION.names)).alias("head"),
            expr("max(produced_at) AS last_produced_at"),
            expr("count(*) - 1 AS resends"),
        )
        .selectExpr(
            "*",
            "head.log_partition",
            "head.log_offset",
            "head.produced_at AS first_produced_at",
        )
    )
    return _upsert_aggregate_stream(
        deliveries_table(workspace),
        deliveries_df,
        workspace.checkpoint("deliveries"),
        interval,
    )


def requests_table(workspace: Workspace) -> KeyedTable:
    """Return the table maintained by ``count_requests``."""
    return workspace.table(
        "hourly_requests", _REQUESTS_SCHEMA, ["endpoint", "hour_start"]
    )


def count_requests(workspace: Workspace, interval: str | None = None) -> StreamingQuery:
    """Count requests and failed envelopes per endpoint and clock hour."""
    counts_df = (
        decode_envelopes(workspace.inputs.stream("push_envelopes"))
        .groupBy("endpoint", hour_start(col("arrived_at")).alias("hour_start"))
        .agg(
            expr("count(*) AS requests"),
            *[expr(f"count_if(status = '{name}') AS {name}") for name in _FAILURES],
        )
    )
    return _upsert_aggregate_stream(
        requests_table(workspace), counts_df, workspace.checkpoint("requests"), interval
    )


def matches_table(workspace: Workspace) -> KeyedTable:
    """Return the table maintained by ``match_triggers``."""
    return workspace.table("trigger_matches", triggers.MATCHES, MESSAGE_KEY)


def match_triggers(
    workspace: Workspace,
    messages: DataFrame,
    window: timedelta = timedelta(minutes=10),
    interval: str | None = None,
) -> StreamingQuery:
    """Match each classified message to the triggers sent for it within ``window``.

    A stream-stream outer join would require a watermark, which drops late rows and delays the most recent
    ones, and it would produce a cross product for a hot key. Instead, both streams are appended to one event
    log, and each batch rematches only the messages close in time to its own events. Logged batch names
    include their minimum and maximum event second, so files outside the time range can be pruned.
    """
    event_log = workspace.log("trigger_events", triggers.EVENTS)
    target_table = matches_table(workspace)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        events_df = materialize(batch_df)
        snapshot = target_table.latest()
        min_second, max_second = events_df.agg(F.min("second"), F.max("second")).first()
        if min_second is None:
            return
        event_log.append(events_df, f"{batch_name}_{min_second}_{max_second}")
        if snapshot.number:
            logged_df = _events_between(
                event_log, *triggers.get_rematch_bounds(min_second, max_second, window)
            )
            events_df = materialize(
                triggers.events_to_rematch(logged_df, events_df, window)
            )
        snapshot.merge(triggers.match_triggers(events_df, window))

    stream_df = triggers.trigger_events(
        messages, workspace.inputs.stream("push_envelopes")
    )
    return run_stream(
        stream_df, workspace.checkpoint("trigger_matches"), process_batch, interval
    )


def _events_between(event_log: AppendLog, since: int, until: int) -> DataFrame:
    def overlaps(batch_name: str) -> bool:
        min_second, max_second = map(int, batch_name.split("_")[-2:])
        return min_second <= until and since <= max_second

    return event_log.read(list(filter(overlaps, event_log.folder.names()))).where(
        col("second").between(since, until)
    )


def _upsert_aggregate_stream(
    table: KeyedTable, agg_df: DataFrame, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Upsert the groups updated by each batch. Values are running totals, so replays are idempotent."""
    return run_stream(
        agg_df,
        checkpoint_path,
        lambda df, _: table.latest().merge(materialize(df)),
        interval,
    )
