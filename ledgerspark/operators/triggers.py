"""Build the triggers that notify the writer of classified records, and check that they arrived in time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from ledgerspark.domain import ENDPOINT_WRITER
from ledgerspark.functions.binding import compute_once, let
from ledgerspark.functions.documents import members, get_string_field, to_json_object
from ledgerspark.functions.times import epoch_seconds
from ledgerspark.operators.envelopes import decode_envelopes
from ledgerspark.operators.joins import lookup_join
from ledgerspark.operators.ordered import Running, Timeline
from ledgerspark.operators.records import decode_records
from ledgerspark.schemas import LONG, MESSAGE_KEY, STRING, TIME, struct

TRIGGER = struct(transaction_id=STRING, category=STRING)
# An event is either a classified message (with a partition and offset) or a trigger (with neither).
# ``second`` repeats the event time in epoch seconds, as Parquet data skipping does not work on TIMESTAMP_NTZ.
EVENTS = struct(id=STRING, at=TIME, log_partition=LONG, log_offset=LONG, second=LONG)
MATCHES = struct(
    log_partition=LONG, log_offset=LONG, id=STRING, triggers=LONG, first_trigger_at=TIME
)
_IS_MESSAGE = "log_offset IS NOT NULL"


def trigger_messages(predictions: DataFrame) -> DataFrame:
    """Build one trigger per classified message. It contains the prediction, not the final category."""
    doc = to_json_object(transaction_id=col("id"), category=col("category_ml"))
    return predictions.select(
        *MESSAGE_KEY,
        "produced_at",
        "mailbox_id",
        expr("id AS record_id"),
        doc.alias("doc"),
    )


def trigger_events(messages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Union valid classified messages and writer triggers into a batch or streaming DataFrame of ``EVENTS``."""
    classified_df = decode_records(messages).where("category_ml IS NOT NULL")
    payload = col("data_text")
    writer_envelopes = compute_once(
        decode_envelopes(envelopes.where(col("endpoint") == ENDPOINT_WRITER)),
        id=let(
            members(payload),
            lambda parsed: get_string_field(payload, parsed, "transaction_id"),
        ),
    )
    triggers = writer_envelopes.where("id IS NOT NULL").selectExpr(
        "id", "arrived_at AS at"
    )
    events = classified_df.selectExpr("id", "produced_at AS at", *MESSAGE_KEY)
    return events.unionByName(triggers, allowMissingColumns=True).withColumn(
        "second", epoch_seconds(col("at"))
    )


def match_triggers(events: DataFrame, match_window: timedelta) -> DataFrame:
    """For each message, count the triggers for its id within ``match_window`` after it and find the earliest.

    A hot id can have very many messages and triggers, so this avoids a range join. Each message is added to its
    id's timeline at both window bounds, and its count is the difference between the triggers remaining at each.
    """
    # On equal timestamps, window starts sort before triggers and window ends after, so both bounds are inclusive.
    bounds_expr = f"stack(2, at, 0, at + INTERVAL '{match_window.total_seconds():f}' SECOND, 2) AS (at, step)"
    window_bounds = (
        events.where(_IS_MESSAGE).distinct().selectExpr("id", *MESSAGE_KEY, bounds_expr)
    )
    trigger_counts = (
        events.where(f"NOT {_IS_MESSAGE}")
        .groupBy("id", "at")
        .agg(expr("count(*) AS arrived"), expr("1 AS step"))
    )
    timeline_df = window_bounds.unionByName(trigger_counts, allowMissingColumns=True)
    return (
        Timeline.of(timeline_df, ["id"], ["at", "step", *MESSAGE_KEY])
        .with_running(
            to_come=Running(F.sum, col("arrived"), backwards=True),
            next_at=Running(F.min, expr("if(step = 1, at, NULL)"), backwards=True),
        )
        .rows()
        .where(_IS_MESSAGE)
        .groupBy(*MESSAGE_KEY, "id")
        .agg(
            expr("max(to_come) - min(to_come) AS triggers"),
            expr("min(next_at) AS next_at"),
        )
        .selectExpr(
            *MESSAGE_KEY,
            "id",
            "triggers",
            "if(triggers > 0, next_at, NULL) AS first_trigger_at",
        )
    )


def get_rematch_bounds(
    min_second: int, max_second: int, match_window: timedelta
) -> tuple[int, int]:
    """Return the ``second`` range that ``events_to_rematch`` needs, given the range of the new events."""
    margin = 2 * _period_seconds(match_window)
    return min_second - margin, max_second + margin


def events_to_rematch(
    events: DataFrame, new_events: DataFrame, match_window: timedelta
) -> DataFrame:
    """Return the messages whose match may change due to ``new_events`` (a subset of ``events``), and their triggers.

    Time is bucketed into periods slightly longer than the match window. A new event affects messages in its own
    period and the previous one, and rematching them also requires the triggers of the next period.
    """
    period = floor(col("second") / _period_seconds(match_window))
    affected_periods = (
        new_events.select("id", period.alias("period"))
        .selectExpr(
            "id",
            "stack(3, period - 1, true, period, true, period + 1, false) AS (period, rematch)",
        )
        .groupBy("id", "period")
        .agg(F.max("rematch").alias("rematch"))
    )
    candidate_events = lookup_join(
        events.withColumn("period", period), affected_periods, ["id", "period"]
    )
    return candidate_events.where(f"rematch OR NOT {_IS_MESSAGE}").select(EVENTS.names)


def _period_seconds(match_window: timedelta) -> int:
    return int(match_window.total_seconds()) + 1
