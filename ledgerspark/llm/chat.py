r"""Format chat conversations as training windows that fit a token budget.

A window is a sequence of complete turns, each rendered as ``<|role|>\ntext</s>\n``. A conversation that exceeds
the budget continues in additional windows, which repeat its system turn and the most recent turns as
context. The loss mask covers only the first occurrence of each assistant message, so each is trained on once.

Control strings in a role or text are escaped with a backslash after their first character, and backslashes
are doubled. This prevents a message from terminating its turn or injecting another. ``unescape`` reverses it.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerspark.llm.arrays import to_batches
from ledgerspark.operators.joins import lookup_join, build_key_prefilter
from ledgerspark.operators.ordered import Running, Timeline
from ledgerspark.sources.scratch import materialize

SYSTEM, ASSISTANT = "system", "assistant"
# This template's delimiters, plus strings that common chat tokenizers treat as special tokens.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

_BEFORE_ROLE = "<|"
_BEFORE_TEXT = "|>\n"
_AFTER_TEXT = "</s>\n"
_NEEDS_ESCAPE_PATTERN = (
    "(?=" + "|".join(map(re.escape, [*CONTROL_STRINGS, "\\"])) + ")(.)"
)
_ESCAPED_CHAR_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, [_BEFORE_ROLE, _BEFORE_TEXT, _AFTER_TEXT])), re.DOTALL
)
WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "segmented": pa.bool_(),
        "window": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "repeated_turns": pa.int32(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "over_budget": pa.bool_(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits: ``tokens`` in total, with repeated history capped by ``history_turns`` and ``history_tokens``.

    Windows also end at *segment* boundaries, every ``segment_turns`` turns. Segments are packed by separate
    tasks, so a single conversation can be arbitrarily long.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256

    def __post_init__(self):
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.segment_turns
        ):
            raise ValueError(
                "a budget needs some tokens, and less history than a segment"
            )


class _Turn(NamedTuple):
    conv_id: int | None
    segment: int
    segmented: bool
    borrowed: bool
    role: str
    rendered: str
    tokens: int


def format_chats(
    conversations: DataFrame,
    count_tokens: Callable[[Column], Column],
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) as training windows.

    Returns the sort keys ``conv_id``, ``segment`` and ``window``; the window's ``text``; ``n_tokens``, the sum of
    ``count_tokens`` over its rendered turns; ``repeated_turns``, the number of leading context turns; and
    ``loss_spans`` (start, exclusive end) in code points. A conversation's first system turn is prepended to every
    later window. Turns are never truncated: an oversized turn gets its own window, flagged ``over_budget``. A
    conversation's windows are contiguous in one partition unless it is ``segmented`` (longer than one segment).

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by role and text.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input yields no windows.
    """
    conv_id = col("conv_id").cast("long").alias("conv_id")
    # Wrap the join keys in structs so that joins on conv_id and turn are null-safe.
    raw_turns = conversations.select(
        conv_id,
        struct(conv_id).alias("chat"),
        struct(
            col("turn").isNull().alias("unnumbered"), col("turn").alias("turn")
        ).alias("place"),
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )
    rendered = concat(
        lit(_BEFORE_ROLE),
        _escape("role"),
        lit(_BEFORE_TEXT),
        _escape("text"),
        lit(_AFTER_TEXT),
    )
    turns = (
        _assign_segments(raw_turns, budget)
        .repartition("chat", "segment")
        .sortWithinPartitions("chat", "segment", "place", "role", "text")
        .select(
            "chat.conv_id",
            "segment",
            "segmented",
            "borrowed",
            "role",
            rendered.alias("rendered"),
        )
        .withColumn("tokens", count_tokens(col("rendered")))
    )
    return turns.mapInArrow(
        lambda batches: _pack_partition(batches, budget),
        from_arrow_schema(WINDOW_SCHEMA),
    )


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a window's text into unescaped (role, text) pairs, one per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(window_text)
    ]


def unescape(text: str) -> str:
    """Reverse the escaping applied to a role or text during formatting."""
    return _ESCAPED_CHAR_PATTERN.sub(r"\1", text)


def _escape(column: str) -> Column:
    return regexp_replace(column, _NEEDS_ESCAPE_PATTERN, r"$1\\")


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``segment``, adding a ``borrowed`` copy for each later segment that may need it as context.

    Turn counts are computed without the text column. Most conversations fit in one segment, and a prefilter
    lets them bypass all joins.
    """
    long_chats = materialize(
        turns.groupBy("chat")
        .count()
        .where(col("count") > budget.segment_turns)
        .select("chat")
    )
    may_be_long = build_key_prefilter(long_chats.select("chat.conv_id"))
    segmented_turns = _segment_long_chats(turns.where(may_be_long), long_chats, budget)
    unsegmented_turns = turns.where(~may_be_long).selectExpr(
        "*", "0L AS segment", "false AS segmented", "false AS borrowed"
    )
    return segmented_turns.union(unsegmented_turns.select(segmented_turns.columns))


def _segment_long_chats(
    turns: DataFrame, long_chats: DataFrame, budget: WindowBudget
) -> DataFrame:
    """Assign segments as described in ``_assign_segments``. ``turns`` must include every turn of ``long_chats``."""
    segment_turns = budget.segment_turns
    history_turns = budget.history_turns
    position_counts = lookup_join(
        turns.groupBy("chat", "place").count(), long_chats, ["chat"]
    )
    running_counts = (
        Timeline.of(position_counts, ["chat"], ["place"])
        .with_running(end=Running(F.sum, col("count")))
        .rows()
    )
    segment_lookup = materialize(
        running_counts.selectExpr(
            "chat",
            "place",
            f"(end - count) div {segment_turns} AS home",
            f"array(end div {segment_turns}, (end + {history_turns} - 1) div {segment_turns}) AS borrowers",
        )
    )
    assigned_turns = (
        lookup_join(turns, segment_lookup, ["chat", "place"], "left")
        .withColumns({"segmented": isnotnull("home"), "home": zeroifnull("home")})
        .withColumn(
            "segment",
            expr("explode(array_union(array(home), coalesce(borrowers, array())))"),
        )
        .withColumn("borrowed", expr("segment != home"))
    )
    first_system_turn = F.min(struct("place", "role", "text")).alias("system")
    system_turns = (
        turns.where(col("role") == SYSTEM).groupBy("chat").agg(first_system_turn)
    )
    segment_starts = segment_lookup.groupBy("chat", col("home").alias("segment")).agg(
        F.min("place").alias("start")
    )
    repeated_system_turns = (
        lookup_join(segment_starts, system_turns, ["chat"])
        .where("system.place < start")
        .selectExpr(
            "chat", "system.*", "segment", "true AS segmented", "true AS borrowed"
        )
    )
    return assigned_turns.select(repeated_system_turns.columns).union(
        repeated_system_turns
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], budget: WindowBudget
) -> Iterator[pa.RecordBatch]:
    turns = (
        _Turn(*values)
        for batch in batches
        for values in zip(*batch.to_pydict().values())
    )
    windows = (
        {
            **dict(zip(_Turn._fields, segment_key)),
            "window": window_index,
            **_build_window(context_turns, new_turns, budget),
        }
        for segment_key, segment in groupby(turns, lambda turn: turn[:3])
        for window_index, (context_turns, new_turns) in enumerate(
            _iter_window_turns(segment, budget)
        )
    )
    return to_batches(windows, WINDOW_SCHEMA)


def _iter_window_turns(
    segment: Iterator[_Turn], budget: WindowBudget
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield the repeated context turns and the new turns for each window in a segment."""
    system_prompt: list[_Turn] = []
    recent_turns: list[_Turn] = []
    # A segment only spans multiple chunks when rows have duplicate turn numbers.
    while turns := list(islice(segment, 4 * budget.segment_turns)):
        token_offsets = list(accumulate((turn.tokens for turn in turns), initial=0))
        start, end = 0, sum(turn.borrowed for turn in turns)
        while True:
            system_prompt = (
                system_prompt
                or [turn for turn in turns[start:end] if turn.role == SYSTEM][:1]
            )
            recent_turns += turns[start:end]
            del recent_turns[: max(0, len(recent_turns) - budget.history_turns)]
            if end == len(turns):
                break
            start, available_tokens = end, budget.tokens - _tokens(system_prompt)
            history = _truncate_history(
                recent_turns,
                min(budget.history_tokens, available_tokens - turns[start].tokens),
            )
            end = max(
                start + 1,
                bisect_right(
                    token_offsets,
                    token_offsets[start] + available_tokens - _tokens(history),
                )
                - 1,
            )
            yield system_prompt + history, turns[start:end]


def _truncate_history(recent_turns: list[_Turn], max_tokens: int) -> list[_Turn]:
    """Return the most recent turns that fit in ``max_tokens``, excluding system turns."""
    history = [turn for turn in recent_turns if turn.role != SYSTEM]
    token_offsets = list(accumulate((turn.tokens for turn in history), initial=0))
    return history[bisect_left(token_offsets, token_offsets[-1] - max_tokens) :]


def _build_window(
    context_turns: list[_Turn], new_turns: list[_Turn], budget: WindowBudget
) -> dict:
    char_offsets = accumulate(
        (len(turn.rendered) for turn in new_turns),
        initial=sum(len(turn.rendered) for turn in context_turns),
    )
    prefix_len = len(_BEFORE_ROLE + ASSISTANT + _BEFORE_TEXT)
    suffix_len = len(_AFTER_TEXT)
    return {
        "text": "".join(turn.rendered for turn in context_turns + new_turns),
        "n_tokens": _tokens(context_turns + new_turns),
        "repeated_turns": len(context_turns),
        "loss_spans": [
            (start + prefix_len, start + len(turn.rendered) - suffix_len)
            for start, turn in zip(char_offsets, new_turns)
            if turn.role == ASSISTANT
        ],
        "over_budget": _tokens(context_turns + new_turns) > budget.tokens,
    }


def _tokens(turns: list[_Turn]) -> int:
    return sum(turn.tokens for turn in turns)
