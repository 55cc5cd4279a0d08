"""Tests for chat window round trips and token budgets. All turns are synthetic."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import queries
from ledgerspark.llm.chat import (
    CONTROL_STRINGS,
    WindowBudget,
    format_chats,
    parse_turns,
    unescape,
)
from ledgerspark.llm.chat_readback import compute_conversation_digests
from ledgerspark.operators.joins import MAX_IN_LIST_KEYS
from ledgerspark.sources.scratch import materialize
from tests.llm.support import count_shuffled_rows, table, with_placeholder_columns
from tests.support import settings, tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_windows(conversations, budget):
    """Collect the formatted windows in order, counting each character as one token."""
    return (
        format_chats(conversations, F.length, budget)
        .orderBy("conv_id", "segment", "window")
        .collect()
    )


def group_turns_by_conversation(rows):
    """Map each conversation ID to its ordered (role, text) pairs."""
    chats = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    ):
        chats.setdefault(conv_id, []).append((role or "", text or ""))
    return chats


def assert_round_trip(windows, rows):
    turns, loss_texts = {}, {}
    for window in windows:
        turns.setdefault(window.conv_id, []).extend(
            parse_turns(window.text)[window.repeated_turns :]
        )
        loss_texts.setdefault(window.conv_id, []).extend(
            unescape(window.text[a:b]) for a, b in window.loss_spans
        )
    assert turns == group_turns_by_conversation(rows)
    assert loss_texts == {
        key: [text for role, text in chat if role == "assistant"]
        for key, chat in turns.items()
    }


def test_later_windows_repeat_system_turn_and_history_outside_loss_spans(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    rows = [(1, n, role, f"text {n}") for n, role in enumerate(roles)]
    first, second = collect_windows(
        table(spark, rows, TURNS_SCHEMA),
        WindowBudget(tokens=95, history_turns=2, history_tokens=50),
    )
    system = "<|system|>\ntext 0</s>\n"
    history = "<|assistant|>\ntext 2</s>\n<|user|>\ntext 3</s>\n"
    assert first.text == system + "<|user|>\ntext 1</s>\n" + history
    assert second.text == system + history + "<|assistant|>\ntext 4</s>\n"
    assert (first.repeated_turns, second.repeated_turns) == (0, 3)
    assert [
        [window.text[a:b] for a, b in window.loss_spans] for window in (first, second)
    ] == [["text 2"], ["text 4"]]


@pytest.mark.parametrize("history_turns", [0, 3])
def test_windows_are_packed_greedily_within_budget_across_segments(
    spark, history_turns
):
    rng = random.Random(0)
    budget = WindowBudget(300, history_turns, history_tokens=120, segment_turns=20)
    rows = [
        (
            conv_id,
            10 * turn,
            ["assistant", "user"][turn % 2] if turn or conv_id % 2 else "system",
            "x" * rng.randrange(90),
        )
        for conv_id, length in enumerate([400, 41, 21, 20, 1, 7])
        for turn in range(length)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        windows = collect_windows(table(spark, rows, TURNS_SCHEMA), budget)
    assert_round_trip(windows, rows)
    assert max(window.segment for window in windows) == 19

    def count_tokens(turns):
        return sum(len(role) + len(text) + 10 for role, text in turns)

    for conv_id, conv_windows in groupby(windows, lambda window: window.conv_id):
        chat, start = group_turns_by_conversation(rows)[conv_id], 0
        for window in conv_windows:
            system = [turn for turn in chat[: min(start, 1)] if turn[0] == "system"]
            history = chat[max(len(system), start - history_turns) : start]
            while count_tokens(history) > min(
                120, 300 - count_tokens([*system, chat[start]])
            ):
                history.pop(0)
            end = start + 1
            while (
                end < len(chat)
                and end % 20
                and count_tokens(system + history + chat[start : end + 1]) <= 300
            ):
                end += 1
            assert parse_turns(window.text) == system + history + chat[start:end]
            assert window.n_tokens == len(window.text) <= 300
            start = end


def test_text_and_role_cannot_inject_control_strings(spark):
    rng = random.Random(1)
    fragments = [*CONTROL_STRINGS, *"<>|\\/s\n😀", "<|assistant|>\n"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    rows = [
        (
            n % 7,
            n,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(600)
    ]
    windows = collect_windows(table(spark, rows, TURNS_SCHEMA), WindowBudget())
    assert_round_trip(windows, rows)
    targets = [window.text[a:b] for window in windows for a, b in window.loss_spans]
    assert not any(
        control in target for control in CONTROL_STRINGS for target in targets
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, 0, "system", "brief"),
        (1, 1, "assistant", "long " * 100_000),
        (1, 2, "system", "late"),
        (1, 3, "user", ""),
    ]
    rows += [
        (None, None, None, None),
        (None, 5, "assistant", None),
        (None, 5, "assistant", "b"),
        (None, 5, "assistant", "a"),
    ]
    rows += [(None, None, "assistant", "again")] * 50 + [
        (2, 0, "system", "tied"),
        *[(2, 0, "user", "tied")] * 30,
        (2, 1, "user", "z"),
    ]
    conversations = with_placeholder_columns(
        table(spark, rows, TURNS_SCHEMA), "segment", "chat", "place", "count"
    )
    windows = collect_windows(conversations, WindowBudget(tokens=100, segment_turns=3))
    assert_round_trip(windows, rows)
    assert [
        (window.conv_id, len(parse_turns(window.text)))
        for window in windows
        if window.over_budget
    ] == [(1, 2)]
    assert all(
        window.text.startswith("<|system|>\nbrief")
        for window in windows
        if window.conv_id == 1
    )
    assert collect_windows(conversations.limit(0), WindowBudget()) == []


def compute_digests(conv_id, turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return conv_id, len(turns), full_digest, len(loss_text), loss_digest


def test_digests_match_reference_on_sample_data(spark, data_dir):
    conversations = queries.read_table(spark, data_dir, "conversations")
    actual = tuples(queries.chat_digests(conversations))
    assert [row[:5] for row in actual] == [
        compute_digests(*chat)
        for chat in sorted(group_turns_by_conversation(tuples(conversations)).items())
    ]
    assert max(row[-1] for row in actual) > 1


def test_segmented_and_unsegmented_conversations_round_trip(spark):
    lengths = {
        None: 9,
        **{conv_id: 1 + conv_id % 11 for conv_id in range(2 * MAX_IN_LIST_KEYS)},
    }
    rows = [
        (conv_id, turn, ["user", "assistant"][turn % 2], f"</s>{conv_id} {turn}")
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    actual = tuples(
        compute_conversation_digests(
            format_chats(
                table(spark, rows, TURNS_SCHEMA),
                F.length,
                WindowBudget(80, 1, segment_turns=4),
            )
        )
    )
    assert Counter(row[:5] for row in actual) == Counter(
        compute_digests(*chat) for chat in group_turns_by_conversation(rows).items()
    )


def test_short_conversation_turns_are_shuffled_once(spark):
    rows = [
        (conv_id, turn, "assistant" if turn else "system", "x" * 40)
        for conv_id in range(20)
        for turn in range(10)
    ]
    conversations = materialize(table(spark, rows, TURNS_SCHEMA))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(
                compute_conversation_digests(
                    format_chats(conversations, F.length, WindowBudget(150))
                )
            )
            == len(rows) + 20
        )
