"""Random backlogs of synthetic records, some deliberately malformed, and their expected ledger state."""

import random
from dataclasses import dataclass, field
from datetime import datetime

from ledgerspark.domain import (
    DUPLICATE,
    FAILED,
    INSERTED,
    SOURCE_MAIL,
    SOURCE_MANUAL,
    UPDATED,
)
from ledgerspark.operators import ledger
from tests import plain
from tests.rows import make_ledger_row, make_topic_message

INITIAL_LEDGER = [
    make_ledger_row(
        f"id{n}", mailbox_id=7, amount=1.5, category="Food", description="given"
    )
    for n in range(0, 60, 4)
]


def random_backlog(seed: int, size: int = 240) -> list[dict]:
    """Generate shuffled messages with partial records, explicit nulls, timestamp ties, duplicates and one hot key."""
    rng = random.Random(seed)
    field_values = {
        "pipeline_source": [SOURCE_MAIL, SOURCE_MAIL, SOURCE_MAIL, SOURCE_MANUAL, None],
        "transaction_type": ["credit", "debit", None],
        "amount": [2.25, -7.0, 100.0, None],
        "transaction_date": ["2024-05-31", "2024-06-01", None],
        "category": ["Food", "Travel", "", None],
        "description": ["cafe", "hotel", None],
    }
    messages = []
    for offset in range(size):
        record = {
            key: rng.choice(values)
            for key, values in field_values.items()
            if rng.random() < 0.7
        }
        record["id"] = "hot" if rng.random() < 0.33 else f"id{rng.randrange(60)}"
        doc = (
            record
            if rng.random() < 0.95
            else rng.choice([None, "{", record | {"amount": "a lot"}])
        )
        metadata = {"log_partition": rng.randrange(3), "mailbox_id": rng.randrange(3)}
        messages.append(
            make_topic_message(offset, doc, at=rng.randrange(40), **metadata)
        )
    messages += rng.choices(messages, k=size // 5)
    rng.shuffle(messages)
    return messages


@dataclass
class OneByOne:
    """The expected state after applying messages sequentially in topic order."""

    rows: dict
    outcomes: list = field(default_factory=list)
    reviewed: set = field(default_factory=set)
    categories: dict = field(default_factory=dict)

    @classmethod
    def of(cls, initial_rows, messages, policy=ledger.BY_SOURCE) -> "OneByOne":
        state = cls({row["id"]: dict(row) for row in initial_rows})
        state.categories = {
            row["id"]: [(row["category"], None)] for row in initial_rows
        }
        for row in plain.in_topic_order(messages):
            record = plain.parse_json_object(row["doc"])
            if record is None or isinstance(record.get("amount"), str):
                state.outcomes.append(
                    (row["log_partition"], row["log_offset"], None, FAILED)
                )
            elif policy != ledger.PATCH or record.get("pipeline_source") != SOURCE_MAIL:
                state.outcomes.append(
                    (
                        row["log_partition"],
                        row["log_offset"],
                        *state.apply(row, record, policy),
                    )
                )
        state.outcomes.sort()
        return state

    def apply(self, row, record, policy) -> tuple[str, str]:
        key = record["id"]
        is_mail = record.get("pipeline_source") == SOURCE_MAIL
        if record.get("transaction_date"):
            record["transaction_date"] = datetime.fromisoformat(
                record["transaction_date"]
            )
        status = UPDATED if key in self.rows else INSERTED
        if status == UPDATED and (
            policy == ledger.INSERT_IF_ABSENT
            or (policy == ledger.BY_SOURCE and is_mail)
        ):
            return key, DUPLICATE
        if status == INSERTED and is_mail:
            self.reviewed.add(key)
        self.rows.setdefault(
            key, make_ledger_row(key, mailbox_id=row["mailbox_id"])
        ).update(record)
        category_history = self.categories.setdefault(key, [])
        if (
            not category_history
            or category_history[-1][0] != self.rows[key]["category"]
        ):
            category_history.append((self.rows[key]["category"], row["produced_at"]))
        return key, status
