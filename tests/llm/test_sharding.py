"""Tests for shard assignment using a slot lookup table."""

from collections import Counter

import pytest

from ledgerspark.llm import queries
from ledgerspark.llm.sharding import (
    assign_shards,
    build_slot_lookup_table,
    write_shards,
)
from tests.llm.support import TEXTS_SCHEMA, plan, table, with_placeholder_columns
from tests.support import tuples


@pytest.mark.parametrize("shards, slots", [(1, 2), (7, 7), (10, 1009), (64, 65_537)])
def test_slot_counts_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_slot_lookup_table(range(shards), slots))
    assert slot_counts.keys() == set(range(shards)) and slot_counts.total() == slots
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_reassigns_few_slots_of_remaining_shards():
    before = build_slot_lookup_table(range(50))
    after = build_slot_lookup_table([n for n in reversed(range(50)) if n != 17])
    assert sum(old != new for old, new in zip(before, after) if old != 17) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots",
    [([0], 1), ([0], 91), ([0], 2**31 - 1), ([], 7), ([1, 1], 7), (range(8), 7)],
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_lookup_table(shards, slots)


def test_assigns_shards_evenly_with_broadcast_join_and_no_shuffle(spark):
    sharded = assign_shards(spark.range(20_000), range(8), ["id"], 1009)
    shard_by_slot = build_slot_lookup_table(range(8), 1009)
    assert "BroadcastHashJoin" in plan(sharded) and "hashpartitioning" not in plan(
        sharded
    )
    rows = sharded.collect()
    assert all(row.shard == shard_by_slot[row.slot] for row in rows)
    assert all(
        count == pytest.approx(2500, rel=0.1)
        for count in Counter(row.shard for row in rows).values()
    )


def test_write_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, None),
        (None, ""),
        (2, "long " * 200_000),
    ]
    sharded = assign_shards(
        with_placeholder_columns(
            table(spark, rows, TEXTS_SCHEMA), "shard", "SLOT", "row"
        ),
        [3, 5, 8],
        slots=101,
    )
    stored = write_shards(sharded, str(tmp_path / "shards"))
    assert stored.columns == ["doc_id", "text", "row", "slot", "shard"]
    assert Counter(tuples(stored, "doc_id", "text")) == Counter(rows)
    assert stored.select("doc_id", "shard").distinct().count() == 3
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        f"shard={n}" for n, in tuples(sharded, "shard")
    }
    assert write_shards(sharded.limit(0), str(tmp_path / "none")).isEmpty()


def test_query_preserves_all_documents(spark, data_dir):
    documents = queries.read_table(spark, data_dir, "documents")
    sharded = queries.document_shards(spark, data_dir)
    assert tuples(sharded, *documents.columns) == tuples(documents)
    assert {shard for shard, in tuples(sharded, "shard")} == set(queries.SHARDS)
