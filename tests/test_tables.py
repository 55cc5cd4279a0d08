"""Stored tables: contents after each write, and read and write amplification for small batches."""

import random
import re

import pytest

from ledgerspark.plans.concurrency import committing_after
from ledgerspark.schemas import LONG, STRING, struct
from ledgerspark.sources.tables import AppendLog, KeyedTable
from tests.support import (
    Stop,
    index_by_key,
    get_executed_plan,
    settings,
    count_shuffled_rows,
    tuples,
)

NAME_AMOUNT_SCHEMA = struct(name=STRING, amount=LONG)


@pytest.fixture
def pairs(spark):
    return lambda amounts_by_name: spark.createDataFrame(
        list(amounts_by_name.items()), NAME_AMOUNT_SCHEMA
    ).coalesce(1)


def make_numbered_df(spark, num_rows, amount):
    return spark.range(num_rows).selectExpr(
        "string(id) AS name", f"{amount}L AS amount"
    )


def test_keyed_table_tracks_upserts_and_deletes_across_compactions(
    spark, tmp_path, pairs
):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            NAME_AMOUNT_SCHEMA,
            ["name"],
            lambda: pairs({"a": 1, None: 1}),
            max_change_sets=2,
        )

    table, expected, rng = open_table(), {"a": 1, None: 1, "b": 1}, random.Random(3)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        first_snapshot = table.latest().merge(pairs({"b": 1}))
    history = [None]
    for step in range(7):
        history.append(dict(expected))
        changes = dict.fromkeys(rng.sample([None, *"abcdefg"], 3), step)
        if step % 3:
            table.latest().merge(pairs(changes))
            expected |= changes
        else:
            table.latest().delete(pairs(changes))
            expected = {
                name: amount for name, amount in expected.items() if name not in changes
            }
        assert index_by_key(open_table().read(), "name", "amount") == expected
        assert all(
            len(change_sets) <= 2 for change_sets in table.latest().change_sets.values()
        )
    assert (
        index_by_key(
            table.latest().rows_of(pairs(dict.fromkeys([None, *"abcdefgz"]))),
            "name",
            "amount",
        )
        == expected
    )
    for version in (6, 7):
        old_rows, new_rows = (
            index_by_key(df, "name", "amount")
            for df in table.latest().changed_since(version)
        )
        assert old_rows.items() <= history[version].items()
        assert dict(history[version].items() - old_rows.items()) | new_rows == expected
    assert table.latest().changed_since(0) is None
    assert index_by_key(first_snapshot.rows(), "name", "amount") == {
        "a": 1,
        None: 1,
        "b": 1,
    }


def test_emptied_bucket_stays_empty_after_compaction(spark, tmp_path, pairs):
    table = KeyedTable(
        spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"], max_change_sets=1
    )
    table.latest().merge(pairs({"a": 1})).merge(pairs({"a": 2})).delete(
        pairs({"a": None})
    )
    assert not table.latest().change_sets and table.read().isEmpty()


def test_small_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path, pairs):
    table = KeyedTable(
        spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"], max_change_sets=1
    )
    snapshot = (
        table.latest()
        .replace(make_numbered_df(spark, 20_000, 1))
        .merge(make_numbered_df(spark, 10_000, 2))
    )
    batch_df = pairs({"77": 3})
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        matched_df = snapshot.rows_of(batch_df)
        assert matched_df.collect() == [("77", 2)]
        scans = re.findall("FileScan .*", get_executed_plan(matched_df))
    assert len(scans) == 2 and all(
        re.search(r"PartitionFilters: \[[^]]*bucket.*EqualTo\(name,77\)", scan)
        for scan in scans
    )
    assert count_shuffled_rows(matched_df) < 10

    (bucket,) = {re.search(r"bucket=\d+", path)[0] for path in matched_df.inputFiles()}
    assert tuples(snapshot.merge(batch_df).rows().groupBy("amount").count()) == [
        (1, 10_000),
        (2, 9_999),
        (3, 1),
    ]
    assert [path.parts[-3:-1] for path in tmp_path.glob("version=*3/*/*/*/part-*")] == [
        ("whole=true", bucket)
    ]


def test_larger_batch_lookup_does_not_shuffle_full_table(spark, tmp_path):
    snapshot = (
        KeyedTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"])
        .latest()
        .replace(make_numbered_df(spark, 300_000, 1))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = snapshot.merge(make_numbered_df(spark, 100_000, 2)).rows_of(
            make_numbered_df(spark, 1000, 0)
        )
        assert sorted(matched_df.collect()) == sorted((str(n), 2) for n in range(1000))
    assert count_shuffled_rows(matched_df) < 10_000


def test_large_batch_keys_are_not_broadcast(spark, tmp_path):
    batch_df = make_numbered_df(spark, 60_000, 2)
    snapshot = (
        KeyedTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"])
        .latest()
        .replace(make_numbered_df(spark, 55_000, 1))
    )
    cases = [
        (snapshot.rows_of(batch_df), 55_000),
        (snapshot.absent(batch_df), 10_000),
        (snapshot.merge(batch_df).rows(), 120_000),
    ]
    for df, expected in cases:
        total_df = df.selectExpr("sum(amount)")
        assert total_df.collect() == [(expected,)]
        assert "BroadcastExchange" not in get_executed_plan(total_df)


def test_reading_table_with_few_changes_avoids_full_shuffle(spark, tmp_path, pairs):
    snapshot = (
        KeyedTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"])
        .latest()
        .replace(make_numbered_df(spark, 5000, 1))
    )
    total_df = snapshot.merge(pairs({"77": 3})).rows().selectExpr("sum(amount)")
    assert total_df.collect() == [(5002,)]
    assert count_shuffled_rows(total_df) < 100


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"])
    table.latest().replace(pairs({"a": 1}))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS name", "if(id = 7, raise_error('lost task'), id) AS amount"
    )
    with pytest.raises(Exception, match="lost task"):
        table.latest().replace(failing_df)
    assert tuples(table.read()) == [("a", 1)]


def test_write_is_not_committed_when_its_dependency_fails(spark, tmp_path, pairs):
    def fail():
        raise Stop("stopped on purpose")

    table = KeyedTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"])
    with pytest.raises(Stop), committing_after(spark, fail):
        table.latest().replace(pairs({"a": 1}))
    assert any(tmp_path.rglob("part-*")) and table.read().isEmpty()


def test_concurrent_write_from_stale_snapshot_is_rejected(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"])
    first_snapshot = table.latest()
    second_snapshot = table.latest()
    first_snapshot.merge(pairs({"a": 1}))
    with pytest.raises(FileExistsError):
        second_snapshot.merge(pairs({"b": 2}))
    assert tuples(table.read()) == [("a", 1)]


def test_append_new_skips_existing_keys(spark, tmp_path, pairs):
    table = KeyedTable(
        spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"], lambda: pairs({"given": 0})
    )
    for batch in ({"given": 1, "a": 1}, {}, {"given": 2, "a": 2, "b": 2}):
        table.append_new(pairs(batch))
    assert index_by_key(table.read(), "name", "amount") == {"given": 0, "a": 1, "b": 2}


def test_log_append_is_idempotent_per_batch(spark, tmp_path, pairs):
    log = AppendLog(spark, str(tmp_path / "log"), NAME_AMOUNT_SCHEMA)
    assert log.read().isEmpty()
    log.append(pairs({"a": 1}), "first")
    log.append(pairs({"replayed": 1}), "first")
    assert tuples(log.read()) == [("a", 1)]
