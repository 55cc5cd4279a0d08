"""Tests for operators that spread a skewed key or large group across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, zeroifnull

from ledgerspark.operators import joins
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.ordered import Running, Timeline, number_rows
from tests.support import index_by_key, settings, tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE skew thresholds so Spark splits partitions of these small test tables.
AQE_SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}
SALTED_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize(
    "session_settings",
    [AQE_SKEW_JOIN_CONF, SALTED_JOIN_CONF],
    ids=["adaptive", "salted"],
)
def test_lookup_join_spreads_skewed_key_across_partitions(spark, session_settings):
    size = 60_000
    skewed_df = spark.range(size, numPartitions=16).selectExpr(
        "md5(string(id)) AS text", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = skewed_df.groupBy("key").agg(count("*").alias("size"))
    with settings(spark, session_settings):
        joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        task_stats = (
            joined_df.groupBy("task")
            .agg(count("*").alias("rows"), F.max("text"), F.max("size"))
            .collect()
        )
    assert sum(task.rows for task in task_stats) == size
    assert max(task.rows for task in task_stats) < size / 10


@pytest.mark.parametrize(
    "session_settings",
    [AQE_SKEW_JOIN_CONF, SALTED_JOIN_CONF],
    ids=["adaptive", "salted"],
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, session_settings, how):
    df = spark.range(40).selectExpr("id", "nullif(id % 5, 4) AS key")
    lookup_df = spark.sql("VALUES (0, 'a'), (2, 'b'), (NULL, 'c') AS lookup(key, name)")
    with settings(spark, session_settings):
        assert tuples(joins.lookup_join(df, lookup_df, ["key"], how)) == tuples(
            df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize("size", [0, 3, joins.MAX_IN_LIST_KEYS + 1, 5000])
def test_key_prefilter_keeps_all_matches_with_few_false_positives(spark, size):
    df = spark.range(100_000).selectExpr(
        "id", "md5(string(nullif(id, 1))) AS name", "id % 7 AS kind"
    )
    filtered_ids = tuples(
        df.where(joins.build_key_prefilter(df.where(col("id") < size).drop("id"))), "id"
    )
    assert (
        filtered_ids[:size] == [(n,) for n in range(size)]
        and len(filtered_ids) <= size + 200
    )


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_row_numbers_are_contiguous_across_slices(spark, size):
    numbered_df, total = number_rows(
        spark.range(size), [desc("id")], "number", slices=7
    )
    assert total == size
    assert index_by_key(numbered_df, "id", "number") == {
        n: size - 1 - n for n in range(size)
    }


def test_running_aggregates_across_slices_match_window_functions(spark):
    df = spark.range(600).selectExpr(
        "if(id % 2 = 0, 20, id % 41) AS key",
        "id AS at",
        "if(id % 100 < 60, NULL, hash(id) % 50) AS value",
    )
    frames = {
        (False, True): (Window.unboundedPreceding, 0),
        (False, False): (Window.unboundedPreceding, -1),
        (True, True): (0, Window.unboundedFollowing),
        (True, False): (1, Window.unboundedFollowing),
    }
    measures, window_exprs = {}, {}
    for aggregate in (F.sum, F.min, F.max):
        for (backwards, inclusive), frame in frames.items():
            name = f"{aggregate.__name__}_{backwards}_{inclusive}"
            measures[name] = Running(aggregate, col("value"), backwards, inclusive)
            window_expr = aggregate("value").over(
                Window.partitionBy("key").orderBy("at").rowsBetween(*frame)
            )
            window_exprs[name] = (
                zeroifnull(window_expr) if aggregate is F.sum else window_expr
            )
    timeline = Timeline.of(df, ["key"], ["at"], slices=16)
    assert timeline.sliced.where("key = 20").select("_slice").distinct().count() >= 8
    columns = [*df.columns, *measures]
    assert tuples(timeline.with_running(**measures).rows(), *columns) == tuples(
        df.withColumns(window_exprs), *columns
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(1000), 500)
    chain = nodes[:250]
    star = nodes[250:400]
    random_graph_nodes = nodes[400:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges += [rng.sample(random_graph_nodes, 2) for _ in range(70)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node int, parent int"
    )
    expected = {node: min(component) for node, component in components.items()}
    assert index_by_key(connected_components(edges_df), "node", "component") == expected
