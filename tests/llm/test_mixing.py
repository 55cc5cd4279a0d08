"""Tests for source mixing by Poisson replication."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ledgerspark.llm import queries
from ledgerspark.llm.mixing import mix_sources, build_poisson_cdf
from tests.llm.support import runs_python, table, with_placeholder_columns
from tests.support import settings, tuples

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


@pytest.mark.parametrize("rate", [0.01, 0.7, 3, 45.5, 800, 50_000])
def test_cdf_table_matches_poisson_distribution(rate):
    min_count, cdf = build_poisson_cdf(rate).values()
    expected = 0.0
    for count, probability in enumerate(cdf, min_count):
        expected += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        assert probability == pytest.approx(expected, abs=1e-8)


def test_source_character_counts_match_weights(spark):
    doc_specs = (
        [("hot", 30)] * 12_000
        + [("short", 3)] * 3000
        + [("other", 10)] * 3000
        + [(None, 10)] * 3000
    )
    rows = [(n, source, "x" * length) for n, (source, length) in enumerate(doc_specs)]
    mixed = mix_sources(
        table(spark, rows, DOCUMENTS_SCHEMA),
        {"hot": 1, "short": 2, "absent": 9},
        rest_weight=1,
        scale=2,
    )
    sizes = dict(mixed.groupBy("source").agg(F.sum(F.length("text"))).collect())
    total = 2 * sum(length for _, length in doc_specs)
    assert sizes == pytest.approx(
        {"hot": total / 4, "short": total / 2, "other": total / 8, None: total / 8},
        rel=0.04,
    )


def test_copies_are_poisson_distributed_and_randomly_ordered(spark):
    documents = table(spark, [(n, "a", "x") for n in range(20_000)], DOCUMENTS_SCHEMA)
    mixed = mix_sources(documents, {"a": 1}, scale=1.5).collect()
    copy_counts = Counter(row.doc_id for row in mixed)
    frequencies = Counter(copy_counts[n] for n in range(20_000))
    for count in range(5):
        assert frequencies[count] / 20_000 == pytest.approx(
            1.5**count / math.factorial(count) / math.e**1.5, abs=0.01
        )
    assert {(row.doc_id, row["copy"]) for row in mixed} == {
        (n, c) for n in copy_counts for c in range(copy_counts[n])
    }
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    ascending_pairs = sum(
        row.doc_id < next_row.doc_id for row, next_row in zip(mixed, mixed[1:])
    )
    assert ascending_pairs == pytest.approx(len(mixed) / 2, rel=0.03)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rows = [(n, f"s{n % 3}", "x" * (n % 7)) for n in range(300)]

    def collect_mix(partitions, seed):
        return mix_sources(
            table(spark, rows, DOCUMENTS_SCHEMA, partitions),
            {"s0": 1, "s1": 3},
            seed=seed,
        ).collect()

    assert collect_mix(1, 0) == collect_mix(7, 0) != collect_mix(7, 1)
    assert {row.source for row in collect_mix(2, 0)} == {"s0", "s1"}


def test_small_source_can_be_upsampled_thousands_of_times(spark):
    documents = table(
        spark, [(1, "tiny", "x"), (2, "long", "y" * 100_000)], DOCUMENTS_SCHEMA
    )
    copies = tuples(
        mix_sources(documents, {"tiny": 1, "long": 1}).where("doc_id = 1"), "copy"
    )
    assert len(copies) == pytest.approx(50_000, rel=0.02)
    assert copies == [(n,) for n in range(len(copies))]


def test_rows_with_null_ids_are_sampled_independently(spark):
    mixed = mix_sources(
        table(spark, [(None, "a", f"text {n}") for n in range(4000)], DOCUMENTS_SCHEMA),
        {"a": 1},
        scale=0.5,
    )
    keys = tuples(mixed, "shuffle_key")
    assert len(set(keys)) == len(keys) == pytest.approx(2000, rel=0.08)


def test_skewed_id_is_split_across_partitions(spark):
    documents = spark.range(6000, numPartitions=12).selectExpr(
        "7L AS doc_id", "'a' AS source", "'x' AS text"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        mixed = mix_sources(documents, {"a": 1}, scale=4)
        partition_sizes = Counter(
            row.task for row in mixed.withColumn("task", spark_partition_id()).collect()
        )
    assert partition_sizes.total() % 6000 == 0 and max(partition_sizes.values()) <= 2000


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a", "text"),
        (1, "a", "text"),
        (2, "a", None),
        (3, "a", ""),
        (None, "a", "text"),
        (4, "void", None),
    ]
    documents = with_placeholder_columns(
        table(spark, rows, DOCUMENTS_SCHEMA),
        "copy",
        "Shuffle_Key",
        "row",
        "draw",
        "a.b",
    )
    mixed = mix_sources(documents, {"a": 1, "void": 1}, scale=30)
    assert mixed.columns == [
        "doc_id",
        "source",
        "text",
        "row",
        "draw",
        "a.b",
        "copy",
        "shuffle_key",
    ]
    assert tuples(mixed.where("copy = 0"), "doc_id", "row") == [
        (n, "row") for n in (None, 1, 1, 2, 3)
    ]
    assert mix_sources(documents.limit(0), {"a": 1}).isEmpty()


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": -1}, {"a": math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(table(spark, [], DOCUMENTS_SCHEMA), weights)


def test_query_mixes_sample_data_without_python_udfs(spark, data_dir):
    mixed = queries.source_mix(spark, data_dir)
    sizes = dict(mixed.groupBy("source").agg(F.sum(F.length("text"))).collect())
    assert sizes["src0"] / sum(sizes.values()) == pytest.approx(0.2, abs=0.06)
    assert not runs_python(mixed)
