"""Tests for stored tables, topics, scratch storage and file import/export."""

import csv
from collections import Counter
from datetime import UTC
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from ledgerspark.ml.examples import validate_csv_records
from ledgerspark.sources import files, topics
from ledgerspark.sources.scratch import materialize, new_shared_folder, scratch_scope
from tests.rows import make_ledger_row, minute
from tests.support import tuples


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert (
        not scratch_file.exists()
        and Path(spark.conf.get("spark.checkpoint.dir")).exists()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder(cluster_spark, "scratch")


def test_kafka_row_round_trip_preserves_records(spark):
    def through_kafka(records, offset):
        kafka_df = topics.to_kafka_rows(records.withColumn("record_id", lit("a")))
        metadata = {
            "partition": 2,
            "offset": offset,
            "timestamp": minute(offset).replace(tzinfo=UTC),
        }
        return topics.from_kafka_rows(
            kafka_df.withColumns({name: lit(value) for name, value in metadata.items()})
        )

    received_df = through_kafka(
        spark.sql("""SELECT 7L AS mailbox_id, '{"id": "é"}' AS doc"""), offset=5
    )
    assert tuples(received_df) == [(5, 2, minute(5), 7, '{"id": "é"}')]
    assert tuples(through_kafka(received_df, offset=9)) == tuples(received_df)


def test_kafka_publish_new_skips_already_published_records(spark, tmp_path):
    topic = topics.KafkaTopic(spark, str(tmp_path), "transactions", {})
    published = []
    with mock.patch.object(
        topic, "publish", lambda records, _: published.append(tuples(records))
    ):
        for num_records in (1, 3):
            topic.publish_new(
                spark.range(num_records).selectExpr("string(id) AS record_id"), "manual"
            )
    assert published == [[("0",)], [("1",), ("2",)]]


def test_training_files_are_lossless_standard_csv(site, spark, tmp_path):
    texts = [
        *(
            "",
            " ",
            " padded ",
            "a,b",
            '"',
            '""',
            'say "hi"',
            '"quoted"',
            "back\\",
            '\\"',
            "#comment",
            "null",
        ),
        *(
            "line\nfeed",
            "return\ronly",
            "both\r\nends",
            "ends\r",
            "\n",
            "é🌮",
            "﻿mark",
            "nul\x00",
            "\x00",
            "\t",
        ),
        *("description", "x" * 100_000),
    ]
    site.add(
        ledger=[
            make_ledger_row(str(i), description=text, category="Food")
            for i, text in enumerate(texts * 2)
        ]
    )
    output_dir = tmp_path / "csv"
    expected = Counter((text, "Food") for text in texts * 2)
    files.write_training_csv(site.read("ledger"), str(output_dir))
    assert Counter(tuples(files.read_training_csv(spark, str(output_dir)))) == expected

    record_counts = Counter()
    part_files = list(output_dir.glob("*.csv"))
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == ["description", "category"]
        record_counts.update(map(tuple, rows))
    assert len(part_files) > 1 and record_counts == expected


def test_csv_records_are_parsed_and_assigned_validation_status(spark, tmp_path):
    (tmp_path / "names.csv").write_bytes(
        b'description,category\r\n"a,""b""",Food\r\nalone\r\nx,y,z\r\n'
    )
    (tmp_path / "numbers.csv").write_bytes(
        b'description,category_num\n"two\nlines",8\n,0\n'
    )
    validated_df = validate_csv_records(files.read_csv_records(spark, str(tmp_path)))
    assert [
        row[2:]
        for row in tuples(validated_df, "file", "line_number", "status", "description")
    ] == [
        *[("header", None), ("ok", 'a,"b"'), ("malformed", None), ("malformed", None)],
        *[("header", None), ("ok", "two\nlines"), ("no_description", None)],
    ]
