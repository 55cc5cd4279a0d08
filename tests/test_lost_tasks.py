"""Tests that results stay correct when tasks fail partway through and Spark retries them."""

from pyspark import TaskContext
from pyspark.sql.functions import count, count_distinct

from ledgerspark.operators.ordered import number_rows
from ledgerspark.plans.writer import write_messages
from ledgerspark.schemas import MESSAGE_KEY
from tests.backlog import INITIAL_LEDGER, OneByOne, random_backlog
from tests.support import index_by_key, tuples


def fail_first_task_attempts(df):
    def fail_after_first_batch(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost on purpose")

    return df.mapInArrow(fail_after_first_batch, df.schema)


def test_publish_is_exactly_once_with_unique_offsets_after_task_retry(site, spark):
    topic = site.workspace.topic("any")
    records_df = spark.range(60_000, numPartitions=3).selectExpr(
        "string(id) AS record_id"
    )
    topic.publish(fail_first_task_attempts(records_df), "batch")
    counts_df = topic.read().agg(
        count("*"), count_distinct("record_id"), count_distinct(*MESSAGE_KEY)
    )
    assert tuples(counts_df) == [(60_000, 60_000, 60_000)]


def test_number_rows_preserves_order_after_task_retry(spark):
    numbered_df, total = number_rows(
        fail_first_task_attempts(spark.range(500)), ["id"], "number", slices=4
    )
    assert total == numbered_df.where("number = id").count() == 500


def test_ledger_matches_sequential_reference_after_task_retry(site):
    messages = random_backlog(seed=13)
    site.add(ledger=INITIAL_LEDGER, classified_topic=messages)
    write_messages(
        site.workspace, fail_first_task_attempts(site.read("classified_topic"))
    )
    assert (
        index_by_key(site.workspace.read_ledger(), "id")
        == OneByOne.of(INITIAL_LEDGER, messages).rows
    )
