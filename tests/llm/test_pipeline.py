"""Test the pipeline from raw documents to a tokenised mix. The injected texts and credentials are synthetic."""

import os
import subprocess
import sys
from pathlib import Path

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from ledgerspark.llm.queries import read_table
from ledgerspark.sources.scratch import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, table, with_placeholder_columns, words
from tests.support import index_by_key, tuples

BARE_EXECUTOR_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from corpus_pipeline import run
from ledgerspark.llm import queries
from ledgerspark.session import get_session

settings = {"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": "."}
spark = get_session(settings=settings)
for query in run, queries.embedding_classes, queries.top_inner_products:
    assert query(spark, sys.argv[2]).collect()
assert queries.chat_digests(queries.read_table(spark, sys.argv[2], "conversations")).collect()
"""


def test_each_stage_applies_its_transformation(spark, data_dir):
    sample = read_table(spark, data_dir, "documents")
    original = (
        sample.where("lang = 'en' AND n_chars > 3000 AND text NOT LIKE '%token%'")
        .orderBy("doc_id")
        .first()
    )
    secret_text = (
        "This is the thing that is in the note, and password: madeup123 is in it."
    )
    injected_rows = [
        (-1, original.text + " the end", None, "src0", 1),
        (-2, secret_text, "en", None, len(secret_text)),
        (-3, None),
        (-4, "1 2 3", "en"),
    ]
    docs = sample.union(table(spark, injected_rows, DOCUMENTS_SCHEMA))
    results = []
    for _, stage in STAGES:
        docs = materialize(
            stage(
                spark,
                with_placeholder_columns(docs, "score", "secrets", "copy", "token_ids"),
                data_dir,
            )
        )
        results.append(docs)
    assert all(tuple(result.columns) == DOCUMENT_COLUMNS for result in results[:-1])

    identified, deduplicated, redacted = (
        index_by_key(result, "doc_id") for result in results[:3]
    )
    assert {-1, -2} == {doc_id for doc_id in identified if doc_id < 0} and len(
        identified
    ) > 0.99 * sample.count()
    assert identified[-1]["lang"] == "en"
    assert -1 in deduplicated and original.doc_id not in deduplicated
    assert (
        len({row["text"] for row in deduplicated.values()})
        == len(deduplicated)
        == len(redacted)
    )
    assert (
        redacted[-2]["text"] == secret_text.replace("madeup123", "[REDACTED]")
        and redacted[-2]["n_chars"] == len(secret_text) + 1
    )
    assert all(
        row == deduplicated[doc_id]
        for doc_id, row in redacted.items()
        if "[REDACTED]" not in row["text"]
    )

    mixed, encoded = results[3:]
    assert mixed.where("source = 'src0'").count() > 2 * sum(
        row["source"] == "src0" for row in redacted.values()
    )
    assert tuples(encoded.where("round_trip AND n_tokens > 0"), "doc_id") == tuples(
        mixed, "doc_id"
    )


def test_each_stage_handles_edge_case_rows(spark, data_dir):
    long_text = " ".join(words(100_000, 0))
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "Same text"),
        (None, "same text"),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    identified, deduplicated, redacted, mixed, encoded = (
        stage(spark, table(spark, rows, DOCUMENTS_SCHEMA), data_dir)
        for _, stage in STAGES
    )
    assert [n for n, in tuples(identified, "doc_id")] == [None, 1, 1, 2, 5]
    assert [n for n, in tuples(deduplicated, "doc_id")] == [None, 1, 1, 3, 4, 5]
    assert tuples(redacted) == tuples(table(spark, rows, DOCUMENTS_SCHEMA))
    assert set() < set(tuples(mixed, "doc_id", "text")) <= set(rows)
    assert [
        n for n, in tuples(encoded.where("round_trip AND n_tokens > 0"), "doc_id")
    ] == [None, 1, 1, 2, 5]
    assert [
        n for n, in tuples(encoded.where("round_trip AND n_tokens = 0"), "doc_id")
    ] == [3, 4]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run(spark, str(tmp_path)).isEmpty()


def test_runs_without_package_installed_on_executors(data_dir, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    args = [str(Path(__file__).parents[2]), str(Path(data_dir).resolve())]
    subprocess.run(
        [sys.executable, "-c", BARE_EXECUTOR_SCRIPT, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=600,
    )
