"""Tests for importing hand-labelled CSV files. All malformed input is synthetic."""

import random

from ledgerspark.ml.scoring import with_predictions
from ledgerspark.plans import training
from ledgerspark.sources.files import read_csv_records
from tests.support import index_by_key, settings, tuples


def find_record_end(text: str, pos: int) -> int | None:
    """Scan fields from ``pos`` and return the record's end index, or None if a quoted field is malformed."""
    while True:
        if text.startswith('"', pos):
            pos += 1
            while (pos := text.find('"', pos) + 1) and text.startswith('"', pos):
                pos += 1
            if not pos or not text.startswith((",", "\n", "\r\n"), pos):
                return None
        while text[pos] not in ",\n":
            pos += 1
        if text[pos] == "\n":
            return pos
        pos += 1


def records(text: str):
    start = 0
    while start < len(text):
        end = find_record_end(text, start) or text.index("\n", start)
        yield text.count("\n", 0, start) + 1, text[start:end].removesuffix("\r")
        start = end + 1


def test_split_read_matches_sequential_parsing(spark, tmp_path):
    rng = random.Random(4)
    fragments = ['"', '"', '""', ",", ',"', '",', "\n", "\n", "\r\n", "a", "é b", "\r"]
    texts = [
        "".join(rng.choices(fragments, k=size)) + "\n" for size in (0, 40, 900, 6000)
    ] + ['",x\n' * 301]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, split_conf):
        actual = tuples(read_csv_records(spark, str(tmp_path)))
    expected = [
        (f"{i}.csv", *record)
        for i, text in enumerate(texts)
        for record in records(text)
    ]
    assert [(path.rpartition("/")[2], *record) for path, *record in actual] == expected


def test_unclosed_quote_quarantines_one_record_and_imports_accumulate(site, tmp_path):
    def import_csv(folder, content):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "labels.csv").write_bytes(content)
        version = training.import_and_train(site.workspace, str(tmp_path / folder))
        return (
            index_by_key(
                training.read_labelled_examples(site.workspace),
                "line_id",
                "description",
            ),
            version,
        )

    first_csv = (
        b'description,category\r\n"never closed,Food\r\n'
        + b"cafe,Food\r\n" * 1000
        + b"alone\r\nx,y,z\r\n"
    )
    first_examples, _ = import_csv("monday", first_csv)
    all_examples, version = import_csv(
        "tuesday", b'description,category_num\n"grand\n""hotel""",8\n,0\ncafe,Food'
    )
    assert list(first_examples.values()) == ["cafe"] * 1000
    assert sorted(
        text for _, text in all_examples.items() - first_examples.items()
    ) == ["cafe", 'grand\n"hotel"']
    assert import_csv("monday", first_csv)[0] == all_examples

    workspace = site.workspace
    quarantined = tuples(
        workspace.quarantine("csv_files").read(), "line_number", "status"
    )
    assert quarantined == [
        (2, "malformed"),
        (4, "no_description"),
        (1003, "malformed"),
        (1004, "malformed"),
    ]
    predictions_df = with_predictions(
        workspace.imported_records.read().where("status = 'ok'"),
        workspace.models.weights(version),
    )
    assert set(tuples(predictions_df, "import_number", "predicted")) == {
        (1, "Food"),
        (2, "Food"),
        (2, "Travel"),
    }
