"""Tests for example parsing, vocabulary, dataset splits, and token-weight model training and evaluation."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest

from ledgerspark.domain import CATEGORIES, SOURCE_MAIL, SOURCE_MANUAL
from ledgerspark.ml import examples, scoring, splits, vocabulary
from ledgerspark.plans import classifier
from ledgerspark.plans import training as jobs
from ledgerspark.queries import classifier as queries
from ledgerspark.queries.common import read
from ledgerspark.queries.expected import expected_sql
from tests import plain
from tests.rows import START, make_ledger_row, weights
from tests.support import index_by_key, settings, tuples


def make_csv_lines(texts) -> list[dict]:
    return [
        {"line_id": n, "file_name": "labels.csv", "csv_text": text}
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return examples.parse_csv_examples(read(spark, data_dir, "training_lines"))


def test_load_csv_examples_reports_first_validation_error(site):
    rejects = {
        "blank": [None, ""],
        "malformed": [
            '"open,Food',
            '"a"b,Food',
            "one",
            "a,Food,",
            'a,"Food',
            '"a"",Food',
        ],
        "header": ["description,category", '"description",category_num'],
        "no_description": [",Food", '"",?'],
        "bad_label": ["a,", "a,food", "a, Food", "a,9", "a,01", "a,Food\n"],
    }
    expected = {
        text: (status, None, None, None)
        for status, texts in rejects.items()
        for text in texts
    } | {
        '"a,""b""\nc",8': ("ok", 'a,"b"\nc', "Travel", 8),
        ' 6" sub ,"Food"': ("ok", ' 6" sub ', "Food", 0),
        '"' + '""' * 50_000 + '",0': ("ok", '"' * 50_000, "Food", 0),
    }
    validated_df = jobs.load_csv_examples(
        site.add(training_lines=make_csv_lines(expected)).workspace
    )
    columns = ["csv_text", "status", "description", "category", "class_num"]
    assert {row[0]: row[1:] for row in tuples(validated_df, *columns)} == expected
    quarantined_df = site.workspace.quarantine("training_lines").read()
    assert set(
        index_by_key(quarantined_df, "line_id", "status").values()
    ) == rejects.keys() - {"header"}


def test_vocabulary_is_ordered_by_frequency_and_encodes_without_truncation(site):
    corpus = ["b b, B a", "é z", None]
    vocab_df = vocabulary.build_vocabulary(
        site.add(ledger=[make_ledger_row("k", description=t) for t in corpus]).read(
            "ledger"
        )
    )
    assert tuples(vocab_df) == [
        (0, "", 0),
        (1, "[UNK]", 0),
        (2, "b", 3),
        (3, "a", 1),
        (4, "z", 1),
        (5, "é", 1),
    ]

    expected = {
        "Z new b [UNK] z": [4, 1, 2, 1, 4],
        "?": [],
        None: None,
        "a b " * 5000: [3, 2] * 5000,
    }
    site.add(
        ledger=[
            make_ledger_row(f"n{n}", description=text)
            for n, text in enumerate(expected)
        ]
    )
    encoded_df = vocabulary.encode_sequences(
        site.read("ledger").where("id != 'k'"), vocab_df, ["id"]
    )
    assert [ids for _, ids in tuples(encoded_df)] == list(expected.values())


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_predictions_match_python_reference(site, spark, broadcast_limit):
    rng = random.Random(9)
    model = {
        (token, n): rng.choice([-3000, 0, 500, 2**30])
        for token in "abcde"
        for n in rng.sample(range(-1, 11), 5)
    }
    texts = [
        "",
        "unknown",
        "a " * 20_000,
        *(" ".join(rng.choices("aAbcdef!", k=4)) for _ in range(100)),
    ]
    site.add(
        model_weights=weights(a="Travel")
        + [
            {"published_at": START, "token": t, "class_num": n, "weight": w}
            for (t, n), w in model.items()
        ],
        ledger=[
            make_ledger_row("none"),
            *(
                make_ledger_row(str(n), description=text)
                for n, text in enumerate(texts)
            ),
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        latest_weights_df = scoring.get_latest_weights(site.read("model_weights"))
        predictions = index_by_key(
            scoring.predict(site.read("ledger"), latest_weights_df, ["id"]), "id"
        )
    assert (predictions["none"]["predicted"], predictions["none"]["confidence"]) == (
        None,
        None,
    )
    for n, text in enumerate(texts):
        row, (category, probabilities) = predictions[str(n)], plain.predict_category(
            text, model
        )
        assert row["predicted"] == category
        assert [row["confidence"], *row["probabilities"]] == pytest.approx(
            [max(probabilities), *probabilities]
        )


def test_reclassify_preserves_user_assigned_categories(site):
    rows = [
        make_ledger_row(
            "blank", description="taxi", category=" ", pipeline_source=SOURCE_MANUAL
        ),
        make_ledger_row("chosen", description="taxi", category="Food"),
        make_ledger_row(
            "empty", description="taxi", category="", pipeline_source=SOURCE_MANUAL
        ),
        make_ledger_row(
            "guessed", description="taxi", category="Food", pipeline_source=SOURCE_MAIL
        ),
        make_ledger_row(
            "mute", category="", category_ml="Travel", pipeline_source=SOURCE_MAIL
        ),
    ]
    classifier.reclassify_ledger(
        site.add(ledger=rows, model_weights=weights()).workspace
    )
    assert tuples(site.workspace.read_ledger(), "id", "category_ml", "category") == [
        ("blank", "Transportation", " "),
        ("chosen", "Transportation", "Food"),
        ("empty", "Transportation", "Transportation"),
        ("guessed", "Transportation", "Transportation"),
        ("mute", "Travel", ""),
    ]


def test_stratified_folds_are_balanced_per_class_and_overall(labelled):
    assignments = tuples(splits.stratified_folds(labelled), "class_num", "fold")
    assert len(assignments) == labelled.count()
    for classes in [range(9), *([class_num] for class_num in range(9))]:
        sizes = Counter(fold for class_num, fold in assignments if class_num in classes)
        assert (
            sizes.keys() == set(range(5))
            and max(sizes.values()) - min(sizes.values()) <= 1
        )


@pytest.mark.parametrize(
    ("size", "expected"), [(1, (0, 0, 1)), (7, (4, 1, 2)), (1000, (600, 200, 200))]
)
def test_holdout_split_has_exact_sizes(spark, size, expected):
    split_df = splits.holdout_split(spark.range(size).toDF("line_id"))
    sizes = Counter(index_by_key(split_df, "line_id", "split_name").values())
    assert (sizes["train"], sizes["validation"], sizes["test"]) == expected


@pytest.mark.parametrize("split", [splits.stratified_folds, splits.holdout_split])
def test_split_depends_on_seed_but_not_partitioning(labelled, split):
    baseline = tuples(split(labelled, seed=1))
    assert baseline == tuples(split(labelled.repartition(5, "description"), seed=1))
    assert baseline != tuples(split(labelled, seed=2))


def test_holdout_metrics_match_row_level_predictions(spark, data_dir):
    rows = queries.holdout_train_and_test(spark, data_dir).collect()
    accuracy = fmean(row.actual_category == row.predicted_category for row in rows)
    loss = fmean(-math.log(max(row.actual_probability, 1e-7)) for row in rows)
    assert accuracy > 0.65
    assert all(
        (row.test_accuracy, row.test_loss) == pytest.approx((accuracy, loss))
        for row in rows
    )


def test_model_trained_on_examples_generalizes_to_ledger(spark, data_dir):
    actual = index_by_key(
        read(spark, data_dir, "ledger").where("description IS NOT NULL"),
        "id",
        "category",
    )
    predicted = index_by_key(
        queries.train_save_predict(spark, data_dir), "id", "predicted"
    )
    assert predicted.keys() == actual.keys()
    assert (
        fmean(
            predicted[key] == category
            for key, category in actual.items()
            if category in CATEGORIES
        )
        > 0.65
    )


def test_retrained_model_fits_ledger_training_set(spark, data_dir, duck):
    rows = queries.retrain_and_publish(spark, data_dir).collect()
    assert len(rows) == len(duck.sql(expected_sql("training_set_from_ledger")))
    assert fmean(row.predicted == row.category for row in rows) > 0.85
