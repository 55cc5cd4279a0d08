"""Test language identification accuracy on held-out texts. The toy languages here are synthetic."""

import random
import zlib

import numpy as np
import pytest

from ledgerspark.llm import queries
from ledgerspark.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.support import DOCUMENTS_SCHEMA, table, with_placeholder_columns
from tests.support import index_by_key, tuples

# Languages in the same family differ by only one syllable.
SYLLABLES = {
    **{
        language: ["la", "mi", "co", "ten", syllable]
        for language, syllable in {"es": "ño", "pt": "ão", "it": "zzi"}.items()
    },
    **{
        language: ["sk", "rum", "hed", "bor", syllable]
        for language, syllable in {"da": "øj", "sv": "öx"}.items()
    },
    "el": ["κα", "λο", "μυ", "θε"],
}


def generate_documents(count, seed):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1, 2, 1, 1], k=count)
    return [
        (
            n,
            " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(10)),
            language,
        )
        for n, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "de"),
        (None, "12 34", "de"),
        (None, "la mi", None),
        *[(0, "lamiño coño", "es")] * 500,
    ]
    return train_language_model(
        table(spark, generate_documents(900, 1) + edge_cases, DOCUMENTS_SCHEMA),
        sample_size=50,
    )


def test_one_vs_one_classifiers_distinguish_related_languages(spark, model):
    assert model.families == [["da", "sv"], ["el"], ["es", "it", "pt"]]
    assert model.weights.shape[1] == 3 + 1 + 3
    predictions = identify_languages(
        table(spark, generate_documents(500, 2), DOCUMENTS_SCHEMA), model
    ).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.98 * len(
        predictions
    )
    assert all(0 < row.score <= 1 for row in predictions)


def test_training_is_independent_of_row_order_and_partitioning(spark):
    rows = generate_documents(300, 3)
    model_a, model_b = (
        train_language_model(
            table(spark, rows[::step], DOCUMENTS_SCHEMA, 4 + 3 * step), 20
        )
        for step in (1, -1)
    )
    assert np.array_equal(model_a.weights, model_b.weights)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    mixed_language_text = "lamiño " * 2000 + "καλομυ θελο " * 60_000
    rows = [
        (None, None),
        (1, ""),
        (2, "12 ?! 😀"),
        (3, "ΚΑΛΟ"),
        (3, "ΚΑΛΟ"),
        (4, mixed_language_text, "es"),
    ]
    documents = with_placeholder_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "score", "lang_pred"
    )
    predictions = tuples(
        identify_languages(documents, model), "doc_id", "lang_pred", "score"
    )
    assert predictions[:3] == [(None, "und", 0), (1, "und", 0), (2, "und", 0)]
    assert [row[:2] for row in predictions[3:]] == [(3, "el"), (3, "el"), (4, "el")]
    assert identify_languages(documents.limit(0), model).isEmpty()


def test_predict_handles_empty_model_single_language_and_ties(spark, model):
    assert train_language_model(table(spark, [], DOCUMENTS_SCHEMA)).predict("word") == (
        "und",
        0,
    )
    assert train_language_model(
        table(spark, [(1, "word", "en")], DOCUMENTS_SCHEMA)
    ).predict("other") == ("en", 1)
    assert LanguageModel(model.families, 0 * model.weights).predict("word") == (
        "da",
        pytest.approx(1 / 6),
    )


def test_query_is_accurate_on_held_out_sample_data(spark, data_dir):
    labels = index_by_key(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "lang"
    )
    predictions = queries.document_languages(spark, data_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in predictions) == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
