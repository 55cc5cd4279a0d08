"""Language identification by hierarchical classification.

Linear support vector machines (SVMs) over hashed byte n-grams first select a language *family* using
one-vs-rest classification. Within that family, one-vs-one classifiers vote on the language, so each can
focus on the features that separate two closely related languages. Each classifier is trained in its own
task, and prediction is a single pass over the full texts with no shuffle.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_distinct, inline, xxhash64

from ledgerspark.llm.arrays import limit_arrow_batch_size
from ledgerspark.llm.columns import nested_literal
from ledgerspark.sources.scratch import materialize

UNDETERMINED = "und"
# Closely related languages, by ISO 639-1 code. Any unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}
# Limits the broadcast model to 128 MB.
MAX_CLASSIFIERS = 512

_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_BATCH_SIZE = 2**18
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# A margin of 1, the training target for every example, corresponds to odds of about 400 to 1.
_LOG_ODDS_PER_MARGIN = 6.0
_PENALTY, _MAX_EPOCHS, _TOLERANCE = 1.0, 50, 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, and ``weights`` with one column per family, then one per within-family pair."""

    families: list[list[str]]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language and a confidence score from 0 to 1."""
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        features, values = _ngram_vector(text)
        margins = (values @ self.weights.take(features, axis=0)).tolist()
        family_margins = margins[: len(self.families)]
        max_margin = max(family_margins)
        family_index = family_margins.index(max_margin)
        family_score = 1 / sum(
            math.exp(_LOG_ODDS_PER_MARGIN * (margin - max_margin) / 2)
            for margin in family_margins
        )

        pair_offset = len(self.families) + sum(
            math.comb(len(family), 2) for family in self.families[:family_index]
        )
        pair_margins: dict[str, list[float]] = {
            lang: [] for lang in self.families[family_index]
        }
        for (positive, negative), margin in zip(
            combinations(pair_margins, 2), margins[pair_offset:]
        ):
            pair_margins[positive].append(margin)
            pair_margins[negative].append(-margin)
        best_lang = max(
            pair_margins,
            key=lambda lang: (
                sum(m > 0 for m in pair_margins[lang]),
                sum(pair_margins[lang]),
            ),
        )
        return best_lang, family_score / (
            1
            + sum(math.exp(-_LOG_ODDS_PER_MARGIN * m) for m in pair_margins[best_lang])
        )


def train_language_model(
    labelled_df: DataFrame,
    sample_size: int = 1000,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on up to ``sample_size`` full texts for each ``lang`` in ``labelled_df``.

    Sampling uses a hash of ``text``, so it is independent of row order and partitioning, and duplicate
    texts count once. Rows with a null lang, a null text or a text without letters are ignored. If no
    rows remain, the model has no languages.
    """
    sample_df = materialize(
        _vectorize_texts(_sample_per_language(labelled_df, sample_size))
    )
    languages = sorted(
        row.lang
        for row in sample_df.select("lang").distinct().take(MAX_CLASSIFIERS + 1)
    )
    family_by_lang = {
        lang: (name,) for name, members in families.items() for lang in members
    }
    by_family: dict[object, list[str]] = {}
    for lang in languages:
        by_family.setdefault(family_by_lang.get(lang, lang), []).append(lang)
    class_splits = [
        (members, [lang for lang in languages if lang not in members])
        for members in by_family.values()
    ]
    class_splits += [
        ([pos], [neg])
        for members in by_family.values()
        for pos, neg in combinations(members, 2)
    ]
    if len(class_splits) > MAX_CLASSIFIERS:
        raise ValueError(f"these languages need more than {MAX_CLASSIFIERS} machines")

    # The languages in each class (positive or negative) share sample_size rows, which bounds each training task.
    assignments: dict[str, list[dict]] = {lang: [] for lang in languages}
    for classifier_id, class_split in enumerate(class_splits):
        for sign, class_langs in zip((1, -1), class_split):
            for lang in class_langs:
                assignments[lang].append(
                    {
                        "machine": classifier_id,
                        "sign": sign,
                        "quota": math.ceil(sample_size / len(class_langs)),
                    }
                )
    assignment_map = nested_literal(
        assignments, "map<string, array<struct<machine: int, sign: int, quota: int>>>"
    )
    fitted_df = (
        sample_df.select("*", inline(assignment_map[col("lang")]))
        .where("place <= quota")
        .groupBy("machine")
        .applyInArrow(_fit_linear_svm, "machine int, weights binary")
    )
    weights = np.zeros((_NUM_FEATURES, len(class_splits)), np.float32)
    for classifier_id, weight_bytes in fitted_df.collect():
        weights[:, classifier_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(list(by_family.values()), weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text`` only, and a confidence ``score`` from 0 to 1.

    The score increases with the family and pairwise margins; it is not a calibrated probability. A text
    that is null or has no letters gets "und" and 0, as does every text if the model has no languages. Ties
    go to the language that sorts first. All rows are kept, including duplicates, and empty input produces
    an empty result. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    limit_arrow_batch_size(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.families, model.weights)
    )

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(*broadcast_model.value)
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [local_model.predict(text.as_py()) for text in texts], result_type
            )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    predictions_df = documents.withColumn(
        "score", predict.asNondeterministic()(col("text").cast("string"))
    )
    return predictions_df.withColumns(
        {"lang_pred": col("score.lang_pred"), "score": col("score.score")}
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return each language's lowest-hash distinct texts, enough to cover ``sample_size``, ranked by 1-based ``place``."""
    valid_df = (
        labelled_df.select(
            col("lang").cast("string").alias("lang"),
            col("text").cast("string").alias("text"),
        )
        .where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("draw", xxhash64("text"))
    )
    # Hashes are uniform, so the counts give a cutoff for about twice the sample size. Only those texts are shuffled.
    counts = (
        valid_df.groupBy("lang").agg(count_distinct("draw")).take(MAX_CLASSIFIERS + 1)
    )
    fractions = {lang: (2 * sample_size + 50) / count for lang, count in counts}
    sample_df = valid_df.where(
        col("draw") / 2.0**64 + 0.5
        <= nested_literal(fractions, "map<string, double>")[col("lang")]
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sample_df.dropDuplicates(["lang", "draw"]).select(
        "lang", "text", row_number.alias("place")
    )


def _vectorize_texts(sample_df: DataFrame) -> DataFrame:
    """Replace each text with its feature vector, whose size is bounded regardless of text length."""

    @arrow_udf("features binary, values binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = (_ngram_vector(text.as_py()) for text in texts)
        packed = [
            (features.astype(np.uint16).tobytes(), values.tobytes())
            for features, values in vectors
        ]
        return pa.array(
            packed, pa.struct({"features": pa.binary(), "values": pa.binary()})
        )

    return sample_df.select("lang", "place", vectorize("text").alias("vector")).select(
        "lang", "place", "vector.*"
    )


def _ngram_vector(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector of the square roots of the relative frequencies of hashed byte 1- to 4-grams.

    Case, digits and ASCII punctuation carry little information about the language and are ignored.
    """
    normalized = (
        b" "
        + b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())
        + b"   "
    )
    ngrams = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=1)
    counts = None
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        hashes = (
            ngrams[start : start + _NGRAM_BATCH_SIZE].copy() & _NGRAM_MASKS
        ) * np.uint32(2654435761)
        batch_counts = np.bincount(
            hashes.ravel() >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES
        )
        counts = batch_counts if counts is None else counts + batch_counts
    features = np.flatnonzero(counts > 0)
    return features, np.sqrt(
        counts[features] / (len(_NGRAM_MASKS) * len(ngrams)), dtype=np.float32
    )


def _fit_linear_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss.

    Uses the solver from Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    """
    examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    vectors = [
        (
            np.frombuffer(features.as_buffer(), np.uint16).astype(np.intp),
            np.frombuffer(values.as_buffer(), np.float32),
        )
        for features, values in zip(examples["features"], examples["values"])
    ]
    labels = examples["sign"].to_pylist()
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(labels)
    ridge = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(labels)).tolist():
            features, values = vectors[row]
            gradient = (
                labels[row] * float(weights[features] @ values) - 1 + ridge * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + ridge)):
                duals[row] += step
                weights[features] += step * labels[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )
