"""Hierarchical language identification: predict the language family, then the language within that family.

Texts are represented as hashed character n-gram profiles. Families are found by clustering the mean profile of each
language, so labels need not be real language codes. Both levels use one-vs-one voting with linear support vector
machines (SVMs), which lets the within-family classifiers focus on features that separate closely related languages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    row_number,
    xxhash64,
)

from pointframe.llm.batches import ColumnBatch, iter_text_slices, with_text_metrics
from pointframe.llm.frames import broadcast_if_small
from pointframe.llm.texts import (
    IDEOGRAPH,
    LETTER,
    TextBatch,
    class_table,
    lower_table,
    segment_ids,
)
from pointframe.runtime import materialize, repartition_across_cores, ship_package

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 12
MAX_NGRAM_LENGTH = 3
EXCERPT_CHARS = 40

_FAMILY_LEVEL = -1


def compute_ngram_profiles(texts: Sequence[str]) -> np.ndarray:
    """Return the square roots of each text's relative hashed n-gram frequencies: a unit vector, or 0 if no letters."""
    batch = TextBatch([f" {text} " for text in texts])
    n_features = 1 << FEATURE_BITS
    classes = class_table().take(batch.points)
    letters = lower_table().take(batch.points) * (
        (classes == LETTER) | (classes == IDEOGRAPH)
    )
    row_offsets = segment_ids(batch.bounds) * n_features
    counts = np.zeros(len(texts) * n_features, np.int64)
    hashes = np.uint32(0)
    for length in range(MAX_NGRAM_LENGTH):
        # Assign each n-gram to the text containing its middle character. N-grams without letters hash to feature 0.
        hashes = ((hashes ^ (hashes >> 15)) + np.roll(letters, 1 - length)) * np.uint32(
            0x9E3779B1 + 2 * length
        )
        counts += np.bincount(
            row_offsets + (hashes >> (32 - FEATURE_BITS)), minlength=len(counts)
        )
    counts = counts.reshape(len(texts), n_features).astype(np.float32)
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = 1.0, tolerance: float = 0.01
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(features.shape[1], np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    regularization = 1 / (2 * cost)
    labels = labels.tolist()
    hessian_diag = (np.einsum("ij,ij->i", features, features) + regularization).tolist()
    max_delta = math.inf
    while max_delta > tolerance:
        max_delta = 0.0
        for i in rng.permutation(len(labels)).tolist():
            gradient = (
                labels[i] * float(features[i] @ weights) - 1 + regularization * duals[i]
            )
            if delta := max(-gradient / hessian_diag[i], -duals[i]):
                duals[i] += delta
                weights += delta * labels[i] * features[i]
                max_delta = max(max_delta, abs(delta))
    return weights


def _predict_one_vs_one(
    features: np.ndarray, weights: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most votes and a confidence based on its minimum margin, which also breaks ties."""
    margins = np.full((len(features), n_classes, n_classes), np.inf)
    first, second = np.triu_indices(n_classes, 1)
    margins[:, first, second] = features @ weights.T
    margins[:, second, first] = -margins[:, first, second]
    confidence = 0.5 + 0.5 * np.tanh(2 * margins.min(axis=2))
    predictions = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
    return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Language ``families`` and the one-vs-one SVM weights for classifying ``between`` and ``within`` them."""

    families: list[list[str]]
    between: np.ndarray
    within: list[np.ndarray]

    def predict(self, texts: Sequence[str]) -> ColumnBatch:
        """Return the ``lang_pred`` and ``score`` columns described in ``with_language``."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = compute_ngram_profiles(texts)
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            family_predictions, family_confidence = _predict_one_vs_one(
                features, self.between, len(self.families)
            )
            for family_index, (family, weights) in enumerate(
                zip(self.families, self.within)
            ):
                rows = np.flatnonzero((family_predictions == family_index) & has_letter)
                predictions, confidence = _predict_one_vs_one(
                    features[rows], weights, len(family)
                )
                languages[rows], scores[rows] = (
                    np.array(family, object)[predictions],
                    family_confidence[rows] * confidence,
                )
        return {"lang_pred": languages, "score": scores}


def _sample_per_language(labelled: DataFrame, per_language: int) -> DataFrame:
    """Sample up to ``per_language`` distinct texts per language by hash and add a 1-based ``rank``."""
    valid = labelled.selectExpr("string(lang) AS lang", "string(text) AS text")
    valid = valid.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).withColumn("lot", xxhash64("text"))
    text_counts = materialize(
        valid.groupBy("lang").agg(approx_count_distinct("lot").alias("size"))
    )
    if (n_languages := text_counts.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"{n_languages} languages are more than the {MAX_LANGUAGES} that a model can hold"
        )
    is_sampled = col("lot") / 2.0**64 + 0.5 <= 1.5 * per_language / col("size")
    sampled = valid.join(broadcast(text_counts), "lang").filter(is_sampled)
    ranked = sampled.distinct().withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    )
    return materialize(
        ranked.filter(col("rank") <= per_language).select("lang", "text", "rank")
    )


def _compute_mean_profile(sample: pa.Table) -> pa.Table:
    total = sum(
        compute_ngram_profiles(texts).sum(axis=0)
        for _, texts in iter_text_slices(sample.sort_by("rank")["text"])
    )
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "profile": [total / np.linalg.norm(total).clip(1e-9)],
        }
    )


def _cluster_language_families(sample: DataFrame) -> list[list[str]]:
    """Group n languages into ceil(sqrt(n)) families using average-linkage agglomerative clustering."""
    means = sorted(
        sample.groupBy("lang")
        .applyInArrow(_compute_mean_profile, "lang string, profile array<float>")
        .collect()
    )
    families = [[lang] for lang, _ in means]
    centroids = [np.array(profile) for _, profile in means]
    while len(families) > math.ceil(math.sqrt(len(means))):
        similarities = np.triu(np.inner(centroids, centroids) + 1, 1)
        first, second = np.unravel_index(similarities.argmax(), similarities.shape)
        sizes = len(families[first]), len(families[second])
        centroids[first] = np.average(
            [centroids[first], centroids.pop(second)], axis=0, weights=sizes
        )
        families[first] = sorted(families[first] + families.pop(second))
    return families


def _train_pairwise_svm(duel: pa.Table) -> pa.Table:
    """Train the SVM for one class pair, augmenting each text with an excerpt so the margin holds for short texts."""
    duel = duel.sort_by([("lang", "ascending"), ("rank", "ascending")])
    features = np.empty((duel.num_rows, 2, 1 << FEATURE_BITS), np.float32)
    for start, texts in iter_text_slices(duel["text"]):
        excerpts = [
            text[max(len(text) - EXCERPT_CHARS, 0) // 2 :][:EXCERPT_CHARS]
            for text in texts
        ]
        features[start : start + len(texts)] = np.stack(
            [compute_ngram_profiles(texts), compute_ngram_profiles(excerpts)], axis=1
        )
    weights = fit_svm(
        features.reshape(2 * duel.num_rows, -1), duel["sign"].to_numpy().repeat(2)
    )
    return pa.table(
        {
            "level": duel["level"][:1],
            "duel": duel["duel"][:1],
            "weights": [weights.tobytes()],
        }
    )


def fit_language_model(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit a model using only the ``text`` and ``lang`` columns. Each SVM is trained in its own task.

    ``per_language`` caps the sample size: each class of an SVM gets at most roughly that many full texts, split across
    its languages. Rows with no label or no letters are skipped, and texts are deduplicated. With no usable rows,
    the model always predicts ``UNDETERMINED``. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    sample = _sample_per_language(labelled, per_language)
    families = _cluster_language_families(sample)
    classes_by_level = {
        _FAMILY_LEVEL: families,
        **{n: [[lang] for lang in family] for n, family in enumerate(families)},
    }
    assignments = [
        {
            "level": level,
            "duel": pair_id,
            "lang": lang,
            "sign": sign,
            "quota": math.ceil(per_language / len(class_langs)),
        }
        for level, classes in classes_by_level.items()
        for pair_id, class_pair in enumerate(combinations(classes, 2))
        for sign, class_langs in zip((1, -1), class_pair)
        for lang in class_langs
    ]
    weights = dict.fromkeys(classes_by_level, b"")
    if assignments:
        training_data = sample.join(
            broadcast_if_small(
                spark.createDataFrame(pa.Table.from_pylist(assignments))
            ),
            "lang",
        )
        training_data = repartition_across_cores(
            training_data.filter("rank <= quota"), "level", "duel"
        ).groupBy("level", "duel")
        classifiers = training_data.applyInArrow(
            _train_pairwise_svm, "level bigint, duel bigint, weights binary"
        )
        for level, _, weight_bytes in sorted(classifiers.collect()):
            weights[level] += weight_bytes
    between, *within = (
        np.frombuffer(weight_bytes, np.float32).reshape(-1, 1 << FEATURE_BITS)
        for weight_bytes in weights.values()
    )
    return LanguageModel(families, between, within)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``. Does not shuffle.

    Texts that are null or have no letters get ``und`` with score 0. Exact ties go to the first candidate by name,
    and identical texts get identical results. Other columns pass through unless an output column replaces them.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_metrics(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
