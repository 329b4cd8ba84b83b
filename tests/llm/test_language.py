import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from pointframe.llm import language
from pointframe.llm.language import (
    fit_language_model,
    fit_svm,
    compute_ngram_profiles,
    with_language,
)
from pointframe.llm.queries import document_languages
from tests.llm.corpora import collect_by_doc_id, documents, with_clashing_columns

# Synthetic languages: two closely related pairs, each differing in only one syllable.
SYLLABLES = {
    "north-a": "kor vik stal brun hek jor",
    "north-b": "kor vik stal brun hek yar",
    "south-a": "ma li no pe sua ción",
    "south-b": "ma li no pe sua ção",
}


def generate_language_text(lang, num_words, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


def test_detects_families_and_distinguishes_similar_languages(spark):
    rows = [
        (lang, generate_language_text(lang, 40, seed))
        for lang in SYLLABLES
        for seed in range(80)
    ]
    edge_case_rows = [
        (None, "no label"),
        ("north-a", None),
        ("digits", "123"),
        *[rows[0]] * 500,
    ]
    model = fit_language_model(
        with_clashing_columns(create_labelled_df(spark, rows + edge_case_rows), "lot"),
        per_language=50,
    )
    assert model.families == [["north-a", "north-b"], ["south-a", "south-b"]]

    labels = [lang for lang in SYLLABLES for _ in range(25)]
    mixed_text = f"{generate_language_text('north-a', 3000, 0)} {generate_language_text('south-b', 100_000, 0)}"
    texts = [
        generate_language_text(lang, 30, 1000 + n) for n, lang in enumerate(labels)
    ]
    texts += [mixed_text, None, "", "12 ½ ?! \u0301", "ж"]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "lang", "score"
    )
    predictions = with_language(docs_df, model).collect()
    assert [row.lang_pred for row in predictions[:-1]] == [
        *labels,
        "south-b",
        "und",
        "und",
        "und",
    ]
    assert (
        predictions[-1].lang_pred in SYLLABLES
        and predictions[-1].score < predictions[0].score
    )
    assert all(0 <= row.score <= 1 and row.lang == "mine" for row in predictions)


def test_accuracy_on_held_out_sample_documents(spark, corpus_dir):
    labelled_docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    rows = collect_by_doc_id(document_languages(spark, corpus_dir))
    assert all(
        rows[doc["doc_id"]].held_out
        == (zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2)
        for doc in labelled_docs
    )
    held_out = [doc for doc in labelled_docs if rows[doc["doc_id"]].held_out]
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.95
    )


def test_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(0)
    labels = rng.choice([-1, 1], 200)
    features = (rng.normal(0, 0.3, (200, 5)) + 0.2 * labels[:, None]).astype(np.float32)
    weights = fit_svm(features, labels, tolerance=1e-4)
    gradient = (
        weights
        - 2 * (labels * np.maximum(1 - labels * (features @ weights), 0)) @ features
    )
    assert np.abs(gradient).max() < 0.01


def test_ngram_profile_is_independent_of_other_texts_in_batch():
    assert (
        compute_ngram_profiles(["ab", "Cd é", "", "fg"])[1]
        == compute_ngram_profiles(["cd É"])[0]
    ).all()


def test_degenerate_training_sets(spark, monkeypatch):
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert empty_model.predict(["text"])["lang_pred"].tolist() == ["und"]
    assert with_language(documents(spark, []), empty_model).collect() == []
    assert fit_language_model(create_labelled_df(spark, [("xx", "text")])).predict(
        ["other"]
    )["lang_pred"].tolist() == ["xx"]
    assert fit_language_model(
        create_labelled_df(spark, [("b", "x"), ("a", "y")])
    ).predict(["ж"])["lang_pred"].tolist() == ["a"]
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="2 languages"):
        fit_language_model(create_labelled_df(spark, [("b", "x"), ("a", "y")]))
