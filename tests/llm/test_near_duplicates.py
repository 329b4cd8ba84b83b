import random
import re
from itertools import combinations

import numpy as np
import pytest

from pointframe.llm import near_duplicates
from pointframe.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pointframe.llm.queries import document_near_duplicates
from pointframe.llm.sketches import SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def get_shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_expected_groups(texts, threshold_pct):
    shingles, components = {
        doc_id: get_shingles(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in texts
    )


def collect_groups(groups_df):
    return sorted(
        map(
            tuple,
            groups_df.select("doc_id", "n_shingles", "component_id", "kept").collect(),
        )
    )


def edited(text, num_edits, rng):
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def build_edge_case_corpus():
    rng = random.Random(5)
    base_text = generate_text(220, 1)
    passage = generate_text(70, 2)
    edit_chain = [generate_text(300, 3)]
    for _ in range(40):
        edit_chain.append(edited(edit_chain[-1], rng.randint(3, 5), rng))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["two words", "É é", "é é"],
        *[generate_text(50, 4)] * 30,
        *(edited(base_text, rng.randint(1, 6), rng) for _ in range(120)),
        *(
            f"{passage} {generate_text(rng.randint(1, 25), seed)}"
            for seed in range(100, 180)
        ),
        *edit_chain,
        *(generate_text(rng.randint(5, 400), seed) for seed in range(200, 230)),
        *(
            edited(generate_text(60_000, 6), num_edits, rng)
            for num_edits in (0, 500, 3000)
        ),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-20))


@pytest.mark.parametrize("block_texts", [512, 8])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_texts
):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    if block_texts == 8:
        monkeypatch.setattr("pointframe.operators.skew.BROADCAST_BYTES", 0)
        monkeypatch.setattr("pointframe.operators.graphs.SINGLE_TASK_EDGES", 100)
    texts = build_edge_case_corpus()
    groups_df = near_duplicate_groups(
        documents(spark, texts.items()), SimilarityConfig(threshold=0.85)
    )
    assert collect_groups(groups_df) == compute_expected_groups(texts, 85)


def test_sample_documents_match_brute_force(spark, corpus_dir, sample_texts):
    assert collect_groups(
        document_near_duplicates(spark, corpus_dir)
    ) == compute_expected_groups(sample_texts, 85)


@pytest.mark.parametrize("union", [20, 100, 120, 2000])
def test_links_pairs_at_threshold_but_not_below(union):
    config = SimilarityConfig(threshold=0.85)
    sizes = (union, union * 85 // 100, union * 85 // 100 - 1)
    for seed in range(50):
        words = [f"{seed}w{n}" for n in range(union + 4)]
        full_set, at_threshold, below_threshold = config.shingle_sets(
            [" ".join(words[: size + 4]) for size in sizes]
        )
        overlap = len(
            np.intersect1d(
                full_set[: config.sketch_size], at_threshold[: config.sketch_size]
            )
        )
        assert (
            overlap
            >= config.least_overlap(np.array([len(full_set), len(at_threshold)])).max()
        )
        for candidate, expected in ((at_threshold, [(1, 0)]), (below_threshold, [])):
            shingle_sets = [full_set, candidate]
            assert (
                list(
                    config.spanning_links(
                        shingle_sets, shingle_sets, np.arange(2), np.arange(2)
                    )
                )
                == expected
            )


def test_jaccard_estimate_matches_bottom_k_definition():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    k = config.sketch_size
    for lengths in rng.integers(1, 200, (100, 2)):
        left, right = (
            np.sort(rng.choice(250, length, replace=False)) for length in lengths
        )
        bottom_k = np.union1d(left, right)[:k]
        padded = np.append(right, [np.iinfo(np.int64).max] * k)[None, :k]
        assert (
            config.estimates(left[:k], padded)[0]
            == np.isin(bottom_k, np.intersect1d(left, right)).mean()
        )


def test_deduplication_keeps_one_row_per_group_on_edge_case_input(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (9, other_text)]), "kept", "digest", "component_id"
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.select(*(f"`{name}`" for name in reversed(docs_df.columns)))
    )
    assert deduplicated_df.columns == docs_df.columns[::-1]
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated_df.collect()) == [
        (doc_id, "mine") for doc_id in (0, 0, 3, 7, 8, 9)
    ]


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.3, sketch_size=8)
