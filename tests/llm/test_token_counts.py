import json
import random
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointframe.llm import token_counts, transducer
from pointframe.llm.queries import document_token_counts
from pointframe.llm.token_counts import count_tokens, prefix_scan, with_token_counts
from pointframe.llm.tokenizer import load_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"' 's 'T 're 'll 'v e a ! 7 <|endoftext|> <| İ Σ".split(),
    " ",
    "\u0301",
    "\x85",
]
edge_case_text = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(exclude_categories=["Cs"])
).map("".join)


def long_words():
    rng = random.Random(0)
    alphabets = [string.ascii_lowercase, "ab", "!?.-*", "日本語漢字", "😀🎉❤"]
    random_words = ["".join(rng.choices(alphabet, k=700)) for alphabet in alphabets]
    return [
        *random_words,
        *(unit * n for unit in ("a", "!", "ha", "😂", "-") for n in (63, 64, 65, 1001)),
        "." * 20_000,
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(edge_case_text, min_size=1, max_size=5))
def test_counts_and_ids_match_reference_tokenizer(
    tokenizer_definition, library_ids, texts
):
    expected = [library_ids(text) for text in texts]
    assert [
        ids.tolist() for ids in load_tokenizer(tokenizer_definition).encode(texts)
    ] == expected
    assert count_tokens(tokenizer_definition, texts).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("chunk_bytes", [3, 64])
def test_state_maps_preserve_counts_for_words_split_across_chunks(
    tokenizer_definition, library_ids, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(token_counts, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 0)
    texts = [
        *long_words(),
        generate_text(300, 1),
        "internationalization's unbelievableness",
    ]
    assert count_tokens(tokenizer_definition, texts).tolist() == [
        len(library_ids(text)) for text in texts
    ]


@pytest.mark.parametrize("n_maps", [0, 1, 2, 7, 64, 101])
def test_prefix_scan_matches_sequential_evaluation(n_maps):
    exit_states, counts = np.random.default_rng(n_maps).integers(0, 4, (2, n_maps, 4))
    expected = [(0, 0)]
    for next_states, emitted_counts in zip(exit_states, counts):
        state, total = expected[-1]
        expected.append((next_states[state], total + emitted_counts[state]))
    assert list(zip(*prefix_scan(exit_states, counts))) == expected


def test_sample_document_counts_match_reference_tokenizer(
    spark, corpus_dir, sample_texts, library_ids
):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert sorted(
        map(tuple, document_token_counts(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_handles_edge_case_inputs(spark, library_ids):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(150_000, 1)]
    result_df = with_token_counts(
        with_clashing_columns(
            documents(spark, [(None, text) for text in texts]), "n_tokens"
        )
    )
    assert [(row.n_tokens, row.value) for row in result_df.collect()] == [
        (len(library_ids(text)), "mine") for text in texts
    ]
    assert with_token_counts(documents(spark, [])).collect() == []


@settings(deadline=None, max_examples=200)
@given(st.lists(edge_case_text, min_size=1, max_size=5))
def test_counts_match_reference_without_end_of_word_suffix(byte_level, texts):
    definition, encode = byte_level
    assert count_tokens(definition, texts).tolist() == [
        len(encode(text)) for text in texts
    ]


def test_dataframe_counts_match_reference_without_end_of_word_suffix(
    spark, tokenizer_dir, byte_level, sample_texts
):
    texts = [
        *EDGE_CASE_TEXTS,
        *long_words(),
        " " * 999,
        "a\n\n\n  b \t",
        *sample_texts.values(),
    ]
    result_df = with_token_counts(
        documents(spark, texts), tokenizer_dir / "byte_bpe_50k.json"
    )
    assert [row.n_tokens for row in result_df.collect()] == [
        len(byte_level[1](text)) for text in texts
    ]


def test_rejects_unsupported_tokenizers(spark, tokenizer_dir, byte_level, tmp_path):
    dropout_definition = json.loads(byte_level[0])
    dropout_definition["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(dropout_definition))
    for path in (tokenizer_dir / "piece_bpe_32k.model", tmp_path / "dropout.json"):
        with pytest.raises(ValueError, match="byte-level"):
            with_token_counts(documents(spark, []), path)
    with pytest.raises(ValueError, match="neither"):
        with_token_counts(documents(spark, []), tokenizer_dir / "byte_bpe_50k.tiktoken")
