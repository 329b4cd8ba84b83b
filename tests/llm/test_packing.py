import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pointframe.llm.packing import (
    assemble_sequences,
    chunk_documents,
    minimum_slack_patterns,
    pack_pieces,
)
from pointframe.llm.queries import document_packing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def get_sequence_lengths(rows, capacity):
    """Return each sequence's token count, asserting that its chunks are contiguous from 0 and fit the capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        sequences[row.sequence_id].append(row)
    assert list(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        *starts, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == starts and end <= capacity
    return [sum(chunk.length for chunk in chunks) for chunks in sequences.values()]


@given(st.lists(st.integers(1, 40), max_size=40))
def test_each_bin_has_minimum_slack_for_remaining_chunks(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in minimum_slack_patterns(remaining.copy(), 40):
        for _ in range(repeats):
            subset_sums = {0}
            for length in remaining.elements():
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 40
                }
            assert Counter(pattern) <= remaining and sum(
                Counter(pattern).elements()
            ) == max(subset_sums)
            remaining -= Counter(pattern)
    assert not remaining


def test_minimum_slack_beats_first_fit_decreasing_and_scales_to_large_counts():
    assert list(minimum_slack_patterns({4: 2 * 10**12, 3: 4 * 10**12}, 10)) == [
        ({4: 1, 3: 2}, 2 * 10**12)
    ]


def test_sample_chunks_match_reference_tokenizer_and_pack_efficiently(
    spark, corpus_dir, sample_texts, library_ids
):
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = np.array([*library_ids(text), 0], "<u4")
        chunks = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, index, 2048 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in enumerate(chunks)
        ]
    rows = document_packing(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lengths = get_sequence_lengths(rows, 2048)
    assert (
        lengths == sorted(lengths, reverse=True)
        and len(lengths) <= 1.01 * sum(lengths) / 2048 + 1
    )


def test_edge_case_documents_round_trip_through_packing(spark, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "<|endoftext|>",
        generate_text(20_000, 1),
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    packed_df = pack_pieces(
        chunk_documents(with_clashing_columns(docs_df, "piece"), 64, id_bytes=2), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u2")
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("piece").collect()
    restored = defaultdict(list)
    for row in rows:
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert restored.pop(None) == [*library_ids("twice"), 0] * 2
    assert restored == {
        doc_id: [*library_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert [
        [row.length for row in rows if row.doc_id == len(EDGE_CASE_TEXTS) + n]
        for n in (0, 1)
    ] == [[64], [64, 1]]
    get_sequence_lengths(rows, 64)


def test_handles_invalid_lengths_column_collisions_and_empty_input(spark):
    schema = "doc_id bigint, piece int, length bigint"
    chunks_df = spark.createDataFrame(
        [(2, 0, 5), (1, 0, 5), (3, 0, None), (4, 0, 0), (5, 0, 11)], schema
    )
    packed_rows = (
        pack_pieces(with_clashing_columns(chunks_df, "offset", "_place"), 10)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.sequence_id, row.offset) for row in packed_rows] == [
        (0, 0),
        (0, 5),
        *[(None, None)] * 3,
    ]
    assert all(row._row == row._place == "mine" for row in packed_rows)
    assert pack_pieces(chunk_documents(documents(spark, []))).collect() == []


def test_custom_tokenizers_return_all_ids_despite_truncation_config(
    spark, tokenizer_dir, byte_level, tmp_path
):
    definition, encode_byte_level = byte_level
    truncating_tokenizer = Tokenizer.from_str(definition)
    truncating_tokenizer.enable_truncation(16)
    truncating_tokenizer.enable_padding(length=16)
    truncating_tokenizer.save(str(tmp_path / "truncating.json"))
    model_path = tokenizer_dir / "piece_bpe_32k.model"
    texts = [*EDGE_CASE_TEXTS, "<s> a </s> <|endoftext|>", generate_text(400, 1)]
    for path, encode in {
        tmp_path / "truncating.json": encode_byte_level,
        model_path: SentencePieceProcessor(str(model_path)).encode,
    }.items():
        ids_by_doc = defaultdict(list)
        for chunk in sorted(
            chunk_documents(
                documents(spark, texts), 64, end_id=2, tokenizer_path=path
            ).collect()
        ):
            ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        assert list(ids_by_doc.values()) == [[*encode(text or ""), 2] for text in texts]
