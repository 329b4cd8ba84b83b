import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pointframe.llm import batches
from pointframe.llm.bloom import BloomFilter
from pointframe.llm.texts import TextBatch, hash_spans, mix64
from tests.llm.corpora import generate_text, split_words


def hash_words(texts):
    batch = TextBatch(texts)
    return hash_spans(batch.points, *batch.words()).tolist()


@settings(deadline=None)
@given(st.lists(st.text("ab é😀\n\x00\u00a0", max_size=30), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = [word for text in texts for word in split_words(text)]
    hashes = hash_words(texts)
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_trailing_nul_characters_do_not_cause_hash_collisions():
    # The corrupted words are synthetic test data.
    words = [
        "ac",
        "ab\x00",
        "aa\x00\x00",
        "a",
        "a\x00",
        "\x00",
        "\x00\x01",
        "\x00\x00\x00",
    ]
    hashes = hash_words(words * 2)
    assert hashes[: len(words)] == hashes[len(words) :] and len(set(hashes)) == len(
        words
    )


def test_hashes_are_consistent_and_distinct_across_blocks_and_long_words():
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    text = " ".join(
        [
            generate_text(40_000, 0),
            thue_morse,
            thue_morse.translate(str.maketrans("ab", "ba")),
            "x" * 200_000,
        ]
        * 2
    )
    words = split_words(text)
    hashes = hash_words([text])
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_batch_slices_do_not_split_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2048)
    texts = [None, "a" * 5000, "", "b" * 1500, "c" * 1500, *["d"] * 3000]
    slices = list(batches.iter_text_slices(pa.array(texts)))
    assert [text for _, batch in slices for text in batch] == [
        text or "" for text in texts
    ]
    assert all(
        batch[0] == (texts[start] or "") and len(batch) <= batches.SLICE_ROWS
        for start, batch in slices
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(101_000, dtype=np.uint64))
    inserted_df = spark.createDataFrame(
        pa.table({"hash": hashes[:1000].view(np.int64)})
    )
    matches = BloomFilter(inserted_df).holds(hashes)
    assert matches[:1000].all() and matches[1000:].sum() < 5
