import base64
import random
import string
from collections import Counter

import pytest
import zstandard

from pointframe.llm.quality import drop_low_quality, with_quality
from pointframe.llm.queries import document_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support.archives import get_query_plan

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def noise(n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def random_words(alphabet, n_chars):
    rng = random.Random(n_chars)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 10)))
        for _ in range(n_chars // 4)
    )[:n_chars]


def test_base_metrics_match_brute_force(spark, corpus_dir, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d e",
        "x " * 6,
        "<p>#1 & $2|3%*</p>",
        generate_text(300_000, 1),
    ]
    for result_df, texts_by_id in (
        (with_quality(documents(spark, texts)), dict(enumerate(texts))),
        (document_quality(spark, corpus_dir), sample_texts),
    ):
        rows = collect_by_doc_id(result_df)
        assert {
            doc_id: tuple(row[name] for name in BASE_METRIC_COLUMNS)
            for doc_id, row in rows.items()
        } == {
            doc_id: compute_expected_base_metrics(text)
            for doc_id, text in texts_by_id.items()
        }
        assert not any(row.kept and row.base_failed for row in rows.values())


def test_word_count_and_repetition_thresholds_are_exact(spark):
    def with_repeat(n_fillers):
        return " ".join(["a b c d e", *map(str, range(n_fillers)), "a b c d e"])

    rows = collect_by_doc_id(
        with_quality(
            documents(
                spark,
                [
                    generate_text(9, 0),
                    generate_text(10, 0),
                    with_repeat(39),
                    with_repeat(40),
                ],
            )
        )
    )
    assert [rows[n].base_failed for n in range(4)] == [True, False, True, False]


def test_compression_thresholds_reject_low_quality_text_that_passes_base_rules(spark):
    # Synthetic, deliberately corrupted text.
    padded = " ".join(f"{n}{'=' * 60}" for n in range(140))
    texts = [
        generate_text(15, 1),
        generate_text(150, 2),
        generate_text(50_000, 3),
        padded,
        noise(200, 4),
        f"{padded} {noise(400, 5)}",
    ]
    rows = collect_by_doc_id(with_quality(documents(spark, texts)))
    assert not any(row.base_failed for row in rows.values())
    assert [rows[n].reason for n in range(6)] == [
        None,
        None,
        None,
        "repetitive",
        "incompressible",
        "odd_chunks",
    ]
    assert [rows[n].kept for n in range(6)] == [True] * 3 + [False] * 3
    compressed = zstandard.ZstdCompressor(level=3, write_content_size=False).compress(
        texts[2].encode()
    )
    assert rows[2].compression_ratio == pytest.approx(len(compressed) / len(texts[2]))


def test_rejects_short_and_long_random_letters_and_base64(spark):
    # Synthetic, deliberately corrupted text.
    alphabets = (string.ascii_lowercase, f"{string.ascii_letters}{string.digits}+/")
    texts = [
        random_words(alphabet, size)
        for alphabet in alphabets
        for size in (128, 256, 512, 1000, 1600, 100_000)
    ]
    texts.append(random_words("абвгдежзийклмнопрстуфхцчшщъыьэюя", 20_000))
    mixed = f"{generate_text(3000, 1)} {random_words(string.ascii_lowercase, 14_000)}"
    rows = collect_by_doc_id(with_quality(documents(spark, [*texts, mixed])))
    assert [rows[n].reason for n in range(len(texts))] == ["incompressible"] * len(
        texts
    )
    assert rows[len(texts)].odd_chunk_share * len(mixed) == pytest.approx(
        14_000, abs=2048
    )
    assert not any(row.kept for row in rows.values())


def test_keeps_prose_in_any_script(spark):
    # Synthetic test sentences.
    texts = [
        "The quick brown fox jumps over the lazy dog again.",
        "When the ferry finally left the harbour, a thick fog had covered both banks of the river, and most of the "
        "passengers went below to warm their hands. Only a boy stayed on deck, counting buoys as they slid by.",
        "Když přívoz konečně vyplul z přístavu, oba břehy řeky už zakrývala hustá mlha a většina cestujících se šla "
        "ohřát do podpalubí. Jen jeden chlapec zůstal nahoře a počítal bóje, které míjeli.",
        "Когда паром наконец вышел из гавани, густой туман уже скрыл оба берега реки, и почти все пассажиры "
        "спустились вниз погреться. Только мальчик остался на палубе и считал проплывающие буи.",
        "배가 마침내 항구를 떠났을 때 짙은 안개가 강 양쪽을 덮고 있었고 승객 대부분은 몸을 녹이러 아래로 내려갔다.",
        *(generate_text(n_words, n_words) for n_words in (20, 40, 80, 160, 320, 1500)),
    ]
    assert [row.reason for row in with_quality(documents(spark, texts)).collect()] == [
        None
    ] * len(texts)


def test_handles_edge_case_inputs(spark):
    text = generate_text(80, 1)
    docs = with_clashing_columns(
        documents(spark, [(1, text), (1, text), (None, text), (2, None)]),
        "KEPT",
        "n_words",
    )
    rows = with_quality(docs).collect()
    assert [(row.n_words, row.kept, row._value) for row in rows] == [
        (80, True, "mine")
    ] * 3 + [(0, False, "mine")]
    assert (rows[3].compression_ratio, rows[3].reason) == (1, "too_short")
    assert drop_low_quality(docs).collect() == docs.collect()[:3]
    assert with_quality(documents(spark, [])).count() == 0


def test_filtering_uses_one_python_pass_and_no_shuffle(spark):
    plan = get_query_plan(drop_low_quality(documents(spark, ["text"])))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
