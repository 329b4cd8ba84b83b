"""All addresses, numbers and accounts in this file are synthetic test data."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from pointframe.llm.personal_data import mask_personal_data, find_pii_spans
from pointframe.llm.queries import document_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_clashing_columns,
)
from tests.support.archives import get_query_plan

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def compute_expected_core_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_personal_spans(spark, texts):
    return [
        row[0]
        for row in documents(spark, texts).select(find_pii_spans(col("text"))).collect()
    ]


def test_core_spans_match_reference_regexes(spark, sample_texts, tmp_path):
    rng = random.Random(0)
    parts = [
        CARD_NUMBER,
        "5500-0000-0000-0004",
        "+44 20 7946 0958",
        "a.b@c.de",
        "10.0.0.255",
        "256",
        "00000000000007",
        "1",
    ]
    parts += ["@", ".", ".", " ", " ", "-", "+", "_x", "😀", "é", "\n", "٣"]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts.values(),
        *("".join(rng.choices(parts, k=n % 90)) for n in range(1500)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = document_personal_data(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result_df))
    rows = collect_by_doc_id(result_df)
    for doc_id, text in enumerate(texts):
        expected = compute_expected_core_spans(text)
        assert rows[doc_id].spans.startswith(",".join(expected))
        assert (
            rows[doc_id].base_sha256
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            rows[doc_id][f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )


def test_extended_spans_depend_on_checksums_and_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "my bank account DE89370400440532013000": [("iban", 1.0)],
        "my bank account DE89370400440532013001": [],
        "219-09-9999": [],
        "SSN: 219-09-9999": [("ssn", 0.65)],
        "sample SSN: 219-09-9999": [],
        "378282246310005": [],
        "378282246310005 is my Amex": [("short_card", 0.65)],
        "378282246310006 is my Amex": [],
        "call 202-555-0143": [("local_phone", 0.6)],
        f"order {CARD_NUMBER}": [("card", 0.55)],
        f"card {CARD_NUMBER}": [("card", 1.0)],
        "4111111111111111 5500000000000004": [("listed_card", 0.55)] * 2,
        "+1 (202) 555-0143": [("phone", 0.8)],
        "+1 (202) 555-0143 192.168.100.200": [("ip", 0.8), ("area_phone", 0.55)],
    }
    assert [
        [(span.kind, span.score) for span in spans]
        for spans in collect_personal_spans(spark, cases)
    ] == list(cases.values())


def test_long_and_adversarial_texts_are_fully_scanned_and_masked(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "1 " * 200_000,
        "😀 a@b.cd" * 20_000,
    ]
    spans_by_text = collect_personal_spans(spark, texts)
    assert [len(spans) for spans in spans_by_text] == [0, 0, 1, 0, 20_000]
    assert [(span.start, span.end) for span in spans_by_text[4]] == [
        (8 * n + 2, 8 * n + 8) for n in range(20_000)
    ]
    assert (
        mask_personal_data(documents(spark, texts[4:])).first().text
        == "😀 [EMAIL]" * 20_000
    )


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        "é😀 a@b.cd\ufeff and 10.0.0.1.": "é😀 [EMAIL]\ufeff and [IP].",
        "x@10.0.0.1.org!": "[EMAIL]!",
        f"{CARD_NUMBER}@b.cd end": "[CARD] end",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in cases] * 2), "spans"
    )
    masked_df = mask_personal_data(docs)
    assert [row.text for row in masked_df.collect()] == list(cases.values()) * 2
    assert masked_df.drop("text").collect() == docs.drop("text").collect()
    assert mask_personal_data(documents(spark, [])).collect() == []
