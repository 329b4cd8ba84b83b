"""Small test corpora for the text operators. All text here is synthetic."""

import random
import re

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two  WORDS",
    "no\u00a0break\u2003space\x1c\x85stay\u200binside a word",
    "ÀÉÎ straße İstanbul ΟΔΟΣ ǅ e\u0301 \u212b",
    "😀👩\u200d👩\u200d👧 \U0001d518\U0001d52b\U0001d526 日本語のテキスト 한국어",
    "\x00nul\x00 \ufeffmark \ufffd",
    "12345 678.9 ½ ٣",
    "line\nline\n\n \n \nline\r\nline",
]


def generate_text(num_words, seed):
    """Generate random text of ``num_words`` words, split into sentences and lines."""
    rng = random.Random(seed)
    syllables = "ba re mi to su ka len dor fi an the os pre gu na vel".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def documents(spark, texts):
    """Create a documents DataFrame from (doc_id, text) pairs, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)


def with_clashing_columns(df, *names):
    """Add string columns with the given names, plus some that could collide with operators' internal columns."""
    extra_cols = dict.fromkeys(
        [
            *names,
            "_value",
            "_row",
            "row",
            "value",
            "count",
            "rank",
            "document",
            "dotted.name",
        ]
    )
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_cols))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
