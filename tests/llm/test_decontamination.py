import pyarrow.parquet as pq

from pointframe.llm.decontamination import detect_contamination, drop_contaminated
from pointframe.llm.queries import document_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{0} buys {4} {6} of flour and gives {5} {7} to {1}. If {2} then bakes bread with the rest, "
    "how much more flour does {3} need to bake the same amount?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Ann", "Bob", "Ann", "Bob", 12, 5, "kg", "kg")
SHORT_BENCHMARK_ITEM = "which river flows through old towns"
ARITHMETIC_ITEM = "17 + 4 - 9 + 22 - 6 + 31 - 8 + 40 - 3 + 15 - 2 + 11"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def test_flags_only_copies_and_consistently_reparameterised_items(spark):
    passage = generate_text(60, 9)
    cases = {
        f"{generate_text(50, 1)}\n{BENCHMARK_ITEM}\n{generate_text(50, 2)}": (
            [1],
            False,
        ),
        BENCHMARK_ITEM.upper().replace(" ", "  "): ([1], False),
        BENCHMARK_ITEM.lower().replace(",", "").replace(".", " -"): ([1], False),
        f"{generate_text(200_000, 3)}. {BENCHMARK_ITEM}": ([1], False),
        QUESTION_TEMPLATE.format(
            "Kim Lee", "Zoë", "Kim Lee", "Zoë", "1,250.5", 30, "pounds", "pounds"
        ): ([1], True),
        QUESTION_TEMPLATE.format(
            "Kim", "Lee", "Lee", "Joe", 40, 30, "pounds", "litres"
        ): ([], False),
        QUESTION_TEMPLATE.format("Kim", "Kim", "Kim", "Kim", 40, 30, "g", "g"): (
            [],
            False,
        ),
        "She then bakes bread with the rest, how much more could anyone want?": (
            [],
            False,
        ),
        f"{generate_text(20, 4)} {SHORT_BENCHMARK_ITEM}? {BENCHMARK_ITEM}": (
            [1, 2],
            False,
        ),
        "which river flows through old forests": ([], False),
        f"so {ARITHMETIC_ITEM} it is": ([3], False),
        " ".join(map(str, range(100))): ([], False),
        f"{generate_text(30, 5)} {' '.join(passage.split()[20:33])} {generate_text(30, 6)}": (
            [4],
            False,
        ),
        "yes": ([], False),
        f"Exercise: {BENCHMARK_ITEM}": ([1], False),
        "Exercise: "
        + QUESTION_TEMPLATE.format("Kim", "Lee", "Kim", "Lee", 3, 2, "tons", "tons"): (
            [1],
            True,
        ),
        **dict.fromkeys([*EDGE_CASE_TEXTS, generate_text(500, 7)], ([], False)),
    }
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, SHORT_BENCHMARK_ITEM),
        (3, ARITHMETIC_ITEM),
        (4, passage),
        (5, "yes"),
        (6, ""),
        (7, None),
    ]
    rows = collect_by_doc_id(
        detect_contamination(documents(spark, cases), benchmark(spark, items))
    )
    assert [
        (rows[doc_id].item_ids, rows[doc_id].reparameterised)
        for doc_id in range(len(cases))
    ] == list(cases.values())
    assert all(row.contaminated == bool(row.item_ids) for row in rows.values())
    assert (rows[0].coverage, rows[12].coverage, rows[13].coverage) == (1, 13 / 60, 0)


def test_flags_reparameterised_items_regardless_of_slot_density(spark):
    def format_number_range(start, count):
        return ", ".join(map(str, range(start, start + count)))

    # Synthetic benchmark questions.
    race_template = (
        "{} runs {} km in {} minutes and {} runs {} km in {} minutes. Who is faster?"
    )
    items = [
        (1, race_template.format("Ann", 5, 30, "Bob", 7, 45)),
        (2, f"Find the mean: {format_number_range(1, 30)}"),
        (3, f"{format_number_range(40, 20)}: what comes next?"),
        (4, ARITHMETIC_ITEM),
    ]
    cases = {
        race_template.format("Kim", 8, 50, "Lee", 3, 20): ([1], 1, True),
        f"{generate_text(30, 1)} {race_template.format('Kim', 8, 50, 'Lee', 3, 20)} {generate_text(30, 2)}": (
            [1],
            1,
            True,
        ),
        race_template.format("Ann", 5, 30, "Bob", 7, 45): ([1], 1, False),
        "Kim runs 8 km in 50 minutes and Lee runs 3 miles in 2 hours. Who is faster?": (
            [],
            0,
            False,
        ),
        f"find the mean: {format_number_range(100, 33)}": ([2], 1, True),
        f"{format_number_range(200, 25)}, what comes next": ([3], 1, True),
        "so 71 + 5 - 8 + 23 - 7 + 13 - 9 + 44 - 2 + 51 - 1 + 10 it is": ([4], 1, True),
        f"yearly mean {format_number_range(300, 15)}": ([], 0, False),
        "find the mean": ([], 0, False),
        format_number_range(400, 50): ([], 0, False),
    }
    rows = collect_by_doc_id(
        detect_contamination(documents(spark, cases), benchmark(spark, items))
    )
    actual = [
        (rows[doc_id].item_ids, rows[doc_id].coverage, rows[doc_id].reparameterised)
        for doc_id in range(len(cases))
    ]
    assert actual == list(cases.values())


def test_sample_documents_match_substring_search(spark, corpus_dir, sample_texts):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    expected = {
        doc_id: [
            item["item_id"]
            for item in items
            if item["text"].casefold() in text.casefold()
        ]
        for doc_id, text in sample_texts.items()
    }
    assert any(expected.values())
    assert {
        doc_id: row.item_ids
        for doc_id, row in collect_by_doc_id(
            document_contamination(spark, corpus_dir)
        ).items()
    } == expected


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, "clean"),
        (1, "clean"),
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (2, None),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "item_id", "template")
    clean_df = drop_contaminated(
        docs_df,
        with_clashing_columns(benchmark(spark, [(None, BENCHMARK_ITEM)]), "doc_id"),
    )
    assert clean_df.collect() == [
        row for row in docs_df.collect() if row.text != BENCHMARK_ITEM
    ]


def test_empty_tables(spark):
    assert (
        not detect_contamination(
            documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )
