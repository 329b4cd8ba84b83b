import re
import textwrap

from pointframe.llm.licence_texts import ALL_RIGHTS_RESERVED, MIT, iter_licence_texts
from pointframe.llm.licences import known_licences, read_licence_files, scan_licences
from pointframe.llm.queries import document_licences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.archives import get_query_plan

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_digest_ignores_only_cosmetic_changes(spark):
    # The copyright holders are fictitious.
    bsd = next(
        text for licence, text in iter_licence_texts() if licence == "BSD-3-Clause"
    )
    rewrapped = textwrap.indent(textwrap.fill(MIT, 41), " * ")
    two_notices = "# SPDX-License-Identifier: MPL-2.0\nreleased under the mit licence"
    cases = {
        f"MIT License\n\nCopyright (c) 2021 A. Nonymous\n\n{MIT}\n": (["MIT"], True),
        f"/*\r\n * © 1999-2004 Example Ltd\r\n{rewrapped}\r\n */": (["MIT"], True),
        MIT.upper()
        .replace('"', "“")
        .replace("SUBLICENSE", "sub-licence")
        .replace(" AND ", " & "): (["MIT"], True),
        "Copyright 2020 Someone\nAll rights reserved.\n"
        + re.sub(r"\d\. ", "* ", bsd): (["BSD-3-Clause"], True),
        bsd.replace("COPYRIGHT HOLDER", "copyright owner"): (["BSD-3-Clause"], True),
        MIT.replace("free of charge", "for a fee"): ([], False),
        f"{MIT} The software shall be used for good.": ([], False),
        f"{generate_text(50, 1)}\n\n{rewrapped}\n\n{generate_text(50, 2)}": (
            ["MIT"],
            False,
        ),
        f"{generate_text(200_000, 3)}\n{two_notices}": (["MIT", "MPL-2.0"], False),
        "It was never released under the MIT License.": ([], False),
        **dict.fromkeys(
            [*EDGE_CASE_TEXTS, "Copyright 2020 Someone", "\n" * 100_000], ([], False)
        ),
    }
    rows = collect_by_doc_id(scan_licences(documents(spark, cases)))
    assert [tuple(rows[doc_id])[1:] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_sample_documents_match_naive_search_without_python_udfs(
    spark, corpus_dir, sample_texts
):
    def normalise_line(line):
        return re.sub(r"\W", "", line.lower())

    result_df = document_licences(spark, corpus_dir)
    assert not re.search("Python|Arrow|SortMergeJoin", get_query_plan(result_df))
    notices = {normalise_line(notice): licence for notice, licence in NOTICES.items()}
    lines_by_doc = {
        doc_id: set(map(normalise_line, text.split("\n")))
        for doc_id, text in sample_texts.items()
    }
    expected = {
        doc_id: {notices[line] for line in lines & notices.keys()}
        for doc_id, lines in lines_by_doc.items()
    }
    assert any(expected.values())
    assert {
        doc_id: set(row.licences)
        for doc_id, row in collect_by_doc_id(result_df).items()
    } == expected


def test_handles_edge_case_tables_and_custom_catalogue(spark):
    licence_text = "Do as you please."
    entries = [
        ("Own", licence_text),
        ("Alias", licence_text.lower()),
        ("Blank", "..."),
        ("None", None),
        (None, "x"),
    ]
    catalogue_df = spark.createDataFrame(entries * 2, "licence string, text string")
    rows = [
        (1, licence_text.upper()),
        (1, licence_text.upper()),
        (None, "x"),
        (None, f"x\n{licence_text}"),
        (2, ""),
        (3, "x"),
    ]
    actual = collect_by_doc_id(
        scan_licences(
            with_clashing_columns(documents(spark, rows), "licence", "digest"),
            catalogue_df,
        )
    )
    expected = {
        1: (["Alias", "Own"], True),
        None: (["Alias", "Own"], False),
        2: ([], False),
        3: ([], False),
    }
    assert {doc_id: tuple(row)[1:] for doc_id, row in actual.items()} == expected
    assert scan_licences(documents(spark, [])).collect() == []


def test_licence_directory_extends_catalogue(spark, tmp_path):
    # Both licences are synthetic.
    long_text = f"{generate_text(3000, 1)}\n\n{generate_text(3000, 2)}"
    short_text = generate_text(40, 3)
    (tmp_path / "Long-2.0+.txt").write_text(long_text)
    (tmp_path / "Short 100% 1.1").write_text(short_text)
    catalogue_df = known_licences(spark).union(read_licence_files(spark, tmp_path))
    texts = [
        f"Copyright 2020 Someone\n{textwrap.fill(long_text.upper())}",
        short_text,
        MIT,
        long_text[:-50],
    ]
    actual = sorted(
        map(tuple, scan_licences(documents(spark, texts), catalogue_df).collect())
    )
    assert actual == [
        (0, ["Long-2.0+"], True),
        (1, ["Short 100% 1.1"], True),
        (2, ["MIT"], True),
        (3, [], False),
    ]
