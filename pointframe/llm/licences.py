"""Detect licences by the digest of their canonical text, using only Spark SQL functions.

Copies of a licence differ in case, punctuation, wrapping, copyright lines and spelling. Normalising these makes the
copies identical, so a hash join can match them. Looking up the full text detects licence files, and looking up each
full paragraph and line detects headers and notices in other documents. Any change in wording prevents a match.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    expr,
    from_json,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    url_decode,
)

from pointframe.llm.frames import broadcast_if_small
from pointframe.llm.licence_texts import iter_licence_texts

# Maps spelling variants to their canonical form. Applied after whitespace has been removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}

# Match standalone copyright lines (plus any "all rights reserved" directly below) and list item numbers.
_COPYRIGHT_LINE = r"(?:copyright[ :]*+(?:\(c\)|[©\[<]|\d{4})|(?:\(c\)|©) *+\d{4})[^\n]*+(?:\n\W*+all rights reserved)?"
_ITEM_NUMBER = r"\d\d?[.)] "
_LINE_NOISE = rf"\n[^\w\n(©]*+(?:{_COPYRIGHT_LINE}|{_ITEM_NUMBER})"


def _canonicalise_lines(text: Column) -> Column:
    """Normalise the text to lowercase letters and digits, preserving line breaks."""
    text = regexp_replace(concat(lit("\n"), lower(text)), _LINE_NOISE, "\n")
    return regexp_replace(replace(text, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]++", "")


def _hash_lines(lines: Column) -> Column:
    text = replace(lines, lit("\n"), lit(""))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return sha2(text, 256)


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the canonicalised text."""
    return _hash_lines(_canonicalise_lines(text))


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue (``licence``, ``text``). It can be extended, e.g. with ``read_licence_files``."""
    entries = json.dumps(
        [{"licence": licence, "text": text} for licence, text in iter_licence_texts()]
    )
    rows = inline(
        from_json(lit(entries), "array<struct<licence: string, text: string>>")
    )
    return spark.range(1, numPartitions=1).select(rows)


def read_licence_files(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read a catalogue from a directory or glob of full texts, each named after its licence (``GPL-3.0.txt``)."""
    files = spark.read.text(os.fspath(path), wholetext=True)
    # Spark returns a URI-encoded file name. Escape literal plus signs so they are not decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files.select(
        regexp_replace(file_name, r"\.txt$", "").alias("licence"),
        col("value").alias("text"),
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return one row per ``doc_id`` with its sorted ``licences`` and ``is_licence``, true if the full text matches.

    Null and empty texts match nothing, and catalogue rows with no name or no text are ignored. A text catalogued
    under two names matches both. Rows with the same id, including null, are treated as one document with the union
    of their licences. Other columns are ignored, and empty input returns no rows.
    """
    catalogue = known_licences(docs.sparkSession) if catalogue is None else catalogue
    digests = catalogue.select("licence", canonical_digest(col("text")).alias("digest"))
    digests = digests.filter(
        col("licence").isNotNull() & (col("digest") != canonical_digest(lit("")))
    )
    segments = array_distinct(
        concat(array("lines"), split("lines", "\n\n"), split("lines", "\n"))
    )
    return (
        docs.select("doc_id", _canonicalise_lines(col("text")).alias("lines"))
        .select("doc_id", posexplode_outer(segments).alias("part", "lines"))
        .select("doc_id", "part", _hash_lines(col("lines")).alias("digest"))
        .join(broadcast_if_small(digests), "digest", "left")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("licence")).alias("licences"),
            expr("count_if(part = 0 AND licence IS NOT NULL) > 0 AS is_licence"),
        )
    )
