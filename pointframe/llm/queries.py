"""Queries that run the text operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from pointframe.llm.decontamination import detect_contamination
from pointframe.llm.language import fit_language_model, with_language
from pointframe.llm.licences import scan_licences
from pointframe.llm.near_duplicates import near_duplicate_groups
from pointframe.llm.packing import chunk_documents, pack_pieces
from pointframe.llm.personal_data import CORE_DETECTORS, find_pii_spans
from pointframe.llm.pseudo_likelihood import fit_masked_model, with_pseudo_likelihood
from pointframe.llm.quality import with_quality
from pointframe.llm.sketches import SimilarityConfig
from pointframe.llm.token_counts import with_token_counts

SEQUENCE_TOKENS = 2048


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, compression ratios and quality filter result."""
    return with_quality(_read_texts(spark, data_dir)).drop("text")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names and units."""
    return detect_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the four core kinds."""
    core_kinds = [detector.kind for detector in CORE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    doc_spans = _read_texts(spark, data_dir).select(
        "doc_id", find_pii_spans(col("text")).alias("spans")
    )
    return doc_spans.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's masked pseudo-likelihood under a model trained on all documents."""
    texts = _read_texts(spark, data_dir)
    return with_pseudo_likelihood(texts, fit_masked_model(texts)).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    docs = docs.withColumn("held_out", expr("crc32(binary(string(doc_id))) % 4 <=> 2"))
    model = fit_language_model(docs.filter("NOT held_out").select("text", "lang"))
    return with_language(docs.drop("lang"), model).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the training sequence length."""
    docs = _read_texts(spark, data_dir).withColumn(
        "n_bytes", expr("bigint(coalesce(octet_length(text), 0))")
    )
    return (
        with_token_counts(docs)
        .drop("text")
        .withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known licence texts, headers and notices in each document."""
    return scan_licences(_read_texts(spark, data_dir))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = chunk_documents(_read_texts(spark, data_dir), SEQUENCE_TOKENS)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
