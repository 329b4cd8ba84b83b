"""Pipeline that turns raw documents into packed training sequences using the ``pointframe.llm`` operators.

Each stage consumes the previous stage's output. All stages except the last preserve the ``documents`` schema.
The first stage drops null and empty texts; if passed directly to a later stage, that stage's operator defines
how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pointframe.llm.decontamination import drop_contaminated
from pointframe.llm.near_duplicates import drop_near_duplicates
from pointframe.llm.packing import chunk_documents, pack_pieces
from pointframe.llm.personal_data import mask_personal_data
from pointframe.llm.quality import drop_low_quality
from pointframe.llm.queries import SEQUENCE_TOKENS, read_corpus_table
from pointframe.runtime import output_folder, scratch_scope, write_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or incompressible. Rows are evaluated independently."""
    return drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per group. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null texts remain null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk documents into 16-bit token ``ids`` and pack them into sequences. Null text yields only the EOS token."""
    return pack_pieces(
        chunk_documents(docs, SEQUENCE_TOKENS, id_bytes=2), SEQUENCE_TOKENS
    )


PIPELINE_STAGES = [
    ("quality_rules", keep_prose),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes a Parquet table to ``out_dir`` (by default, a new folder under the shared folder),
    which the next stage reads. Empty input produces empty tables.
    """
    output_path = output_folder(spark, "corpus", out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{output_path}/{name}")
    return docs
