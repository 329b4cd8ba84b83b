"""Group near-duplicate documents using bottom-k MinHash sketches.

1. Sketch each text once. Texts with identical shingle sets are deduplicated to one representative.
2. Build an inverted index of sketch values with prefix filtering. Similar texts share at least t values, so each
   text can skip its t - 1 longest posting lists. This stops boilerplate from making unrelated texts candidates.
3. Group texts into bounded blocks by anchor, the lowest id in their posting lists. Within a block, candidates are
   filtered by the union-sketch estimate and verified on the full sets; only a spanning forest is emitted.
4. Compare, block against block, texts that share a posting list but have not yet been compared or connected.

Posting lists are never capped or collected, and pairs are never materialized. Step 3 connects even a huge cluster
of near-duplicates at linear cost. Step 4 scales with the number of texts close to such a cluster but not in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from pointframe.llm.batches import ColumnBatch, with_text_metrics
from pointframe.llm.frames import broadcast_if_small
from pointframe.llm.sketches import SimilarityConfig, set_digest
from pointframe.operators.graphs import connected_components
from pointframe.operators.ranking import with_row_ids
from pointframe.runtime import materialize, materialize_step

BLOCK_TEXTS = 512
BLOCK_SHINGLES = 500_000


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    ``component_id`` is the lowest id in the connected component of the similarity graph, and only that document is
    ``kept``. The full text is split into words on ASCII whitespace, and only A to Z are lowercased.

    Texts that are null or have no words have no shingles and no edges. Rows with the same id form one document, with
    ``n_rows`` above 1, the edges of all its texts and the largest shingle count. Each row with a null id is reported
    as kept, with a null component. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = _compute_sketches(texts, similarity)
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    candidates = _with_shingles(_candidate_sets(valid_sketches), texts, similarity)
    anchor_components = materialize(
        connected_components(_similarity_edges(_anchor_tiles(candidates), similarity))
    )
    remaining_edges = _similarity_edges(
        _remaining_tiles(candidates, anchor_components), similarity
    )
    components = connected_components(
        remaining_edges.union(anchor_components)
        .union(_exact_duplicate_edges(valid_sketches))
        .filter("a != b")
    )

    doc_stats = sketches.filter("doc_id IS NOT NULL").groupBy("doc_id")
    doc_stats = doc_stats.agg(
        F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")
    )
    null_id_rows = sketches.filter("doc_id IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id", "true", "1"
    )
    return (
        doc_stats.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component_id", coalesce("component", "doc_id"))
        .selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id = component_id AS kept",
            "n_rows",
        )
        .union(null_id_rows)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row for each document that ``near_duplicate_groups`` keeps, with the input columns unchanged."""
    duplicates = materialize_step(
        lambda: near_duplicate_groups(docs, similarity).filter("NOT kept OR n_rows > 1")
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    duplicate_id_docs = docs.join(
        broadcast_if_small(duplicates.filter("kept").select("doc_id")), "doc_id", "semi"
    )
    return (
        docs.limit(0)
        .unionByName(unique_docs)
        .unionByName(duplicate_id_docs.dropDuplicates(["doc_id"]))
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: list[str]) -> ColumnBatch:
        shingle_sets = similarity.shingle_sets(batch)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        return {
            "n_shingles": sizes,
            "least_overlap": similarity.least_overlap(sizes),
            "digest": [set_digest(hashes) for hashes in shingle_sets],
            "sketch": [hashes[: similarity.sketch_size] for hashes in shingle_sets],
        }

    schema = "n_shingles bigint, least_overlap int, digest binary, sketch array<bigint>"
    return with_row_ids(
        with_text_metrics(texts, sketch_batch, schema).drop("text"), "row"
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each exact duplicate to the lowest ``doc_id`` with the same shingle set."""
    representatives = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("b"), count("*").alias("copies")
    )
    representatives = materialize(representatives.filter("copies > 1").drop("copies"))
    return sketches.join(broadcast_if_small(representatives), "digest").selectExpr(
        "doc_id AS a", "b"
    )


def _candidate_sets(sketches: DataFrame) -> DataFrame:
    """Return the distinct shingle sets that share a posting list, with those ``lists`` and their ``anchor``."""
    sketch_values = sketches.select("row", explode("sketch").alias("value"))
    shared_values = materialize(
        sketch_values.groupBy("value").count().filter("count > 1")
    )
    rarest_first = sort_array(collect_list(struct("count", "value")))["value"]
    distinct_sets = materialize(
        sketch_values.join(shared_values, "value")
        .groupBy("row")
        .agg(rarest_first.alias("shared"))
        .join(sketches, "row")
        .filter("size(shared) >= least_overlap")
        .withColumn("lists", expr("slice(shared, 1, size(shared) - least_overlap + 1)"))
        .groupBy("digest", "n_shingles", "lists")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    postings = distinct_sets.withColumn("value", explode("lists"))
    posting_stats = postings.groupBy("value").agg(
        F.min("doc_id").alias("leader"), count("*").alias("length")
    )
    return materialize(
        postings.join(materialize(posting_stats.filter("length > 1")), "value")
        .groupBy("digest", "doc_id", "n_shingles")
        .agg(F.min("leader").alias("anchor"), collect_list("value").alias("lists"))
    )


def _with_block_count(candidates: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add column ``name`` with the number of blocks needed for the candidates that share the same ``keys``."""
    block_count = expr(
        f"int(ceil(sum(greatest(n_shingles / {BLOCK_SHINGLES}, 1 / {BLOCK_TEXTS}))))"
    )
    large_groups = materialize(
        candidates.groupBy(*keys).agg(block_count.alias(name)).filter(f"{name} > 1")
    )
    return candidates.join(broadcast_if_small(large_groups), keys, "left").fillna(
        {name: 1}
    )


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add the full ``shingles``, recomputed for the candidates only to avoid storing them for every text."""

    def shingle_batch(batch: list[str]) -> ColumnBatch:
        shingle_sets = similarity.shingle_sets(batch)
        return {
            "digest": [set_digest(hashes) for hashes in shingle_sets],
            "shingles": [hashes.tobytes() for hashes in shingle_sets],
        }

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "semi"
    )
    shingles = with_text_metrics(
        candidate_texts, shingle_batch, "digest binary, shingles binary"
    ).select("digest", "shingles")
    with_block_counts = _with_block_count(candidates, ["anchor"], "anchor_blocks")
    return materialize(
        with_block_counts.join(shingles.dropDuplicates(["digest"]), "digest")
    )


def _anchor_tiles(candidates: DataFrame) -> DataFrame:
    """Hash each anchor's sets into blocks, twice for multi-block anchors so that overlapping blocks connect them."""
    return candidates.withColumn(
        "deal", expr("explode(sequence(1, least(anchor_blocks, 2)))")
    ).withColumns(
        {
            "tile": expr(
                "xxhash64(anchor, deal, pmod(xxhash64(deal, digest), anchor_blocks))"
            ),
            "side": xxhash64("digest"),
            "component": col("doc_id"),
        }
    )


def _remaining_tiles(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Build comparison tiles for all sets that share a posting list and may still need an edge.

    ``party`` identifies a group: a large component of an anchor, or all the anchor's other sets. A set is replicated
    to every block of each group with another component in one of its lists, so large components are never self-joined.
    """
    labelled = candidates.drop("shingles").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "doc_id"))
    )
    groups = _with_block_count(
        labelled, ["anchor", "component"], "component_blocks"
    ).withColumn(
        "party", expr("xxhash64(anchor, IF(component_blocks > 1, component, NULL))")
    )
    postings = _with_block_count(groups, ["party"], "blocks").withColumn(
        "value", explode("lists")
    )
    target_groups = postings.groupBy(
        "value", col("party").alias("host"), col("blocks").alias("host_blocks")
    ).agg(
        expr(
            "IF(min(component) = max(component), min(component), NULL) AS only_component"
        )
    )
    tile_assignments = (
        postings.join(materialize(target_groups), "value")
        .filter(
            "NOT component <=> only_component AND (host != party OR anchor_blocks > 1)"
        )
        .select("digest", "component", "party", "blocks", "host", "host_blocks")
        .distinct()
        .withColumn(
            "home", expr("xxhash64(party, int(pmod(xxhash64(digest), blocks)))")
        )
        .withColumn(
            "away",
            expr(
                "explode(transform(sequence(0, host_blocks - 1), b -> xxhash64(host, b)))"
            ),
        )
        .selectExpr(
            "digest",
            "component",
            "xxhash64(least(home, away), greatest(home, away)) AS tile",
            "IF(home = away, xxhash64(digest), home) AS side",
        )
    )
    return tile_assignments.join(candidates, "digest")


def _similarity_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare the shingle sets within each ``tile`` and return edges (``a``, ``b``) connecting similar sets."""

    def find_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            np.frombuffer(buffer, np.int64) for buffer in tile["shingles"].to_pylist()
        ]
        posting_keys, components, sides = (
            tile[name].to_numpy() for name in ("lists", "component", "side")
        )
        pairs = np.array(
            list(
                similarity.spanning_links(
                    shingle_sets, list(posting_keys), components, sides
                )
            ),
            np.int64,
        )
        a, b = tile["doc_id"].to_numpy()[pairs.reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    projected = tiles.select("tile", "doc_id", "component", "side", "lists", "shingles")
    return projected.groupBy("tile").applyInArrow(find_edges, "a bigint, b bigint")
