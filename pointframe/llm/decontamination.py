"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Both sides are converted to templates, whose windows are hashed and joined. Corpus windows are pre-filtered in each
task by a Bloom filter of the benchmark's windows, so the join size scales with the amount of contamination. Aligned
windows are merged into a passage, which counts as a match if its slot values were substituted consistently:
"Ann ... Bob ... Ann" matches "Kim ... Lee ... Kim", but "Kim ... Lee ... Lee" is a different question.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit, size, struct, xxhash64

from pointframe.functions.expressions import to_agg_columns
from pointframe.llm.batches import ColumnBatch, explode_texts, with_text_metrics
from pointframe.llm.bloom import BloomFilter
from pointframe.llm.frames import broadcast_if_small, get_unique_column_name
from pointframe.llm.templates import (
    NAME,
    WINDOW_COLUMNS,
    WORD,
    TemplateExtractor,
    Tokens,
)
from pointframe.runtime import materialize, materialize_step


@dataclass(frozen=True)
class ContaminationRule:
    """A text is contaminated if matching windows cover ``enough_tokens`` of an item or ``enough_share`` of a short one.

    Items shorter than ``window`` must match in full, and items shorter than ``min_item_tokens`` are ignored.
    At most ``max_conflict_share`` of a passage's slots may have inconsistent substitutions. To avoid false positives
    on numeric tables, a passage with substitutions must match half a window of plain words or ``enough_share`` of
    its item.
    """

    window: int = 8
    enough_tokens: int = 12
    enough_share: float = 0.7
    min_item_tokens: int = 5
    max_conflict_share: float = 0.1


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Check each document's full text against ``benchmark`` (``item_id``, ``text``), ignoring case and punctuation.

    Returns one row per input row: ``doc_id``, ``contaminated``, the matched ``item_ids``, the largest fraction of any
    item covered (``coverage``), and whether any match had substituted slot values (``reparameterised``).

    Null and empty texts on either side never match, so an empty benchmark flags no rows. Rows with a null or
    duplicate ``doc_id`` are each evaluated on their own text. Benchmark items are deduplicated, and an item with a
    null id flags documents but is omitted from ``item_ids``. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    contaminated = broadcast_if_small(
        materialize_step(_find_contaminated_documents, texts, benchmark, rule)
    )
    return (
        texts.withColumn("document", _document_key())
        .join(contaminated, "document", "left")
        .selectExpr(
            "doc_id",
            "coverage IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(coverage, 0) AS coverage",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, leaving the input columns unchanged."""
    join_key = get_unique_column_name(docs, "document")
    contaminated = materialize_step(
        _find_contaminated_documents, docs.select("doc_id", "text"), benchmark, rule
    ).selectExpr(f"document AS {join_key}")
    return docs.join(
        broadcast_if_small(contaminated), _document_key() == col(join_key), "anti"
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _extract_token_casing(texts: list[str]) -> tuple[np.ndarray, ColumnBatch]:
    tokens = Tokens(texts)
    return tokens.owner, {
        "word": tokens.values.view(np.int64),
        "is_capital": tokens.is_capitalised,
    }


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> tuple[TemplateExtractor, DataFrame]:
    """Build a template extractor for the benchmark and return it with the benchmark's windows."""
    items = benchmark.select("item_id", col("text").cast("string")).distinct()
    words = explode_texts(
        items.select("text"), _extract_token_casing, "word bigint, is_capital boolean"
    )
    words = materialize(words.distinct())
    uncapitalised, capitalised = (
        words.filter(condition).select("word")
        for condition in ("NOT is_capital", "is_capital")
    )
    base_extractor = TemplateExtractor(
        BloomFilter(uncapitalised), BloomFilter(capitalised), widths=()
    )

    def count_tokens(texts: list[str]) -> ColumnBatch:
        return {
            "item_tokens": np.bincount(
                base_extractor.slots(texts)[0], minlength=len(texts)
            )
        }

    eligible_items = with_text_metrics(items, count_tokens, "item_tokens int").filter(
        col("item_tokens") >= rule.min_item_tokens
    )
    eligible_items = materialize(
        eligible_items.withColumn("item", xxhash64("item_id", "text"))
    )
    width = least("item_tokens", lit(rule.window))
    widths = {
        rule.window,
        *(row[0] for row in eligible_items.select(width).distinct().collect()),
    }
    extractor = replace(base_extractor, widths=tuple(sorted(widths)))
    windows = explode_texts(eligible_items, extractor.windows, WINDOW_COLUMNS)
    return extractor, materialize(windows.filter(size("kinds") == width))


def _merge_matches_into_passages(
    matches: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Merge windows matching at the same offset into passages, and record the item positions ``covered`` by valid ones.

    Each group has at most one entry per item token. A conflict occurs when one value has two different substitutes,
    or two names map to the same name. Names at either end of an item aren't checked, as they may extend into the
    surrounding text. Verbatim window matches always count, regardless of the rest of the passage.
    """
    slots_sql = f"""filter(
        transform(kinds, (kind, i) -> struct(position + i AS at, kind, fillers[i] AS was, refills[i] AS now)),
        slot -> slot.kind != {WORD} AND NOT (slot.kind = {NAME} AND slot.at IN (0, item_tokens - 1)))"""

    def count_distinct(array_column: str, fields: str) -> Column:
        return expr(
            f"size(array_distinct(transform({array_column}, slot -> xxhash64({fields}))))"
        )

    value_conflicts = count_distinct("slots", "slot.was, slot.now") - count_distinct(
        "slots", "slot.was"
    )
    name_collisions = count_distinct("names", "slot.was, slot.now") - count_distinct(
        "names", "slot.now"
    )
    max_conflicts = rule.max_conflict_share * count_distinct("slots", "slot.at")
    is_specific = (2 * size("words") >= rule.window) | (
        size("matched") >= rule.enough_share * col("item_tokens")
    )
    return (
        matches.withColumn(
            "span", expr("sequence(position, position + size(kinds) - 1)")
        )
        .groupBy(
            "document",
            "item",
            "item_id",
            "item_tokens",
            expr("found_at - position AS shift"),
        )
        .agg(
            expr("array_distinct(flatten(collect_set(span))) AS matched"),
            expr(
                "array_distinct(flatten(collect_set(IF(fillers = refills, span, NULL)))) AS verbatim"
            ),
            expr(
                f"array_distinct(flatten(collect_set(filter(span, (at, i) -> kinds[i] = {WORD})))) AS words"
            ),
            expr(f"flatten(collect_set({slots_sql})) AS slots"),
        )
        .withColumn("names", expr(f"filter(slots, slot -> slot.kind = {NAME})"))
        .withColumn(
            "is_credible",
            is_specific & (value_conflicts + name_collisions <= max_conflicts),
        )
        .withColumn("covered", expr("IF(is_credible, matched, verbatim)"))
        .withColumn(
            "changes",
            expr("filter(slots, slot -> is_credible AND slot.was != slot.now)"),
        )
        .withColumn("refilled_at", expr("transform(changes, slot -> slot.at + shift)"))
        .withColumn("copied_at", expr("transform(verbatim, at -> at + shift)"))
    )


def _find_contaminated_documents(
    texts: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per contaminated ``document``."""
    extractor, item_windows = _build_benchmark_windows(benchmark, rule)
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        (extractor, BloomFilter(item_windows.select("template")))
    )

    def extract_candidate_windows(chunk: list[str]) -> tuple[np.ndarray, ColumnBatch]:
        task_extractor, bloom_filter = broadcast_state.value
        return task_extractor.windows(chunk, bloom_filter)

    candidates = explode_texts(
        texts.select(_document_key().alias("document"), "text"),
        extract_candidate_windows,
        WINDOW_COLUMNS,
    )
    candidates = candidates.selectExpr(
        "document", "template", "position AS found_at", "fillers AS refills"
    )
    # A verbatim list of numbers also matches its own template at nearby offsets; don't count that as substitution.
    has_substitutions = "size(array_except(flatten(collect_set(refilled_at)), flatten(collect_set(copied_at)))) > 0"
    return (
        _merge_matches_into_passages(
            candidates.join(broadcast_if_small(item_windows), "template"), rule
        )
        .groupBy("document", "item", "item_id", "item_tokens")
        .agg(
            *to_agg_columns(
                tokens="size(array_distinct(flatten(collect_set(covered))))",
                refilled=has_substitutions,
            )
        )
        .filter(
            col("tokens")
            >= least(lit(rule.enough_tokens), rule.enough_share * col("item_tokens"))
        )
        .groupBy("document")
        .agg(
            expr("sort_array(collect_set(item_id)) AS item_ids"),
            expr("max(tokens / item_tokens) AS coverage"),
            expr("any(refilled) AS reparameterised"),
        )
    )
