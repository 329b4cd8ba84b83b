"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Each token is masked in turn and predicted from its left and right context, and the log-probabilities are summed. The
model is trained on the full corpus: the vocabulary is built from all token counts, each task trains a replica of the
network on its partition, and Spark periodically averages the replicas. Only the network is bounded in size, so the
counts stay in a Spark table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    md5,
    pmod,
    unhex,
    xxhash64,
)

from pointframe.llm.batches import (
    VECTOR_SCHEMA,
    ColumnBatch,
    explode_texts,
    map_batches,
    sum_vectors,
    iter_text_slices,
    split_vector_into_blocks,
    with_text_metrics,
)
from pointframe.llm.frames import broadcast_if_small, get_unique_column_name
from pointframe.llm.texts import (
    TextBatch,
    class_table,
    hash_spans,
    lower_table,
    segment_ids,
    token_spans,
)
from pointframe.llm.window_network import Architecture, WindowNetwork
from pointframe.runtime import materialize

_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each epoch reads every document and masks ``mask_rate`` of its tokens, one at a time.

    Parameter averaging only works well while the replicas stay in the same loss basin, so each epoch randomly splits
    the documents into ``phases`` and averages the replicas after each one. Replicas diverge most early in training,
    so they are also averaged after about ``warm_up_tokens``.
    """

    epochs: int = 1
    mask_rate: float = 1.0
    warm_up_tokens: int = 500_000
    batch_size: int = 256
    learning_rate: float = 0.3
    seed: int = 0
    phases: int = 4


def _tokenize(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the lowercased tokens (runs of letters, digits or symbols) and each text's token offsets."""
    batch = TextBatch(texts)
    starts, ends = token_spans(class_table().take(batch.points))
    return hash_spans(lower_table().take(batch.points), starts, ends).view(
        np.int64
    ), batch.split(starts)


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: a network sized by its architecture, plus corpus-wide ``token_counts``.

    The ``frequent`` tokens get dedicated ids in the lower half of the id range; rare tokens are hashed into the upper
    half. A shared id's probability is split among its tokens by count with add-one smoothing; ``log_shares`` holds
    the log share of an unseen token. The counts are a materialized table that lives as long as its ``scratch_scope``.
    """

    architecture: Architecture
    frequent: np.ndarray
    log_shares: np.ndarray
    parameters: np.ndarray
    token_counts: DataFrame | None

    def broadcast(self) -> Broadcast[MaskedModel]:
        """Broadcast the model to the executors, excluding the ``token_counts`` DataFrame."""
        return self.token_counts.sparkSession.sparkContext.broadcast(
            replace(self, token_counts=None)
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.frequent)

    @cached_property
    def _network(self) -> WindowNetwork:
        return WindowNetwork(self.architecture, self.parameters)

    def examples(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's context and id, and each text's token offsets."""
        tokens, bounds = _tokenize(texts)
        ids = self._index.get_indexer(tokens)
        half_vocab = self.architecture.n_ids // 2
        ids = np.where(ids < 0, half_vocab + (tokens & (half_vocab - 1)), ids)
        return self.architecture.contexts(ids, bounds), ids, bounds

    def rare_tokens(self, texts: Sequence[str]) -> tuple[np.ndarray, ColumnBatch]:
        """Return text indices and per-text counts of each rare token. ``is_first`` flags each text's first row."""
        tokens, bounds = _tokenize(texts)
        is_rare = self._index.get_indexer(tokens) < 0
        codes, unique_tokens = pd.factorize(tokens[is_rare])
        pairs, occurrences = np.unique(
            segment_ids(bounds)[is_rare] * len(unique_tokens) + codes,
            return_counts=True,
        )
        text_ids, codes = np.divmod(pairs, len(unique_tokens))
        return text_ids, {
            "token": unique_tokens[codes],
            "occurrences": occurrences,
            "is_first": np.diff(text_ids, prepend=-1) > 0,
        }

    def score(self, texts: Sequence[str]) -> ColumnBatch:
        """Compute the ``with_pseudo_likelihood`` columns before count adjustment, treating rare tokens as unseen."""
        contexts, ids, bounds = self.examples(texts)
        token_log_probs = self._network.log_probabilities(
            contexts, ids
        ) + self.log_shares.take(ids)
        totals = np.bincount(segment_ids(bounds), token_log_probs, len(texts))
        counts = np.diff(bounds)
        perplexities = pa.array(
            np.exp(-totals / np.maximum(counts, 1)), mask=counts == 0
        )
        return {
            "n_tokens": counts,
            "log_likelihood": totals,
            "pseudo_perplexity": perplexities,
        }


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        partial_counts = [
            np.unique(_tokenize(texts)[0], return_counts=True)
            for _, texts in iter_text_slices(batch["text"])
        ]
        tokens, counts = map(np.concatenate, zip(*partial_counts))
        codes, unique_tokens = pd.factorize(tokens)
        yield {
            "token": unique_tokens,
            "count": np.bincount(codes, counts).astype(np.int64),
        }


def _init_model(
    texts: DataFrame, architecture: Architecture, seed: int
) -> tuple[MaskedModel, int]:
    """Return a model initialized from unigram frequencies, and the total token count of the corpus."""
    half_vocab = architecture.n_ids // 2
    token_counts = map_batches(texts, _count_tokens, "token bigint, count bigint")
    token_counts = materialize(
        token_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    top_tokens = (
        token_counts.orderBy(desc("count"), "token").limit(half_vocab).toArrow()
    )
    buckets = (
        token_counts.groupBy(pmod("token", lit(half_vocab)))
        .agg(F.sum("count"), count("*"))
        .toArrow()
    )
    frequent, top_counts, bucket_ids, *totals = (
        column.to_numpy() for column in (*top_tokens.columns, *buckets.columns)
    )
    # Give every id a pseudocount for one unseen token, so no token has zero probability.
    counts, tokens_per_id = np.ones((2, architecture.n_ids))
    counts[: len(frequent)] += top_counts
    for stat, bucket_totals, frequent_totals in zip(
        (counts, tokens_per_id), totals, (top_counts, 1)
    ):
        stat[half_vocab + bucket_ids] += bucket_totals
        np.subtract.at(stat, half_vocab + frequent % half_vocab, frequent_totals)
    parameters = WindowNetwork.from_counts(architecture, counts, seed).parameters
    log_shares = np.where(
        np.arange(architecture.n_ids) < half_vocab,
        0,
        -np.log(counts + tokens_per_id - 1),
    )
    return MaskedModel(
        architecture, frequent, log_shares, parameters, token_counts
    ), int(totals[0].sum())


def _train_and_average(
    model: MaskedModel, texts: DataFrame, config: TrainingConfig
) -> MaskedModel:
    """Train one replica per task and average the parameter updates, weighted by the number of training tokens."""
    broadcast_model = model.broadcast()

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        base_model = broadcast_model.value
        rng = np.random.default_rng(config.seed)
        n_examples = 0
        network = WindowNetwork(base_model.architecture, base_model.parameters)
        for contexts, ids, _ in (
            base_model.examples(text_slice)
            for batch in batches
            for _, text_slice in iter_text_slices(batch["text"])
        ):
            masked_indices = rng.permutation(
                np.flatnonzero(rng.random(len(ids)) < config.mask_rate)
            )
            contexts = contexts.take(masked_indices, axis=0)
            ids = ids.take(masked_indices)
            for start in range(0, len(masked_indices), config.batch_size):
                minibatch = slice(start, start + config.batch_size)
                network.learn(contexts[minibatch], ids[minibatch], config.learning_rate)
            n_examples += len(masked_indices)
        if n_examples:
            yield split_vector_into_blocks(
                n_examples * np.append(network.parameters - base_model.parameters, 1)
            )

    sums = sum_vectors(
        map_batches(texts, train_partition, VECTOR_SCHEMA), len(model.parameters) + 1
    )
    broadcast_model.unpersist()
    return replace(
        model,
        parameters=(model.parameters + sums[:-1] / max(sums[-1], 1)).astype(np.float32),
    )


def fit_masked_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    config: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Train a model on the full ``text`` of every row, including duplicates. Null and empty texts are ignored.

    As with any parallel gradient descent, the weights depend slightly on how the rows are partitioned. An empty
    table produces a model with a uniform distribution over ids.
    """
    texts = docs.select(col("text").cast("string"))
    model, n_tokens = _init_model(texts, architecture, config.seed)
    phase_bounds = {
        _SAMPLING_BUCKETS * phase // config.phases for phase in range(config.phases + 1)
    }
    warm_up_end = min(
        _SAMPLING_BUCKETS * config.warm_up_tokens // max(n_tokens, 1), _SAMPLING_BUCKETS
    )
    for epoch in range(config.epochs):
        seed = config.seed + epoch
        bucket = pmod(xxhash64("text", lit(seed)), lit(_SAMPLING_BUCKETS))
        for start, end in pairwise(
            sorted(phase_bounds if epoch else phase_bounds | {warm_up_end})
        ):
            model = _train_and_average(
                model,
                texts.where(bucket.between(start, end - 1)),
                replace(config, seed=seed),
            )
    return model


def _count_gains(
    texts: DataFrame, token_counts: DataFrame, broadcast_model: Broadcast[MaskedModel]
) -> DataFrame:
    """Compute the log-likelihood ``gain`` for each text ``digest`` from the corpus counts of its rare tokens."""
    schema = "token bigint, occurrences bigint, is_first boolean"
    return (
        explode_texts(
            texts,
            lambda text_slice: broadcast_model.value.rare_tokens(text_slice),
            schema,
        )
        .join(broadcast_if_small(token_counts), "token", "left")
        .groupBy("digest")
        # Each duplicate of a text emits its own rows, one flagged is_first, so divide by the number of duplicates.
        .agg(
            expr(
                "sum(occurrences * log1p(coalesce(count, 0))) / count_if(is_first) AS gain"
            )
        )
    )


def with_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (summed over all tokens in the text) and ``pseudo_perplexity``.

    Lower perplexity means closer to the corpus. A null or blank text has no tokens, log-likelihood 0 and null
    perplexity. Identical texts get the same scores. Other columns pass through unless an output column replaces them.
    """
    broadcast_model = model.broadcast()
    text = col("text").cast("string")
    digest = unhex(md5(text))
    join_key = get_unique_column_name(docs, "digest")
    gain_col = get_unique_column_name(docs, "gain")
    texts = docs.select(digest.alias("digest"), text)
    gains = materialize(_count_gains(texts, model.token_counts, broadcast_model)).toDF(
        join_key, gain_col
    )
    schema = "n_tokens bigint, log_likelihood double, pseudo_perplexity double"
    scored = with_text_metrics(
        docs, lambda text_slice: broadcast_model.value.score(text_slice), schema
    )
    return (
        scored.withColumn(join_key, digest)
        .join(broadcast_if_small(gains), join_key, "left")
        .withColumn("log_likelihood", expr(f"log_likelihood + coalesce({gain_col}, 0)"))
        .withColumn(
            "pseudo_perplexity", expr("exp(-log_likelihood / nullif(n_tokens, 0))")
        )
        .drop(join_key, gain_col)
    )
