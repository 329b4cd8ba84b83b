import math
import random
import tracemalloc

import numpy as np
import pytest

from pointframe.llm import pseudo_likelihood
from pointframe.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    with_pseudo_likelihood,
)
from pointframe.llm.queries import document_likelihood
from pointframe.llm.window_network import Architecture, WindowNetwork
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)

TINY_ARCHITECTURE = Architecture(id_bits=4, radius=2, embedding_size=3, hidden_size=5)
SMALL_ARCHITECTURE = Architecture(id_bits=6)


def random_network(seed):
    size = len(WindowNetwork(TINY_ARCHITECTURE).parameters)
    return WindowNetwork(
        TINY_ARCHITECTURE, np.random.default_rng(seed).normal(0, 0.5, size)
    )


def generate_sentences(count, seed):
    """Generate sentences in a toy language where the verb determines both the subject and the object."""
    rng = random.Random(seed)
    triples = [
        "cat chases mouse",
        "cook stirs soup",
        "pilot lands plane",
        "bee visits rose",
    ]
    return " ".join(
        "the {} {} a {} .".format(*rng.choice(triples).split()) for _ in range(count)
    )


def test_probabilities_sum_to_one_and_initialize_to_token_frequencies():
    contexts = np.tile([3, 16, 0, 9], (16, 1))
    ids = np.arange(16)
    assert np.exp(
        random_network(0).log_probabilities(contexts, ids)
    ).sum() == pytest.approx(1, abs=1e-5)
    untrained = WindowNetwork.from_counts(TINY_ARCHITECTURE, ids + 1.0, seed=0)
    assert np.exp(untrained.log_probabilities(contexts, ids)) == pytest.approx(
        (ids + 1) / 136, rel=1e-4
    )


def test_training_step_follows_numerical_gradient():
    example = (np.array([[3, 16, 0, 9]]), np.array([5]))
    network = random_network(1)
    before = network.parameters.copy()
    deltas = 0.01 * np.eye(len(network.parameters))

    def log_likelihood(parameters):
        return WindowNetwork(TINY_ARCHITECTURE, parameters).log_probabilities(*example)[
            0
        ]

    gradient = (
        np.array(
            [
                log_likelihood(before + delta) - log_likelihood(before - delta)
                for delta in deltas
            ]
        )
        / 0.02
    )
    network.learn(*example, rate=1)
    step = network.parameters - before
    significant = np.abs(gradient) > 1e-2
    assert (step[gradient == 0] == 0).all() and significant.sum() > 50
    assert (
        (step[significant] / gradient[significant] > 0.4)
        & (step[significant] / gradient[significant] < 1.02)
    ).all()


@pytest.mark.parametrize("architecture", [TINY_ARCHITECTURE, SMALL_ARCHITECTURE])
def test_training_steps_match_per_token_adagrad_reference(architecture):
    rng = np.random.default_rng(2)
    n_ids = architecture.n_ids
    layers = [rng.normal(0, 0.3, shape) for shape in architecture.shapes()]
    embeddings, weights, bias, nodes, node_bias = layers
    network = WindowNetwork(architecture, np.concatenate(layers, axis=None))
    squared_grad_sums = [np.ones(len(layer)) for layer in layers]
    for _ in range(3):
        contexts = rng.integers(0, n_ids + 1, (40, 4))
        targets = rng.integers(0, n_ids, 40)
        gradients, grad_weights, grad_bias = [], 0, 0
        for context, target in zip(contexts, targets):
            inputs = embeddings[context].ravel()
            hidden, grad_hidden, node = (
                np.tanh(inputs @ weights + bias[0]),
                0,
                n_ids + target,
            )
            while node > 1:
                node, branch = divmod(node, 2)
                error = branch - 1 / (
                    1 + np.exp(-nodes[node] @ hidden - node_bias[node])
                )
                gradients += [(3, node, error * hidden), (4, node, error)]
                grad_hidden += error * nodes[node] * (1 - hidden**2)
            gradients += [
                (0, *pair)
                for pair in zip(context, (weights @ grad_hidden).reshape(4, -1))
            ]
            grad_weights, grad_bias = (
                grad_weights + np.outer(inputs, grad_hidden),
                grad_bias + grad_hidden,
            )
        gradients += [(1, *pair) for pair in enumerate(grad_weights)] + [
            (2, 0, grad_bias)
        ]
        for layer, row, gradient in gradients:
            squared_grad_sums[layer][row] += gradient @ gradient
        for layer, row, gradient in gradients:
            layers[layer][row] += (
                0.3 * gradient / math.sqrt(squared_grad_sums[layer][row])
            )
        network.learn(contexts, targets, 0.3)
    np.testing.assert_allclose(
        network.parameters, np.concatenate(layers, axis=None), rtol=0, atol=1e-4
    )


def test_training_step_keeps_one_copy_of_path_vectors_in_memory():
    architecture = Architecture()
    batch_size = TrainingConfig().batch_size
    network = WindowNetwork(architecture)
    ids = np.random.default_rng(3).integers(0, architecture.n_ids, batch_size)
    contexts = architecture.contexts(ids, np.array([0, batch_size]))
    tracemalloc.start()
    try:
        network.learn(contexts, ids, 0.3)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # All other allocations in a step total less than twice the size of the path vectors.
    assert (
        peak_bytes
        < 3
        * batch_size
        * architecture.id_bits
        * architecture.hidden_size
        * network.parameters.itemsize
    )


def test_contexts_exclude_target_token_and_other_texts():
    contexts = TINY_ARCHITECTURE.contexts(
        np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4])
    )
    assert contexts.tolist() == [
        [16, 16, 2, 3],
        [16, 1, 3, 16],
        [1, 2, 16, 16],
        [16, 16, 16, 16],
    ]


@pytest.mark.parametrize("warm_up_tokens", [0, 10_000])
def test_model_learns_bidirectional_context_and_generalizes(spark, warm_up_tokens):
    corpus = documents(spark, [generate_sentences(300, seed) for seed in range(60)])
    model = fit_masked_model(
        corpus, SMALL_ARCHITECTURE, TrainingConfig(warm_up_tokens=warm_up_tokens)
    )
    held_out = generate_sentences(40, 99)
    shuffled = " ".join(random.Random(0).sample(held_out.split(), 240))
    texts = [
        held_out,
        shuffled,
        generate_text(200, 1),
        "the cat chases a mouse .",
        "the bee chases a mouse .",
    ]
    rows = collect_by_doc_id(with_pseudo_likelihood(documents(spark, texts), model))
    assert (
        rows[0].pseudo_perplexity < 1.2
        and min(rows[1].pseudo_perplexity, rows[2].pseudo_perplexity) > 20
    )
    assert rows[3].log_likelihood > rows[4].log_likelihood + 2

    network, (_, ids, _) = WindowNetwork(
        SMALL_ARCHITECTURE, model.parameters
    ), model.examples([held_out])
    padded = (
        [SMALL_ARCHITECTURE.n_ids] * 2 + ids.tolist() + [SMALL_ARCHITECTURE.n_ids] * 2
    )
    contexts = [padded[n : n + 2] + padded[n + 3 : n + 5] for n in range(240)]
    expected = sum(
        network.log_probabilities(np.array([contexts[n]]), ids[[n]])[0]
        for n in range(240)
    )
    assert (rows[0].n_tokens, rows[0].log_likelihood) == (
        240,
        pytest.approx(expected, abs=1e-3),
    )


def test_rare_tokens_split_shared_id_probability_by_count(spark, any_limits):
    counts = {str(1000 + n): n for n in range(1, 41)}
    model = fit_masked_model(
        documents(spark, [f"{word} " * count for word, count in counts.items()]),
        TINY_ARCHITECTURE,
    )
    network = WindowNetwork(TINY_ARCHITECTURE, model.parameters)
    words = [*counts, "unseen"]
    word_to_id = dict(zip(words, model.examples(words)[1]))

    def log_share(word):
        bucket_total = sum(
            count + 1
            for other, count in counts.items()
            if word_to_id[other] == word_to_id[word]
        )
        return (
            math.log((counts.get(word, 0) + 1) / (bucket_total + 1))
            if word_to_id[word] >= TINY_ARCHITECTURE.n_ids // 2
            else 0
        )

    def expected_score(text):
        return network.log_probabilities(*model.examples([text])[:2]).sum() + sum(
            map(log_share, text.split())
        )

    texts = [*words, *["1022 1040 1022 unseen 1003"] * 3]
    docs = with_clashing_columns(documents(spark, texts), "digest", "gain")
    rows = collect_by_doc_id(with_pseudo_likelihood(docs, model))
    assert [rows[n].log_likelihood for n in range(len(texts))] == pytest.approx(
        list(map(expected_score, texts)), abs=1e-3
    )
    for row in rows.values():
        assert row.pseudo_perplexity == pytest.approx(
            math.exp(-row.log_likelihood / row.n_tokens)
        )
        assert list(row.asDict()) == [
            *docs.columns,
            "n_tokens",
            "log_likelihood",
            "pseudo_perplexity",
        ]


def test_training_targets_each_token_once_and_parallelizes_every_phase(
    spark, monkeypatch
):
    phases = []
    sum_vectors = pseudo_likelihood.sum_vectors

    def sum_vectors_spy(blocks, size):
        sums = sum_vectors(blocks, size)
        phases.append((blocks.filter("block = 0").count(), sums[-1]))
        return sums

    monkeypatch.setattr(pseudo_likelihood, "sum_vectors", sum_vectors_spy)
    corpus = documents(spark, [generate_sentences(10, seed) for seed in range(200)])
    fit_masked_model(corpus, TINY_ARCHITECTURE, TrainingConfig(warm_up_tokens=1500))
    replica_counts, target_counts = zip(*phases)
    assert sum(target_counts) == 200 * 60
    assert replica_counts == (2,) * 5


def test_all_sample_documents_have_finite_scores(spark, corpus_dir, sample_texts):
    rows = collect_by_doc_id(document_likelihood(spark, corpus_dir))
    assert rows.keys() == sample_texts.keys()
    assert all(-math.inf < row.log_likelihood < 0 for row in rows.values())
    assert all(
        row.n_tokens >= len(sample_texts[doc_id].split())
        for doc_id, row in rows.items()
    )


def test_handles_edge_case_inputs(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000]
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in texts] * 2), "n_tokens", "token"
    )
    rows = (
        with_pseudo_likelihood(docs, fit_masked_model(docs, SMALL_ARCHITECTURE))
        .drop("text")
        .collect()
    )
    assert [
        (row.n_tokens, row.log_likelihood, row.pseudo_perplexity) for row in rows[:3]
    ] == [(0, 0, None)] * 3
    assert rows[-1].n_tokens == 300_000 and all(row.token == "mine" for row in rows)
    scores = [row.log_likelihood for row in rows]
    assert scores[: len(texts)] == pytest.approx(scores[len(texts) :], rel=1e-4)

    empty_df = documents(spark, [])
    model = fit_masked_model(empty_df, SMALL_ARCHITECTURE)
    assert with_pseudo_likelihood(empty_df, model).collect() == []
    assert model.score(["any words"])["pseudo_perplexity"].to_pylist() == [
        pytest.approx(SMALL_ARCHITECTURE.n_ids, rel=1e-4)
    ]
