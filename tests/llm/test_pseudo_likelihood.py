import math
import random
from collections import Counter

import numpy as np
import pytest

from rollbook.llm.pseudo_likelihood import fit_masked_model, score_documents
from rollbook.llm.window_network import Architecture, WindowNetwork
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

TINY_ARCHITECTURE = Architecture(reach=2, inputs=40, width=8, hidden=16, branches=4)


def make_random_network():
    num_parameters = sum(map(math.prod, TINY_ARCHITECTURE.shapes))
    return WindowNetwork(
        TINY_ARCHITECTURE, np.random.default_rng(1).normal(0, 0.5, num_parameters)
    )


def generate_paired_text(seed):
    """Generate random word pairs in which ``openN`` is always followed by ``closeN``."""
    return " ".join(
        f"open{n} close{n}" for n in random.Random(seed).choices(range(5), k=40)
    )


def test_class_probabilities_sum_to_one():
    contexts = np.tile([3, 0, 7, 7], (16, 1))
    assert np.exp(
        make_random_network().log_probabilities(contexts, np.arange(16))
    ).sum() == (pytest.approx(1))


def test_backpropagation_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    batch = rng.integers(0, 40, (30, 4)), np.sort(rng.integers(0, 16, 30))

    def loss(delta):
        return (
            -WindowNetwork(TINY_ARCHITECTURE, network.parameters + delta)
            .log_probabilities(*batch)
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6
        for step in np.eye(len(network.parameters)) * 1e-6
    ]
    assert network.gradient(*batch) == pytest.approx(numerical_gradient, abs=1e-6)


def test_predicts_unseen_text_from_bidirectional_context(spark):
    docs = documents(spark, [(n, generate_paired_text(n)) for n in range(300)])
    model = fit_masked_model(docs, TINY_ARCHITECTURE, rounds=2, batch_words=64)
    reversed_text = " ".join(reversed(generate_paired_text("unseen").split()))
    scores_df = score_documents(
        documents(spark, [(1, generate_paired_text("unseen")), (2, reversed_text)]),
        model,
    )
    (_, forward_perplexity), (_, reversed_perplexity) = rows(
        scores_df, "doc_id", "pseudo_perplexity"
    )
    # With unidirectional context, every second word would be a 1-in-5 guess (perplexity sqrt(5)).
    assert forward_perplexity < 1.2 < math.sqrt(5) < 10 < reversed_perplexity


@pytest.mark.parametrize("max_frequent_words", [1, 100, 10**6])
def test_untrained_model_scores_words_by_unigram_probability(spark, max_frequent_words):
    texts = [generate_text(50, n) for n in range(20)]
    docs = documents(spark, enumerate(texts))
    counts = Counter(" ".join(texts).split())
    model = fit_masked_model(
        docs, TINY_ARCHITECTURE, epochs=0, max_frequent_words=max_frequent_words
    )
    texts.append("Unheard, " + texts[0].upper())
    unigram_probs = (
        [max(counts[word], 1) / 1001 for word in text.lower().split()] for text in texts
    )
    expected = [np.log(doc_probs).sum() for doc_probs in unigram_probs]
    scores_df = score_documents(documents(spark, enumerate(texts)), model)
    assert [row[2] for row in rows(scores_df)] == pytest.approx(expected, rel=1e-5)


def test_scores_are_independent_of_row_order_and_partitioning(spark, scattered):
    model = fit_masked_model(
        documents(spark, EDGE_CASE_ROWS),
        TINY_ARCHITECTURE,
        rounds=1,
        max_frequent_words=999,
    )
    baseline = rows(score_documents(documents(spark, EDGE_CASE_ROWS, 1), model))
    repartitioned = rows(
        score_documents(documents(spark, EDGE_CASE_ROWS[::-1], 6), model)
    )
    assert len(baseline) == len(EDGE_CASE_ROWS)
    assert [row[2] for row in baseline] == pytest.approx(
        [row[2] for row in repartitioned], rel=1e-5
    )
    assert baseline[1][1] == 170_000
    assert baseline[2:5] == [(n, 0, 0, None) for n in range(1000, 1003)]


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, records):
    docs = documents(spark, records)
    scores_df = score_documents(
        docs, fit_masked_model(docs, TINY_ARCHITECTURE, rounds=1)
    )
    assert rows(scores_df) == [(1, 0, 0, None)] * len(records)
