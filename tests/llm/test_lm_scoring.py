"""Test the language model's gradient, normalization, token counts and held-out performance."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm import log_bilinear
from stallbook.llm.lm_scoring import ModelConfig, score_documents, train_language_model
from stallbook.llm.log_bilinear import LogBilinear, Scorer
from stallbook.llm.queries import language_model_scores
from stallbook.llm.statements import UNIGRAM_SCORES_SQL
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    random_text,
    run_sql,
    sample_rows,
    drop_null_ids,
)
from tests.support import assert_same_result, values

SMALL_ARCHITECTURE = ModelConfig(
    own_symbols=20, shared_symbols=7, dimension=4, stages=1, frequent_tokens=50
)


def reference_tokens(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def reference_scores(network, context):
    input_embeddings, position_weights, output_embeddings, biases = network.parts(
        network.weights
    )
    return (
        output_embeddings @ (input_embeddings[list(context)].ravel() @ position_weights)
        + biases
    )


def test_gradient_matches_finite_differences_of_nce_objective():
    rng = np.random.default_rng(0)
    network = LogBilinear.untrained(np.full(6, 1 / 6), context=2, dimension=3)
    network = replace(network, weights=rng.normal(size=network.weights.shape))
    contexts, targets, noise = (
        rng.integers(6, size=shape) for shape in ((2, 5, 2), (2, 5), (2, 4))
    )

    def objective(weights):
        total = 0
        for group, example in np.ndindex(targets.shape):
            logits = reference_scores(
                replace(network, weights=weights), contexts[group, example]
            )
            logits = logits - np.log(4)
            total -= np.log1p(np.exp(-logits[targets[group, example]]))
            total -= np.log1p(np.exp(logits[noise[group]])).sum()
        return total

    perturbations = 1e-6 * np.eye(len(network.weights))
    differences = [
        objective(network.weights + h) - objective(network.weights - h)
        for h in perturbations
    ]
    gradient = network.gradient(contexts, targets, noise)
    assert gradient == pytest.approx(np.array(differences) / 2e-6, abs=1e-5)


@pytest.mark.parametrize("spread", [0.5, 20])
def test_probabilities_sum_to_one_regardless_of_cache_state(monkeypatch, spread):
    monkeypatch.setattr(log_bilinear, "KNOWN_CONTEXTS", 7)
    network = LogBilinear.untrained(np.arange(1, 6) / 15, context=2, dimension=3)
    network.weights[5:] = np.random.default_rng(0).normal(
        0, spread**0.5, len(network.weights) - 5
    )
    scorer = Scorer(network)
    trigrams = np.array(list(np.ndindex(5, 5, 5)))
    for _ in range(2):
        probabilities = np.exp(
            scorer.log_probabilities(trigrams[:, :2], trigrams[:, 2])
        )
        assert probabilities.reshape(25, 5).sum(axis=1) == pytest.approx(1, abs=1e-3)


def test_scores_match_per_token_reference(spark):
    training_rows = make_edge_case_rows([random_text(n) for n in range(10)])
    rows = make_edge_case_rows(
        [random_text(0), random_text(99, 3000), "Never SEEN before"]
    )
    model = train_language_model(
        make_documents_df(spark, training_rows), SMALL_ARCHITECTURE
    )
    counts = Counter(
        token for _, text in training_rows for token in reference_tokens(text)
    )
    _, symbols = model.vocabulary.encode(pa.array(list(counts)))
    oov_mass = np.repeat(
        [0, 0.5], [SMALL_ARCHITECTURE.own_symbols, SMALL_ARCHITECTURE.shared_symbols]
    )
    masses = np.bincount(symbols, np.array(list(counts.values())) + 0.5) + oov_mass
    assert list(model.masses) == list(masses)

    def compute_expected_scores(text):
        tokens = reference_tokens(text)
        context = (0, 0)
        score = 0
        for token, symbol in zip(tokens, model.vocabulary.encode(pa.array(tokens))[1]):
            weights = np.exp(reference_scores(model.network, context)) * masses
            prob_given_symbol = (counts[token] + 0.5) / masses[symbol]
            score += math.log10(weights[symbol] / weights.sum() * prob_given_symbol)
            context = symbol, context[0]
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        return (
            len(tokens),
            num_known,
            pytest.approx(base_score),
            pytest.approx(score, rel=1e-5),
        )

    expected = [
        (doc_id, *compute_expected_scores(text))
        for doc_id, text in sorted(drop_null_ids(rows))
    ]
    assert values(score_documents(make_documents_df(spark, rows), model)) == expected


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = train_language_model(make_documents_df(spark, []), SMALL_ARCHITECTURE)
    scores_df = score_documents(make_documents_df(spark, [(1, "a b")]), model)
    assert values(scores_df) == [
        (1, 3, 0, pytest.approx(0), pytest.approx(3 * math.log10(1 / 8)))
    ]


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_snapshot
):
    ids = [doc_id for doc_id, _ in sample_rows(sample_snapshot)]
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 5 == 1 for n in ids]}
    )
    result_df = language_model_scores(spark, sample_snapshot)
    expected = run_sql(sample_snapshot, UNIGRAM_SCORES_SQL, folds=folds)
    assert_same_result(result_df.drop("score"), expected)
    assert (
        values(result_df.filter("held_out"), "sum(score - base_score) / sum(n_tokens)")[
            0
        ]
        > 0.05
    )
