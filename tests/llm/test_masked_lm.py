"""Tests for the masked language model, evaluated on held-out documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from chargebook.llm.masked_lm import score_documents, train_masked_model
from chargebook.llm.window_network import NetworkShape, WindowNetwork, initial_weights
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents, words_of

# Each verb has a unique subject and object, so a word is predictable from left or right context.
TRIPLES = [(f"{c}a{c}", f"{c}o{c}", f"{c}u{c}") for c in "bdfgklmnprst"]
WORDS = [word for triple in TRIPLES for word in triple]


def generate_triple_text(seed) -> str:
    return " ".join(
        word
        for triple in random.Random(seed).choices(TRIPLES, k=100)
        for word in triple
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(n, generate_triple_text(n)) for n in range(3000)])


@pytest.fixture(scope="module")
def model(corpus):
    return train_masked_model(corpus)


def score_texts(spark, model, texts, column="pseudo_perplexity"):
    rows_by_id = collect_by_id(
        score_documents(documents(spark, enumerate(texts)), model)
    )
    return [rows_by_id[doc_id][column] for doc_id in range(len(texts))]


def test_held_out_perplexity_is_below_unigram_and_shuffled_baselines(
    spark, corpus, model
):
    text = generate_triple_text("held out")
    # Deliberately corrupt the word order.
    shuffled = " ".join(random.Random(1).sample(text.split(), 300))
    perplexity, shuffled_perplexity = score_texts(spark, model, [text, shuffled])
    (unigram_perplexity,) = score_texts(
        spark, train_masked_model(corpus, n_stages=0), [text]
    )
    assert unigram_perplexity == pytest.approx(len(WORDS), rel=0.05)
    assert perplexity < 2 and shuffled_perplexity > unigram_perplexity


def test_predictions_use_bidirectional_context(spark, model):
    texts = ["bab bob bub", "dad bob bub", "bab bob dud"]
    correct, wrong_start, wrong_end = score_texts(spark, model, texts)
    assert 2 * correct < min(wrong_start, wrong_end)


def test_context_excludes_masked_word_and_next_document(spark, model):
    log_likelihoods = score_texts(spark, model, WORDS, "pseudo_log_likelihood")
    assert sum(map(math.exp, log_likelihoods)) == pytest.approx(1, abs=0.01)


def test_gradient_matches_finite_differences():
    shape = NetworkShape(n_inputs=5, n_outputs=4, n_embedded=2, n_hidden=3)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(initial_weights(shape, np.ones(4), seed=0)))
    examples = rng.integers(0, 5, (20, 4)), rng.integers(0, 4, 20)

    def loss(params):
        return -WindowNetwork(shape, params).log_probabilities(*examples).mean()

    steps = np.eye(len(weights)) * 1e-6
    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert WindowNetwork(shape, weights).gradient(*examples) == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_edge_case_rows_with_truncated_vocabulary(odd_docs):
    rows = score_documents(
        odd_docs, train_masked_model(odd_docs, vocabulary_size=50)
    ).collect()
    expected = [(doc_id, len(words_of(text))) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert_same_rows([row[:2] for row in rows], expected)
    assert {row[2:] for row in rows if not row.n_tokens} == {(0, None)}
    assert all(1 < row.pseudo_perplexity < math.inf for row in rows if row.n_tokens)


@pytest.mark.parametrize("vocabulary_size", [0, 1, 100])
def test_out_of_vocabulary_word_is_scored_by_unigram_count(spark, vocabulary_size):
    # Synthetic words and gibberish, all with the same suffix.
    docs = documents(
        spark, enumerate(["walking " * 20, "singing " * 6, "singing xqzing"])
    )
    model = train_masked_model(docs, vocabulary_size, n_stages=0)
    texts = ["walking", "singing", "xqzing", "unseeing"]
    log_likelihoods = score_texts(spark, model, texts, "pseudo_log_likelihood")
    assert np.exp(log_likelihoods) * (28 + NetworkShape().n_outputs) == pytest.approx(
        [20, 7, 1, 1], rel=1e-5
    )


def test_unigram_scores_are_per_row_regardless_of_doc_id(odd_docs):
    counts = Counter(word for _, text, _ in EDGE_CASE_ROWS for word in words_of(text))
    total = counts.total() + NetworkShape().n_outputs
    expected = sorted(
        (str(doc_id), sum(math.log(counts[word] / total) for word in words_of(text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    model = train_masked_model(odd_docs, vocabulary_size=50, n_stages=0)
    rows = score_documents(odd_docs, model).collect()
    actual = sorted((str(row.doc_id), row.pseudo_log_likelihood) for row in rows)
    assert actual == [
        (doc_id, pytest.approx(score, rel=1e-6)) for doc_id, score in expected
    ]


def test_empty_table(spark, no_docs):
    model = train_masked_model(no_docs)
    assert score_documents(no_docs, model).collect() == []
    assert score_texts(spark, model, ["never seen"]) == [
        pytest.approx(NetworkShape().n_outputs)
    ]
