"""Gradient checks for the recurrent network and held-out accuracy tests for toxicity scoring."""

import random

import numpy as np
import pyarrow as pa
import pytest

from eventimpact.llm import toxicity
from eventimpact.llm.recurrent import EncodedBatch, Network, NetworkConfig
from eventimpact.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import documents, generate_text

# Insults made up for the test: one stem with several suffixes.
INSULTS = ["grobnak", "grobnakel", "grobnakish", "grobnakor"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def sample_text(rng, is_toxic):
    words = generate_text(rng, rng.randint(5, 150)).split()
    for _ in range(2 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def collect_toxicity_scores(spark, network, rows):
    return score_toxicity(documents(spark, rows), network).collect()


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(3)
    labels = [(n, int(n % 5 == 0)) for n in range(600)]
    rows = [(n, sample_text(rng, is_toxic)) for n, is_toxic in labels] + [
        (700, None),
        (None, "x"),
    ]
    labels += [(700, 0), (5, None), (None, 1), labels[0]]
    return fit_toxicity(
        documents(spark, rows + rows[:3]), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(NetworkConfig(window=5, hidden=3, bucket_bits=2))
    network.weights = {
        name: rng.normal(0, 0.6, w.shape) for name, w in network.weights.items()
    }
    vectors = rng.normal(size=(5, 4, 8))
    d_logits = rng.normal(size=4)
    gradients, d_vectors = network.backward(network.forward(vectors), d_logits)
    pairs = [(network.weights[name], gradient) for name, gradient in gradients.items()]
    for values, gradient in [*pairs, (vectors, d_vectors)]:
        direction = rng.normal(size=values.shape)
        baseline_logits = network.forward(vectors).logits
        values += 1e-7 * direction
        numerical_derivative = (
            (network.forward(vectors).logits - baseline_logits) @ d_logits / 1e-7
        )
        assert numerical_derivative == pytest.approx(
            (gradient * direction).sum(), rel=1e-3, abs=1e-5
        )


@pytest.mark.parametrize("n_words", [0, 1, 32, 33, 60, 61, 500])
def test_overlapping_windows_cover_every_word(n_words):
    batch = EncodedBatch(
        pa.array([" ".join(f"w{n}" for n in range(n_words)), "next"]), NetworkConfig()
    )
    windows = batch.windows[:, : batch.first_window[1]]
    assert set(windows.ravel()) - {0} == set(range(1, n_words + 1))
    assert all(windows[0, 1:] <= windows[-4, :-1])


def test_classifies_held_out_texts_accurately(spark, network, rng):
    rows = [(n, sample_text(rng, n % 2)) for n in range(200)]
    is_correct = [
        (row.score >= 0.5) == row.doc_id % 2
        for row in collect_toxicity_scores(spark, network, rows)
    ]
    assert sum(is_correct) >= 196


def test_detects_unseen_insult_variants_at_end_of_long_text(spark, network, rng):
    long_text = generate_text(rng, 60_000)
    rows = [(1, long_text), (2, f"{long_text} GROBNAKELS! grobnaky")]
    clean_row, toxic_row = sorted(collect_toxicity_scores(spark, network, rows))
    assert clean_row.score < 0.5 <= toxic_row.score
    assert toxic_row.worst_word > 59_960


def test_scores_edge_case_rows_and_keeps_non_toxic_rows_unchanged(spark, network):
    rows = [
        (1, None),
        (2, ""),
        (None, "ka lo"),
        (3, "mi"),
        (3, "mi"),
        (3, "grobnak, grobnak"),
    ]
    assert [
        0 <= row.score <= 1 for row in collect_toxicity_scores(spark, network, rows)
    ] == [True] * 6
    docs_df = documents(spark, rows)
    assert drop_toxic(docs_df, network).collect() == docs_df.collect()[:5]


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    untrained = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_toxicity_scores(spark, untrained, []) == []
    assert collect_toxicity_scores(spark, untrained, [(1, "grobnak")])[0].score < 0.5


def test_training_sample_respects_per_label_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda batches, *_: [y for _, ys in batches for y in ys]
    )
    docs_df = documents(spark, [(n, f"text {n:05}") for n in range(100)])
    labels_df = spark.createDataFrame(
        [(n, int(n < 5)) for n in range(100)], LABELS_SCHEMA
    )
    assert (
        sorted(fit_toxicity(docs_df, labels_df, max_per_label=8)) == [0] * 8 + [1] * 5
    )
    assert sorted(fit_toxicity(docs_df, labels_df, max_bytes=45)) == [0, 0, 1, 1]
