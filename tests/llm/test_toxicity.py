"""The insults in these tests and the groups they target are fictional."""

import random
import zlib

import numpy as np
import pytest

from strataweave.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from strataweave.llm.queries import toxicity_scores
from strataweave.llm.toxicity import (
    HASH_BITS,
    score_toxicity,
    compute_term_vectors,
    train_toxicity,
)
from strataweave.session import create_local_df
from tests.llm.corpus import documents, generate_text, stored


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    columns = np.array([0, 2, 3])
    values = np.array([0.5, 0.2, 0.9])
    scaled_factors = model.factors[columns] * values[:, None]
    log_odds = (
        0.3
        + model.weights[columns] @ values
        + np.triu(scaled_factors @ scaled_factors.T, 1).sum()
    )
    actual = model.probabilities(SparseRows(np.array([0, 0, 3, 3]), columns, values))
    assert actual == pytest.approx(1 / (1 + np.exp([-0.3, -log_odds, -0.3])))


def test_factors_learn_interactions_that_linear_weights_cannot():
    # Each word is toxic with one group and harmless with the other, so no term is predictive alone.
    rng, texts, labels = random.Random(0), [], []
    for _ in range(800):
        group, word = rng.randrange(2), rng.randrange(2)
        filler = " ".join(f"w{rng.randrange(60)}" for _ in range(8))
        texts.append(
            f"{('zorgs', 'blips')[group]} {filler} {('slimy', 'rusty')[word]}".encode()
        )
        labels.append(float(group == word))
    train = compute_term_vectors(texts[:600])
    test = compute_term_vectors(texts[600:])

    def evaluate_accuracy(config):
        model = fit_factorization_machine(
            train, np.array(labels[:600]), 1 << HASH_BITS, config
        )
        return np.mean(model.probabilities(test).round() == labels[600:])

    assert (
        evaluate_accuracy(TrainingConfig()) > 0.95
        and evaluate_accuracy(TrainingConfig(factor_rate=0)) < 0.65
    )


def test_model_generalizes_to_unseen_inflections_of_a_stem():
    labels = np.arange(300) % 8 == 0
    texts = [
        (generate_text(i, 30) + f" snarkle{i}" * int(labels[i])).encode()
        for i in range(300)
    ]
    model = fit_factorization_machine(
        compute_term_vectors(texts[:200]),
        labels[:200] * 1.0,
        1 << HASH_BITS,
        TrainingConfig(),
    )
    assert np.array_equal(
        model.probabilities(compute_term_vectors(texts[200:])) >= 0.5, labels[200:]
    )


def test_training_respects_size_limits_and_scoring_uses_full_text(spark):
    rows = [(i, generate_text(i, 30) + " SNARKLE!" * (i % 2)) for i in range(200)]
    docs = documents(spark, rows)
    labels_df = create_local_df(
        spark, [(i, i % 2) for i in range(200)], "doc_id long, label int"
    )
    for limit_kwargs in ({"training_rows": 0}, {"training_bytes": 10}):
        assert not train_toxicity(docs, labels_df, **limit_kwargs).weights.any()

    model = train_toxicity(docs, labels_df)
    assert np.array_equal(
        model.weights, train_toxicity(docs.repartition(3), labels_df).weights
    )
    unseen_rows = [
        (1, generate_text(-1, 20_000)),
        (2, generate_text(-1, 20_000) + " snarkle" * 700),
        (3, None),
        (4, ""),
    ]
    scores = dict(score_toxicity(documents(spark, unseen_rows), model).collect())
    assert scores[1] < 0.5 < scores[2] and scores[3] == scores[4]


def test_report_scores_every_row(spark, corpus_dir):
    report = toxicity_scores(spark, corpus_dir).collect()
    assert len(report) == len(stored(corpus_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in report:
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        assert doc_id is None or held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, data_root
):
    labels = dict(stored(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    held_out = (
        toxicity_scores(spark, str(data_root / "sf0.1")).filter("held_out").collect()
    )
    clean_preds, toxic_preds = (
        [row.predicted for row in held_out if labels.get(row[0]) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.85 and np.mean(clean_preds) <= 0.01
