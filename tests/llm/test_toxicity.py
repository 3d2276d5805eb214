"""Tests for weakly supervised toxicity detection. The abusive texts and the stem ``zorg`` are synthetic."""

from itertools import product

import numpy as np
import pytest

from phreatic.llm.jobs import toxicity_scores, read_training_labels
from phreatic.llm.label_model import LabelModel
from phreatic.llm.lexicon_mining import mine_lexicons
from phreatic.llm.tables import read_documents
from phreatic.llm.toxicity import (
    TrainingSampleLimits,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, assert_same_rows, documents, random_text
from tests.support.tables import frame, read_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.10, 0.03, 0.70], [0.70, 0.60, 0.50, 0.40, 0.10]]
    )
    vote_matrix = rng.random((len(y_true), 5)) < vote_rates[y_true.astype(int)]
    vote_matrix = np.column_stack(
        [vote_matrix, vote_matrix[:, 2] & (rng.random(len(y_true)) < 0.95)]
    ).astype(int)
    polarities = np.array([1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(vote_matrix, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan), polarities)

    accuracies = [
        np.mean(y_true[votes == 1] == polarity)
        for votes, polarity in zip(vote_matrix.T, polarities)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)
    assert model.parents[5] == 2 or model.parents[2] == 5
    single_prob, correlated_prob = model.posterior(
        np.array([[0, 0, 1, 0, 0, 0], [0, 0, 1, 0, 0, 1]])
    )
    assert correlated_prob == pytest.approx(single_prob, abs=0.1)

    joint = np.zeros((2, 2**6))
    for label, (pattern_index, votes) in product(
        range(2), enumerate(product(range(2), repeat=6))
    ):
        joint[label, pattern_index] = model.balance[label]
        for lf_index, vote in enumerate(votes):
            joint[label, pattern_index] *= model.tables[
                label, lf_index, votes[model.parents[lf_index]], vote
            ]
    assert joint.sum() == pytest.approx(1)
    assert model.posterior(
        np.array(list(product(range(2), repeat=6)))
    ) == pytest.approx(joint[1] / joint.sum(axis=0))


def test_held_out_recall_meets_per_class_thresholds(spark, sample_dir):
    labels = {doc_id: toxic for doc_id, _, toxic in read_rows(sample_dir, "labels")}
    rows = toxicity_scores(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert not {row.doc_id for row in held_out} & {
        row.doc_id for row in read_training_labels(spark, sample_dir).collect()
    }
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels[row.doc_id] == label
                ]
            )
            >= min_recall
        )


def test_learns_out_of_lexicon_abuse_and_detects_it_anywhere_in_text(spark):
    def make_abusive_text(seed):
        return " ".join(
            f"{random_text(1000 * seed + part, 25)} Zorg{random_text(seed + part, 1)}!"
            for part in range(1, 5)
        )

    rows = [
        (seed, make_abusive_text(seed) if seed % 8 == 0 else random_text(seed, 100))
        for seed in range(100, 500)
    ]
    labels = [(seed, int(seed % 8 == 0)) for seed in range(100, 400)] + [
        (104, 0),
        (101, None),
        (None, 1),
        (1, 0),
    ]
    long_doc = (
        504,
        f"{random_text(1, 30_000)} {make_abusive_text(77)} you are an idiot, worthless scum",
    )
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS, long_doc])
    model = train_toxicity_model(
        docs_df, frame(spark, LABELS_SCHEMA, labels), TrainingSampleLimits(250, 300)
    )
    assert any("zorg".startswith(stem) for stem in model.lexicons.stems)

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[0] % 8] + EDGE_CASE_ROWS,
    )
    assert (
        score_toxicity(docs_df, model).filter("score BETWEEN 0 AND 1").count()
        == docs_df.count()
    )


def test_falls_back_to_builtin_lexicons_without_labels(spark):
    clean_rows = [(seed, random_text(seed, 80)) for seed in range(60)] + [
        (60, f"{random_text(60, 300)} take out the trash")
    ]
    toxic_rows = [
        (
            100 + seed,
            f"{random_text(seed, 20)} Shut up, you pathetic moron! Stupid loser.",
        )
        for seed in range(6)
    ]
    docs_df = documents(spark, clean_rows + toxic_rows)
    model = train_toxicity_model(docs_df, frame(spark, LABELS_SCHEMA, []))
    assert_same_rows(drop_toxic(docs_df, model).select("doc_id", "text"), clean_rows)


def test_drops_unseen_attacks_and_keeps_benign_word_senses(spark, sample_dir):
    attacks = [
        "I will kill you",
        "kill yourself",
        "We're going to hurt you tonight.",
        "You are nothing but trash.",
    ]
    benign_texts = [
        "Take out the trash on Monday. The trash is collected on Tuesday.",
        "The clown met other clowns at the circus.",
        "Skim the scum off the broth and put it in the trash, away from vermin.",
        "I will beat you at chess, and the loser pays. Do not get lost, and don't kill yourself working.",
    ]
    model = train_toxicity_model(
        read_documents(spark, sample_dir), read_training_labels(spark, sample_dir)
    )
    filtered_df = drop_toxic(documents(spark, enumerate(attacks + benign_texts)), model)
    assert_same_rows(filtered_df.select("text"), zip(benign_texts))


def test_mining_keeps_all_qualifying_terms_or_raises_over_limit(spark, monkeypatch):
    abusive_text = " ".join(f"z{i}" for i in range(25_000))
    rows = [
        (" ".join(np.random.default_rng(seed).permutation(abusive_text.split())), 1)
        for seed in range(24)
    ]
    rows += [
        (f"{seed} " + f" {seed} ".join(abusive_text.replace("z", "a").split()), 0)
        for seed in range(24)
    ]
    examples_df = frame(spark, "text string, toxic int", rows)
    assert set(mine_lexicons(examples_df).words) == set(abusive_text.split())
    monkeypatch.setattr("phreatic.llm.lexicon_mining.MOST_TERMS", 20_000)
    with pytest.raises(ValueError, match="terms look abusive"):
        mine_lexicons(examples_df)
