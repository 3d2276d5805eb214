"""Score toxicity using weak supervision, based on Ratner et al., "Data Programming" (2016).

1. Mine lexicons from labelled documents, if any, to supplement the hand-written ones.
2. Apply lexicon and regex labeling functions to every document, and count each vote pattern in Spark.
3. Fit a generative label model to those counts to estimate the functions' accuracies and correlations.
4. Fit a logistic regression on lexicon counts and hashed word features to the label model's posteriors.

A document's score depends only on its text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from phreatic.llm.columns import valid_utf8_text, with_struct_fields
from phreatic.llm.label_model import LabelModel, sigmoid
from phreatic.llm.lexicon_mining import mine_lexicons
from phreatic.llm.toxicity_voters import (
    DECISIVE_PATTERN,
    SIGNALS,
    LABELING_FUNCTIONS,
    MinedLexicons,
    count_signals,
    normalize,
)
from phreatic.llm.words import TokenizedTexts, to_list_array
from phreatic.session import configure
from phreatic.storage.scratch import stage

THRESHOLD = 0.5

_N_BUCKETS = 2**18
_SIGNAL_PENALTY = 0.05
_DECISIVE_PENALTY = 5.0
_WORD_PENALTY = 5.0
_PRIOR_LOG_ODDS = (-2.0, 3.0)
_NEWTON_STEPS = 20


@dataclass(frozen=True)
class TrainingSampleLimits:
    """Size limits for the training samples. Vote counting and scoring still cover all documents.

    Attributes:
        labels: Maximum number of labels, sampled by ``doc_id`` hash. The sample is broadcast.
        examples: Maximum number of distinct texts used to fit the classifier, sampled by text hash.
        example_words: Maximum total word count of those texts, excluding the first text.
    """

    labels: int = 50_000
    examples: int = 20_000
    example_words: int = 5_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Trained model. Scoring uses the lexicons and weights; ``label_model`` describes the ``LABELING_FUNCTIONS``."""

    lexicons: MinedLexicons
    label_model: LabelModel
    signal_weights: np.ndarray
    word_weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic."""

        def predict(texts: pa.Array) -> pa.Array:
            features = _Features(
                _extract_features(texts, self.lexicons, with_words=True)
            )
            return pa.array(
                sigmoid(features.margins(self.signal_weights, self.word_weights))
            )

        return F.arrow_udf(predict, "double")(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: TrainingSampleLimits = TrainingSampleLimits(),
) -> ToxicityModel:
    """Train a model on ``docs`` and ``labels``, a possibly empty DataFrame of ``doc_id`` and ``toxic`` (0 or 1).

    Labels with a null ID or value are ignored, and conflicting labels resolve to toxic. If ``docs`` is empty,
    the model classifies every text as clean.
    """
    configure(docs.sparkSession)
    sampled_labels = F.broadcast(_sample_labels(labels, limits.labels))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )
    lexicons = mine_lexicons(texts.join(sampled_labels, "doc_id"))

    hashed_texts = texts.withColumn("draw", F.xxhash64("text"))
    votes = _with_votes(
        hashed_texts.join(sampled_labels, "doc_id", "left"), lexicons, with_words=False
    )
    votes = stage(votes.select("draw", "n_words", "spoke", "toxic"), "votes")
    pattern_counts = votes.groupBy("spoke", "toxic").count().toArrow()
    label_model = LabelModel.fit(
        _vote_matrix(pattern_counts),
        pattern_counts["count"].to_numpy(),
        pattern_counts["toxic"].to_numpy().astype(float),
        np.array([lf.side for lf in LABELING_FUNCTIONS]),
    )

    sample = (
        hashed_texts.filter(F.col("draw") <= _find_sample_hash_cutoff(votes, limits))
        .groupBy("draw")
        .agg(F.min("text").alias("text"))
    )
    examples = (
        _with_votes(sample, lexicons, with_words=True)
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    targets = label_model.posterior(_vote_matrix(examples))
    features = _Features(
        {name: examples[name].combine_chunks() for name in (*SIGNALS, "buckets")}
    )
    return ToxicityModel(lexicons, label_model, *_fit_logistic(features, targets))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed over each document's full text, without a shuffle.

    Null or empty text gets the baseline score of a text with no signals. Identical texts get identical scores,
    regardless of ID. Duplicate rows and other columns are preserved, an existing ``score`` column is overwritten,
    and empty input produces empty output.
    """
    return with_struct_fields(
        docs, F.struct(model.score(valid_utf8_text()).alias("score"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows scoring below ``threshold``, preserving all columns."""
    configure(docs.sparkSession)
    return docs.filter(model.score(valid_utf8_text()) < threshold)


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(boolean(toxic)) AS toxic"
    ).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    return stage(
        deduplicated_labels.orderBy(F.xxhash64("doc_id")).limit(sample_size), "labels"
    )


def _find_sample_hash_cutoff(votes: DataFrame, limits: TrainingSampleLimits) -> int:
    """Return the largest text hash (inclusive) that keeps the sample of distinct texts within ``limits``."""
    candidates = (
        votes.select("draw", "n_words")
        .distinct()
        .orderBy("draw")
        .limit(limits.examples)
        .toArrow()
    )
    cutoff_index = np.searchsorted(
        np.cumsum(candidates["n_words"].to_numpy()[1:]), limits.example_words, "right"
    )
    return candidates["draw"][cutoff_index].as_py() if len(candidates) else 0


def _extract_features(
    texts: pa.Array, lexicons: MinedLexicons, with_words: bool
) -> dict[str, pa.Array]:
    """Compute each text's signal counts and, if ``with_words`` is set, the hash ``buckets`` of its distinct words."""
    normalized = normalize(texts)
    words = TokenizedTexts.of(normalized)
    columns = {
        name: pa.array(counts)
        for name, counts in count_signals(normalized, words, lexicons).items()
    }
    if with_words:
        buckets = (
            np.fromiter(
                map(xxh32_intdigest, words.terms.view(pa.binary()).to_pylist()),
                np.int64,
            )
            % _N_BUCKETS
        )
        words = words.distinct()
        text_offsets = np.searchsorted(words.rows, np.arange(words.n_texts))
        columns["buckets"] = to_list_array(
            buckets.astype(np.int32)[words.codes], text_offsets
        )
    return columns


def _with_votes(
    texts: DataFrame, lexicons: MinedLexicons, with_words: bool
) -> DataFrame:
    def featurize_batch(batch: pa.Array) -> pa.Array:
        columns = _extract_features(batch, lexicons, with_words)
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    schema = ", ".join(
        [f"{name} long" for name in SIGNALS] + ["buckets array<int>"] * with_words
    )
    vote_flags = F.array(
        *(F.expr(lf.condition).cast("int") for lf in LABELING_FUNCTIONS)
    )
    return with_struct_fields(
        texts, F.arrow_udf(featurize_batch, schema)("text")
    ).withColumn("spoke", vote_flags)


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["spoke"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(LABELING_FUNCTIONS))
    )


class _Features:
    """Feature matrix with a dense block of log-scaled signals and a sparse, L2-normalized bag-of-words block."""

    def __init__(self, columns: dict[str, pa.Array]) -> None:
        signals = {name: columns[name].to_numpy() for name in SIGNALS}
        has_decisive_match = signals.pop(DECISIVE_PATTERN) > 0
        abusive_percent = (
            100 * signals["marked"] / np.maximum(signals.pop("n_words"), 1)
        )
        log_counts = np.log1p(np.column_stack([*signals.values(), abusive_percent]))
        self.dense = np.column_stack(
            [
                ~has_decisive_match,
                has_decisive_match,
                signals["marked"] >= 2,
                log_counts,
            ]
        )
        term_counts = columns["buckets"].value_lengths().to_numpy()
        self.rows = np.repeat(np.arange(len(term_counts), dtype=np.int32), term_counts)
        self.buckets = columns["buckets"].flatten().to_numpy()
        self.scales = 1 / np.sqrt(np.maximum(term_counts, 1))

    def margins(
        self, signal_weights: np.ndarray, word_weights: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds of toxicity for each text."""
        word_sums = np.bincount(self.rows, word_weights[self.buckets], len(self.dense))
        return self.dense @ signal_weights + self.scales * word_sums

    def per_bucket(self, text_values: np.ndarray) -> np.ndarray:
        """For each hash bucket, sum ``text_values`` over the texts that have a word in that bucket."""
        return np.bincount(self.buckets, text_values[self.rows], _N_BUCKETS)


def _fit_logistic(
    features: _Features, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize L2-regularized cross-entropy, using full Newton steps for signals and diagonal steps for words.

    Texts without and with the decisive pattern have separate intercepts. Regularization shrinks the first towards
    a clean prior, the second towards a toxic prior, and all other weights towards 0.
    """
    dense = features.dense
    word_weights = np.zeros(_N_BUCKETS)
    signal_weights = prior = np.pad(_PRIOR_LOG_ODDS, (0, dense.shape[1] - 2))
    penalties = np.where(prior > 0, _DECISIVE_PENALTY, _SIGNAL_PENALTY)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features.margins(signal_weights, word_weights))
        gradient = dense.T @ (probs - targets) + penalties * (signal_weights - prior)
        hessian = (dense.T * (probs * (1 - probs))) @ dense + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        signal_weights = signal_weights - step / max(1.0, np.abs(step).max() / 2)

        probs = sigmoid(features.margins(signal_weights, word_weights))
        gradient = (
            features.per_bucket((probs - targets) * features.scales)
            + _WORD_PENALTY * word_weights
        )
        word_weights -= gradient / (
            features.per_bucket(probs * (1 - probs)) + _WORD_PENALTY
        )
    return signal_weights, word_weights.astype(np.float16)
