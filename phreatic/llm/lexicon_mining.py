"""Mine abusive words and stems from labelled documents, for languages without an existing lexicon."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from phreatic.llm.toxicity_voters import MinedLexicons, normalize
from phreatic.llm.words import WordNgrams, TokenizedTexts
from phreatic.storage.scratch import stage

# The lexicons are serialized with every task, so exceeding this many terms raises an error.
MOST_TERMS = 1_000_000

_MIN_PRECISION = 0.7
_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_MINHASH_BASE = 0x9E3779B97F4A7C15


def mine_lexicons(examples: DataFrame) -> MinedLexicons:
    """Return the words and stems that occur mostly in toxic rows of ``examples`` (columns ``text`` and ``toxic``).

    A term is selected if its likelihood ratio exceeds the vocabulary size, so that few qualify by chance.
    All qualifying terms are kept. Near-duplicates count as one example; otherwise every rare word in a heavily
    duplicated toxic text would look abusive. The lexicons are empty unless both classes are present.
    """
    deduped = examples.groupBy(
        F.arrow_udf(_compute_minhash, "long")("text"), "toxic"
    ).agg(F.min("text").alias("text"))
    batch_counts = deduped.select("text", "toxic").mapInArrow(
        _count_words, "term string, n_toxic long, n long"
    )
    sums = (F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
    words = stage(batch_counts.groupBy("term").agg(*sums), "word-counts")
    n_toxic, n_total, n_terms = words.agg(*sums, F.count("*")).first()
    if not n_toxic or n_toxic == n_total:
        return MinedLexicons()

    stem_lengths = F.explode(
        F.sequence(F.lit(_SHORTEST_STEM), F.lit(_LONGEST_STEM))
    ).alias("size")
    stems = (
        words.select("*", stem_lengths)
        .filter("size <= length(term)")
        .groupBy(F.expr("left(term, size) AS term"))
    )
    terms = words.withColumn("is_stem", F.lit(False)).unionByName(
        stems.agg(*sums).withColumn("is_stem", F.lit(True))
    )

    base_rate = n_toxic / n_total
    precision = F.col("n_toxic") / F.col("n")
    non_toxic_log_ratio = F.zeroifnull(
        (F.col("n") - F.col("n_toxic")) * F.log((1 - precision) / (1 - base_rate))
    )
    log_ratio = F.col("n_toxic") * F.log(precision / base_rate) + non_toxic_log_ratio
    significant = terms.filter(
        (precision >= max(_MIN_PRECISION, base_rate))
        & (log_ratio >= math.log(20 * n_terms))
    )
    if len(selected_rows := significant.limit(MOST_TERMS + 1).collect()) > MOST_TERMS:
        raise ValueError(
            f"over {MOST_TERMS} terms look abusive; check the labels, or train on fewer"
        )
    return MinedLexicons(
        tuple(sorted(row.term for row in selected_rows if not row.is_stem)),
        _prune_stems([row for row in selected_rows if row.is_stem]),
    )


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return the minimum hash over each text and its word trigrams, which near-duplicates usually share."""
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    min_hashes = np.fromiter(map(xxh3_64_intdigest, encoded_texts), np.uint64)
    trigrams = WordNgrams.of(encoded_texts, 3)
    np.minimum.at(min_hashes, trigrams.rows, trigrams.rolling_hashes(_MINHASH_BASE))
    return pa.array(min_hashes.view(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = TokenizedTexts.of(normalize(batch["text"])).distinct()
        is_toxic = batch["toxic"].to_numpy()[words.rows] == 1
        n_toxic, n = (
            np.bincount(codes, minlength=len(words.terms))
            for codes in (words.codes[is_toxic], words.codes)
        )
        yield pa.record_batch({"term": words.terms, "n_toxic": n_toxic, "n": n})


def _prune_stems(stems: list[Row]) -> tuple[str, ...]:
    """Drop stems that have a single continuation, or are mostly non-toxic once longer stems' matches are excluded."""
    non_branching = {(stem.term[:-1], stem.n) for stem in stems}
    retained = set()
    covered_toxic = Counter()
    covered_total = Counter()
    for stem in sorted(stems, key=lambda stem: -len(stem.term)):
        n_toxic = stem.n_toxic - covered_toxic[stem.term]
        n = stem.n - covered_total[stem.term]
        if (stem.term, stem.n) not in non_branching and 2 * n_toxic >= n:
            retained.add(stem.term)
            for size in range(_SHORTEST_STEM, len(stem.term)):
                covered_toxic[stem.term[:size]] += n_toxic
                covered_total[stem.term[:size]] += n
    return tuple(
        sorted(
            stem
            for stem in retained
            if retained.isdisjoint(stem[:size] for size in range(len(stem)))
        )
    )
