"""Chi-squared divergence between the term distributions of the sources in each language.

Frequencies use add-one smoothing and are scaled to integers, so the divergence of two sources is exact and
reproducible on any cluster. Most terms occur in neither source of a pair, and each of those contributes the same value.
A pair's divergence is therefore that baseline over the whole vocabulary, plus a correction for each term that occurs in
either source. Each task streams one shard (``share``) of the postings and sums the corrections between two bands of
sources.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.llm.term_index import group_columns, term_frequencies
from phreatic.llm.words import find_run_starts
from phreatic.operators.skew import skew_safe_join
from phreatic.storage.scratch import releasing_shuffles, stage

SCALE = 1_000_000_000
MIN_DOCUMENTS = 3

SOURCES_PER_BAND = 64
POSTINGS_PER_SHARE = 250_000

_TERM_BATCH_SIZE = 8192
_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "own_band", "other_band", "share"]


@dataclass(frozen=True)
class SourceProfiles:
    """Each source's term distribution over the vocabulary of its language.

    A term with ``count`` of a source's ``n`` occurrences has ``p = 1 + SCALE * (count + 1) div (n + n_terms)``.

    Attributes:
        sources: One row per ``lang`` and ``source``, with ``p_absent`` (the p of a term missing from the source) and
            the language's ``n_terms``, ``n_sources`` and ``n_postings``.
        terms: One row per observed ``lang``, ``source`` and ``term``, with the term's ``p`` in the source and
            ``p_lang`` in the language.
    """

    sources: DataFrame
    terms: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, least_documents: int = MIN_DOCUMENTS
    ) -> SourceProfiles:
        """Build profiles from the terms with a document frequency of at least ``least_documents`` in their language.

        Terms come from :func:`term_frequencies`. A null text, language or source is treated as empty. Every row counts
        as a document, including duplicates and texts of any length, and other columns are ignored. A source without
        terms still gets a profile, and empty input produces no sources.
        """
        with releasing_shuffles(docs.sparkSession):
            postings = stage(term_frequencies(docs, least_documents), "frequencies")
        source_totals = postings.groupBy(*_GROUP_KEYS).agg(F.sum("count").alias("n"))
        vocab_stats = postings.groupBy("lang").agg(
            F.count_distinct("term").alias("n_terms"),
            F.count("*").alias("n_postings"),
            F.sum("count").alias("n_lang"),
        )
        groups = docs.select(*group_columns()).distinct()
        lang_stats = (
            groups.groupBy("lang")
            .agg(F.count("*").alias("n_sources"))
            .join(vocab_stats, "lang", "left")
        )
        sources = skew_safe_join(
            groups.join(source_totals, _GROUP_KEYS, "left"), lang_stats, ["lang"]
        ).fillna(0)
        sources = stage(
            sources.withColumn("p_absent", _scaled_ratio("0", "n")), "sources"
        )
        terms = skew_safe_join(
            postings,
            sources.select(*_GROUP_KEYS, "n", "n_lang", "n_terms"),
            _GROUP_KEYS,
            "inner",
        ).select(
            *_GROUP_KEYS,
            "term",
            _scaled_ratio("count", "n").alias("p"),
            _scaled_ratio("lang_count", "n_lang").alias("p_lang"),
        )
        return cls(sources, terms)

    def divergences(self) -> DataFrame:
        """Compute the divergence ``value`` and its ``rank`` for each ``lang``, ``source`` and ``other`` source.

        The value is the sum of ``(p - q) ** 2 div q`` over the vocabulary, where q is the other source's p, or 0 if
        the vocabulary is empty. Rank 1 is the largest value, and ties are broken by name.
        """
        n_bands = F.ceil(F.col("n_sources") / SOURCES_PER_BAND)
        n_shares = F.floor(F.col("n_postings") / n_bands / POSTINGS_PER_SHARE) + 1
        sources = self.sources.withColumns(
            {"band": F.pmod(F.xxhash64("source"), n_bands), "n_shares": n_shares}
        )
        sources = sources.withColumn("tiles", _tiles_for_band(F.col("band"), n_bands))
        postings = skew_safe_join(
            self.terms,
            sources.select(*_GROUP_KEYS, "band", "n_shares", "tiles"),
            _GROUP_KEYS,
            "inner",
        )
        postings = postings.selectExpr(
            "*", "pmod(xxhash64(term), n_shares) AS share", "inline(tiles)"
        )
        sources = sources.selectExpr(
            "*", "explode(sequence(0, n_shares - 1)) AS share", "inline(tiles)"
        )

        tile_rows = sources.select(
            *_TILE_KEYS, "source", "band", "p_absent", "n_terms"
        ).unionByName(
            postings.select(*_TILE_KEYS, "source", "band", "term", "p"),
            allowMissingColumns=True,
        )
        partial_sums = tile_rows.groupBy(*_TILE_KEYS).applyInArrow(
            _compute_tile_sums, "lang string, source string, other string, value long"
        )
        # Sum as decimal: corrections can be positive or negative, so a partial sum may exceed the total.
        value = F.sum(F.col("value").cast("decimal(19)")).cast("long").alias("value")
        return _with_rank(
            partial_sums.groupBy(*_GROUP_KEYS, "other").agg(value), "other"
        )

    def telling_terms(self, n_per_source: int) -> DataFrame:
        """Return the most overrepresented terms per ``lang`` and ``source``, with their ``value`` and ``rank``.

        The value is ``(p - q) ** 2 div q``, where q is the language's p. Ties are broken by term.
        """
        overrepresented = self.terms.filter("p > p_lang")
        scored = overrepresented.selectExpr(
            *_GROUP_KEYS, "term", "(p - p_lang) * (p - p_lang) div p_lang AS value"
        )
        return _with_rank(scored, "term").filter(F.col("rank") <= n_per_source)


def _scaled_ratio(count: str, total: str) -> Column:
    """Compute the smoothed, scaled frequency, using slower decimal arithmetic only where a long would overflow."""
    scale_sql = f"* {SCALE} div greatest({total} + n_terms, 1)"
    long_sql = f"({count} + 1L) {scale_sql}"
    decimal_sql = f"CAST({count} + 1 AS decimal(19)) {scale_sql}"
    return F.expr(f"1 + IF({count} < {2**62 // SCALE}, {long_sql}, {decimal_sql})")


def _with_rank(df: DataFrame, tiebreaker: str) -> DataFrame:
    return df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), tiebreaker)
        ),
    )


def _tiles_for_band(band: Column, n_bands: Column) -> Column:
    """Return all ordered pairs of bands that include ``band``."""

    def build_ordered_pairs(paired_band: Column) -> Column:
        pairs = ((band, paired_band), (paired_band, band))
        return F.array(
            *(
                F.struct(own.alias("own_band"), other.alias("other_band"))
                for own, other in pairs
            )
        )

    return F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(0), n_bands - 1), build_ordered_pairs))
    )


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compute_tile_sums(both: pa.Table) -> pa.Table:
    """Sum the contributions of one band's postings to the divergences between it and another band, in both directions.

    A term that occurs in both sources of a pair is counted in the tile whose ``own_band`` contains the first source.
    Share 0 also adds the baseline, which treats every vocabulary term as absent from both sources.
    """
    sources = both.filter(pc.field("term").is_null())
    postings = both.filter(pc.field("term").is_valid())
    tile = sources.slice(0, 1).to_pylist()[0]
    own_sources, other_sources = (
        sources.filter(pc.field("band") == tile[side])
        for side in ("own_band", "other_band")
    )
    own_absent = own_sources["p_absent"].to_numpy()[:, None]
    other_absent = other_sources["p_absent"].to_numpy()
    forward_baseline = _chi_square_term(own_absent, other_absent)
    reverse_baseline = _chi_square_term(other_absent, own_absent)
    forward = forward_baseline * (tile["n_terms"] if tile["share"] == 0 else 0)
    reverse = np.zeros_like(reverse_baseline)

    batch_ids, term_ids = np.divmod(
        postings["term"].combine_chunks().dictionary_encode().indices.to_numpy(),
        _TERM_BATCH_SIZE,
    )
    rows, columns = (
        pc.index_in(postings["source"], side["source"]).fill_null(-1).to_numpy()
        for side in (own_sources, other_sources)
    )
    p_scaled = postings["p"].to_numpy()
    sort_order = np.lexsort((rows, batch_ids))
    for batch in np.split(sort_order, find_run_starts(batch_ids[sort_order])[1:]):
        own, other = batch[rows[batch] >= 0], batch[columns[batch] >= 0]
        q_matrix = np.zeros(
            (term_ids[batch].max(initial=0) + 1, len(other_sources)), np.int64
        )
        q_matrix[term_ids[other], columns[other]] = p_scaled[other]
        for source_postings in np.split(own, find_run_starts(rows[own]))[1:]:
            row = rows[source_postings[0]]
            p = p_scaled[source_postings, None]
            q = q_matrix[term_ids[source_postings]]
            forward[row] += (
                _chi_square_term(p, np.where(q, q, other_absent))
                - forward_baseline[row]
            ).sum(axis=0)
            reverse[row] += (
                _chi_square_term(other_absent, p) - reverse_baseline[row]
            ).sum(axis=0, where=q == 0)

    own, other = (
        side["source"].take(index.ravel())
        for side, index in zip((own_sources, other_sources), np.indices(forward.shape))
    )
    lang = pa.repeat(tile["lang"], forward.size)
    sums = pa.concat_tables(
        pa.table(
            {
                "lang": lang,
                "source": source,
                "other": other_source,
                "value": values.ravel(),
            }
        )
        for source, other_source, values in (
            (own, other, forward),
            (other, own, reverse),
        )
    )
    return sums.filter(pc.field("source") != pc.field("other"))
