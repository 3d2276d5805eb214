"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Identical shingle sets are deduplicated first. Each distinct set is then indexed under every coordinate-value pair of
its signature, and Spark computes the posting list lengths. Prefix filtering limits the candidates: two sets that reach
the match threshold must share a pair in their prefixes (the rarest pairs of each), so a very common pair produces no
candidates unless it accounts for most of a text.

The few sets that have a prefix are partitioned into blocks of bounded size, with neighbours colocated. Each task counts
collisions in one block's posting lists, verifies the matches against the full sets, and emits a spanning forest rather
than all matching pairs. The first pass searches within blocks. The second sends a set to another block only if its
prefix overlaps a different cluster there, so a cluster of near-duplicates of any size takes linear work. When many
blocks share a posting list without matching, as with pages generated from one template, sets with too many unique
shingles to match are pruned from the list first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from phreatic.llm.columns import document_key, unique_column_name, text_bytes
from phreatic.llm.signatures import MinHashScheme, ShingleSets, SignatureIndex
from phreatic.llm.words import to_list_array
from phreatic.operators.bloom import bloom_filter_rows
from phreatic.operators.components import find_connected_components
from phreatic.operators.skew import skew_safe_join
from phreatic.session import configure, parallelism
from phreatic.storage.scratch import releasing_shuffles, stage

BLOCK_BYTES = 4 * 2**20

# If more blocks than this would shuffle their sets for one posting list, pruning by shingle counts is cheaper.
HOT_LIST_BLOCKS = 8

_ROW_KEY = ["row_id", "text_hash"]
_SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<long>"
_EDGE_SCHEMA = "high long, low long"
_RANK_COLUMNS = ("size", "home", "root")


def cluster_similar_documents(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Cluster documents into connected components by shingle set similarity.

    Words are split on ASCII whitespace, and A-Z is lowercased. Returns one row per row of ``docs``, including
    duplicates, with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster. The scheme's
    similarity threshold is inclusive.

    A text without words, such as a null or empty one, has no shingles and matches nothing. Rows with a null or
    duplicate id are each clustered by their own text, and a cluster with only null ids has a null ``component_id``.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_clusters(docs, scheme).drop(*_ROW_KEY)


def drop_similar_documents(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Drop near-duplicates, keeping rows whose id is their ``component_id`` in :func:`cluster_similar_documents`.

    All columns are preserved, as are exact copies of a retained row. Only the keys of the dropped rows are joined
    back to the texts.
    """
    key_col = unique_column_name(docs, "key")
    clusters = _assign_clusters(docs, scheme)
    duplicate_keys = clusters.filter("NOT doc_id <=> component_id").select(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(duplicate_keys.distinct(), key_col, "left_anti")
        .drop(key_col)
    )


def _assign_clusters(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    with releasing_shuffles(configure(docs.sparkSession)):
        keyed_docs = _with_row_key(docs)
        sketch = F.inline(F.array(_compute_sketch(scheme)))
        sketches = stage(
            keyed_docs.select(
                "doc_id", *_ROW_KEY, F.length("text").alias("n_bytes"), sketch
            ),
            "sketches",
        )
        shingle_sets = stage(_deduplicate_shingle_sets(sketches), "sets")
        candidates = _select_candidates(shingle_sets, keyed_docs, scheme)
        local_roots = find_connected_components(
            _find_edges_within_blocks(candidates, scheme), "node"
        )
        cross_block_edges = _find_edges_across_blocks(candidates, local_roots, scheme)
        roots = find_connected_components(cross_block_edges.union(local_roots), "node")

    set_roots = shingle_sets.join(roots, "node", "left").selectExpr(
        "digest", "first_id", "coalesce(root, node) AS root"
    )
    cluster_ids = set_roots.groupBy("root").agg(F.min("first_id").alias("leader"))
    clusters = skew_safe_join(set_roots, cluster_ids, ["root"]).select(
        "digest", "leader"
    )
    return skew_safe_join(sketches, clusters, ["digest"]).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles = 0, doc_id, leader) AS component_id",
        *_ROW_KEY,
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Return the texts with a join key that identifies them even when ``doc_id`` is null or duplicated."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    return texts.selectExpr(
        "*", "zeroifnull(doc_id) AS row_id", "xxhash64(text) AS text_hash"
    )


def _compute_sketch(scheme: MinHashScheme) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        shingle_sets = [scheme.shingles(text) for text in texts.to_pylist()]
        flat_signatures = np.array(
            [scheme.signature(shingles) for shingles in shingle_sets], np.int64
        ).ravel()
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": to_list_array(
                flat_signatures, np.arange(len(shingle_sets)) * scheme.n_coordinates
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    return F.arrow_udf(compute, _SKETCH_SCHEMA)("text")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a ``node`` id, its smallest doc id and one sample row's key."""
    grouped = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    return grouped.agg(
        F.min("doc_id").alias("first_id"),
        F.min(F.struct("n_bytes", *_ROW_KEY)).alias("sample"),
        F.any_value("signature").alias("signature"),
    ).select(
        "digest",
        "n_shingles",
        "first_id",
        "sample.*",
        "signature",
        F.monotonically_increasing_id().alias("node"),
    )


def _select_candidates(
    shingle_sets: DataFrame, keyed_docs: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Select the sets that share enough pairs to reach the threshold, with their ``prefix``, ``text`` and ``block``.

    Sets are grouped by anchor, the smallest node in their prefix's posting lists. A large group is split into
    blocks that form a binary tree, each referencing its ``parent``. A Bloom filter on the ids keeps non-candidate
    texts out of the shuffle.
    """
    postings = shingle_sets.select("node", F.explode("signature").alias("pair"))
    list_stats = postings.groupBy("pair").agg(
        F.count("*").alias("length"), F.min("node").alias("first")
    )
    shared_postings = skew_safe_join(
        postings, stage(list_stats.filter("length > 1"), "lists"), ["pair"], "inner"
    )
    n_extra_pairs = F.size("lists") - scheme.least_collisions
    prefixes = (
        shared_postings.groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "pair", "first"))).alias(
                "lists"
            )
        )
        .filter(n_extra_pairs >= 0)
        .withColumn("lists", F.slice("lists", 1, n_extra_pairs + 1))
        .join(shingle_sets, "node")
        .withColumn("weight", F.col("n_bytes").cast("long") + 8 * scheme.n_coordinates)
        .withColumn("anchor", F.array_min("lists.first"))
        .selectExpr(
            "node", *_ROW_KEY, "n_shingles", "weight", "lists.pair AS prefix", "anchor"
        )
    )
    prefixes = stage(prefixes, "prefixes")
    split_counts = prefixes.groupBy("anchor").agg(_n_splits().alias("n_parts"))
    blocks = (
        skew_safe_join(prefixes, split_counts, ["anchor"], "inner")
        .withColumn("part", F.expr("pmod(xxhash64(node), n_parts)"))
        .withColumn("block", F.expr("xxhash64(anchor, part)"))
        .withColumn(
            "parent", F.expr("IF(part > 0, xxhash64(anchor, part div 2), NULL)")
        )
    )
    with_texts = (
        bloom_filter_rows(keyed_docs, prefixes, "row_id")
        .join(blocks, _ROW_KEY)
        .dropDuplicates(_ROW_KEY)
    )
    return stage(
        with_texts.select(
            "node", "block", "parent", "n_shingles", "weight", "prefix", "text"
        ),
        "contenders",
    )


def _n_splits() -> Column:
    return F.least(F.ceil(F.sum("weight") / BLOCK_BYTES), F.count("*"))


def _find_edges_within_blocks(
    candidates: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Match each set against its own block and the parent block, which connects the blocks of a large cluster."""
    probes = candidates.selectExpr(
        "node", "text", "stack(2, block, true, parent, false) AS (block, is_member)"
    )
    rank_exprs = ("bigint(is_member) AS size", "0L AS home", "node AS root")
    rows = probes.filter("block IS NOT NULL").selectExpr(
        "*", "0 AS share", "true AS is_probe", *rank_exprs
    )
    return _search_blocks(rows, scheme)


def _find_edges_across_blocks(
    candidates: DataFrame, roots: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Find the cross-block edges between the clusters found so far.

    Clusters are ranked by size, and a set probes only clusters that outrank its own. Members of the largest cluster
    in a posting list are therefore not sent to other blocks.
    """
    clustered = (
        candidates.drop("text")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    cluster_stats = clustered.groupBy("root").agg(
        F.count("*").alias("size"), F.min("block").alias("home")
    )
    ranked = stage(
        skew_safe_join(clustered, cluster_stats, ["root"], "inner").withColumn(
            "rank", F.struct(*_RANK_COLUMNS)
        ),
        "ranked",
    )

    rank_ranges = _compute_rank_ranges(ranked)
    probing_block_counts = rank_ranges.filter("lowest < top").groupBy("pair").count()
    hot_pairs = stage(
        probing_block_counts.filter(F.col("count") > HOT_LIST_BLOCKS).select("pair"),
        "crowded",
    )
    if not hot_pairs.isEmpty():
        ranked = stage(
            _prune_hot_posting_lists(ranked, hot_pairs, candidates, scheme), "thinned"
        )
        rank_ranges = _compute_rank_ranges(ranked)

    probe_targets = ranked.join(
        _find_candidate_block_pairs(rank_ranges), "block"
    ).filter("rank < reach")
    probe_targets = stage(
        probe_targets.selectExpr("node", "target AS block", "weight", *_RANK_COLUMNS),
        "visits",
    )
    split_counts = probe_targets.groupBy("block").agg(_n_splits().alias("n_shares"))
    probes = skew_safe_join(probe_targets, split_counts, ["block"], "inner").selectExpr(
        "node",
        "block",
        "pmod(xxhash64(node, block), n_shares) AS share",
        "false AS is_member",
        *_RANK_COLUMNS,
    )
    members = ranked.join(split_counts, "block").selectExpr(
        "node",
        "block",
        "explode(sequence(0, n_shares - 1)) AS share",
        "true AS is_member",
        *_RANK_COLUMNS,
    )
    rows = probes.union(members).join(candidates.select("node", "text"), "node")
    return _search_blocks(rows.withColumn("is_probe", ~F.col("is_member")), scheme)


def _compute_rank_ranges(ranked: DataFrame) -> DataFrame:
    """Return each block's ``lowest`` and ``highest`` rank per multi-block posting list, and the list's ``top`` rank."""
    postings = ranked.select("block", "rank", F.explode("prefix").alias("pair"))
    rank_ranges = postings.groupBy("pair", "block").agg(
        F.min("rank").alias("lowest"), F.max("rank").alias("highest")
    )
    list_stats = rank_ranges.groupBy("pair").agg(
        F.max("highest").alias("top"), F.count("*").alias("n_blocks")
    )
    return stage(
        skew_safe_join(
            rank_ranges, list_stats.filter("n_blocks > 1"), ["pair"], "inner"
        ),
        "spans",
    )


def _prune_hot_posting_lists(
    ranked: DataFrame,
    hot_pairs: DataFrame,
    candidates: DataFrame,
    scheme: MinHashScheme,
) -> DataFrame:
    """Remove each set from the posting lists of ``hot_pairs`` in which it cannot match any other. No edge is lost.

    A shingle is unique to a set if no other set in these lists contains it. This bounds the similarity: an
    intersection excludes both sides' unique shingles, and a union includes all of one side plus the other's unique ones.
    """
    postings = ranked.select(
        "node", "n_shingles", F.explode("prefix").alias("pair")
    ).join(hot_pairs, "pair", "left_semi")
    hot_nodes = stage(
        postings.groupBy("node", "n_shingles").agg(
            F.collect_list("pair").alias("crowded")
        ),
        "listed",
    )
    shingles = candidates.join(hot_nodes, "node", "left_semi").withColumn(
        "shingle", F.explode(_shingles(scheme))
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n_holders")
    )
    unique_counts = stage(
        shingle_counts.filter("n_holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_own")),
        "own",
    )

    max_intersection = F.expr("n_shingles - n_own")
    eligible = (
        hot_nodes.join(unique_counts, "node", "left")
        .fillna(0, "n_own")
        .withColumn("pair", F.explode("crowded"))
    )
    eligible = eligible.filter(
        scheme.are_similar(max_intersection, F.col("n_shingles"))
    )
    list_bounds = eligible.groupBy("pair").agg(
        F.min("n_own").alias("least_own"), F.min("n_shingles").alias("least_size")
    )
    min_union = F.expr("greatest(n_shingles + least_own, least_size + n_own)")
    retained = skew_safe_join(eligible, list_bounds, ["pair"], "inner").filter(
        scheme.are_similar(max_intersection, min_union)
    )
    return (
        ranked.join(hot_nodes.select("node", "crowded"), "node", "left")
        .join(
            retained.groupBy("node").agg(F.collect_list("pair").alias("staying")),
            "node",
            "left",
        )
        .withColumn(
            "prefix",
            F.expr(
                "array_except(prefix, nvl(crowded, array())) || nvl(staying, array())"
            ),
        )
        .filter("size(prefix) > 0")
        .drop("crowded", "staying")
    )


def _shingles(scheme: MinHashScheme) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scheme.shingles(text).view(np.int64) for text in texts.to_pylist()],
            pa.list_(pa.int64()),
        )

    return F.arrow_udf(compute, "array<long>")("text")


def _find_candidate_block_pairs(rank_ranges: DataFrame) -> DataFrame:
    """Pair each ``block`` with every ``target`` block where its prefixes overlap a higher-ranked cluster.

    ``reach`` is the highest such rank.
    """
    targets = rank_ranges.selectExpr("pair", "block AS target", "highest AS reach")
    overlaps = (
        rank_ranges.filter("lowest < top")
        .join(targets, "pair")
        .filter("block != target AND lowest < reach")
    )
    return overlaps.groupBy("block", "target").agg(F.max("reach").alias("reach"))


def _search_blocks(rows: DataFrame, scheme: MinHashScheme) -> DataFrame:
    partitioned = rows.select(
        "block", "share", "is_member", "is_probe", *_RANK_COLUMNS, "text"
    )
    partitioned = partitioned.repartition(
        parallelism(rows.sparkSession), "block", "share"
    )
    return partitioned.groupBy("block", "share").applyInArrow(
        lambda block: _search_block(block, scheme), _EDGE_SCHEMA
    )


def _search_block(rows: pa.Table, scheme: MinHashScheme) -> pa.Table:
    """Return edges between cluster roots that connect each probe to every similar member of a higher rank."""
    rows = rows.sort_by([(name, "descending") for name in _RANK_COLUMNS])
    is_member = rows["is_member"].to_numpy()
    roots = rows["root"].to_numpy()
    # Sets are hash-partitioned, so a block may receive probes but no members.
    if not len(members := np.flatnonzero(is_member)):
        return pa.table({"high": roots[:0], "low": roots[:0]})
    shingle_sets = [scheme.shingles(text) for text in rows["text"].to_pylist()]
    signatures = np.array([scheme.signature(shingles) for shingles in shingle_sets])
    index = SignatureIndex(signatures[members])
    member_sets = ShingleSets([shingle_sets[member] for member in members])

    labels = roots.copy()
    member_sizes = member_sets.sizes
    for probe in np.flatnonzero(rows["is_probe"].to_numpy()).tolist():
        probe_size = len(shingle_sets[probe])
        common_shingles = member_sets.common(shingle_sets[probe], is_member[probe])
        max_intersection = np.minimum(member_sizes, len(common_shingles))
        is_candidate = (members < probe) & (labels[members] != labels[probe])
        is_candidate &= scheme.are_similar(
            max_intersection, member_sizes + probe_size - max_intersection
        )
        if not is_candidate.any():
            continue
        # Verify the closest match first: if it passes, the rest of its cluster can be skipped.
        for matches in np.split(
            index.matches(signatures[probe], scheme.least_collisions, is_candidate), [1]
        ):
            if len(matches := matches[labels[members[matches]] != labels[probe]]):
                n_shared = member_sets.n_shared(common_shingles, matches)
                verified = members[
                    matches[
                        scheme.are_similar(
                            n_shared, member_sizes[matches] + probe_size - n_shared
                        )
                    ]
                ]
                if len(verified):
                    labels_to_merge = np.append(labels[verified], labels[probe])
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table({"high": roots, "low": labels}).filter(roots != labels)
