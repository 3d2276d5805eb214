"""Near-duplicate detection by SimHash fingerprints and BK-trees.

Equal fingerprints are merged first, so a group of copies costs one entry. The rest are dealt into shards, such that
any two within the radius share one. A shard holds one to a few hundred, nearly all unrelated. Executors build a BK-tree
for each, or several of bounded size for a large one, and the shard's fingerprints search these trees along the edges
within the radius. They are broadcast while their counted size allows, and shuffled beyond that. No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from phreatic.llm.bk_tree import BKTree
from phreatic.llm.columns import document_key, unique_column_name, text_bytes
from phreatic.llm.hamming_shards import assign_shards
from phreatic.operators.components import find_connected_components
from phreatic.operators.skew import skew_safe_join
from phreatic.session import configure, parallelism
from phreatic.storage.scratch import stage

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
HASH_SEED = 42

TREE_SIZE = 512
MOST_BROADCAST_NODES = 250_000

_SHINGLE_BATCH_SIZE = 2**16 - 1
_TREES_PER_SHARD = 4
_LINKS_PER_TASK = 500_000
_EDGE_SCHEMA = "high long, low long"
_TREE_SCHEMA = "array<struct<value: long, parent: int, distance: int>>"
_TREE_TYPE = pa.list_(
    pa.struct({"value": pa.int64(), "parent": pa.int32(), "distance": pa.int32()})
)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half the XXH64 hashes of a text's word shingles, as a signed 64-bit integer.

    A-Z is lower-cased. A text of fewer words than a shingle is one shingle, and one without words gives 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[skipped:] for skipped in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    n_set = np.zeros(64, np.int64)
    for first in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[first : first + _SHINGLE_BATCH_SIZE].view(np.uint8))
        n_set += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(n_set > len(hashes) // 2).tobytes(), "big", signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Group the documents that chains of fingerprints at most ``radius`` bits apart connect.

    Each row of ``docs``, repeated or not, gives ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id
    of its group) and ``representative``, the :func:`document_key` that stands for the group. Null and empty
    texts have the fingerprint 0 and link like any other. So do rows without an id; a group of only such rows has
    a null ``component_id``. Other columns are ignored. A text of any length is read whole, and no rows give none.
    """
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("shingle_words must be positive, and radius between 0 and 63")
    configure(docs.sparkSession)
    keyed = stage(
        docs.select(document_key().alias("key"), _compute_simhash(shingle_words)),
        "fingerprints",
    )
    precedence = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    distinct = stage(
        keyed.groupBy("fingerprint").agg(F.min(precedence).alias("first")), "distinct"
    )

    roots = find_connected_components(
        _contract_edges(find_hamming_edges(distinct, radius)), "fingerprint"
    )
    linked = roots.unionByName(
        roots.selectExpr("root AS fingerprint", "root").distinct()
    )
    leaders = (
        linked.join(distinct, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    led = distinct.join(
        skew_safe_join(linked, leaders, ["root"]), "fingerprint", "left"
    )
    representatives = led.select(
        "fingerprint", F.coalesce("leader", "first")["key"].alias("representative")
    )
    return skew_safe_join(keyed, representatives, ["fingerprint"]).select(
        "key.doc_id",
        "fingerprint",
        F.col("representative.doc_id").alias("component_id"),
        "representative",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """One row, with all its columns, of each of the :func:`near_duplicate_groups`: one with the smallest id."""
    key = unique_column_name(docs, "key")
    kept = (
        cluster_near_duplicates(docs, shingle_words, radius)
        .select(F.col("representative").alias(key))
        .distinct()
    )
    # If the types differed even in nullability, the join would go by a cast and the texts be shuffled again after it.
    keyed = docs.withColumn(key, document_key().cast(kept.schema[key].dataType))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def find_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``high``, ``low`` that connect exactly what distances up to ``radius`` connect.

    ``fingerprints`` has each ``fingerprint`` once. A search gives a spanning forest of what it finds, not all pairs.
    """
    parts = (
        assign_shards(
            fingerprints,
            radius,
            crowded_above=_TREES_PER_SHARD * TREE_SIZE,
            usual_size=TREE_SIZE // 4,
        )
        .withColumn(
            "part",
            F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / TREE_SIZE)),
        )
        .groupBy("shard", "part")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    )
    trees = stage(
        parts.select(
            "shard",
            "part",
            F.arrow_udf(_build_bk_trees, _TREE_SCHEMA)("members").alias("tree"),
        ),
        "trees",
    )

    # The members of a part search its tree and those of the earlier parts of the shard.
    probes = trees.selectExpr(
        "shard", "explode(sequence(0, part)) AS part", "tree.value AS probes"
    )
    probes = probes.repartition(parallelism(trees.sparkSession), "shard", "part")
    if (trees.agg(F.sum(F.size("tree"))).first()[0] or 0) <= MOST_BROADCAST_NODES:
        trees = F.broadcast(trees)
    searches = probes.join(trees, ["shard", "part"]).select("tree", "probes")
    return searches.mapInArrow(partial(_search_bk_trees, radius=radius), _EDGE_SCHEMA)


def _compute_simhash(shingle_words: int) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return F.arrow_udf(compute, "long")(text_bytes()).alias("fingerprint")


def _build_bk_trees(members: pa.Array) -> pa.Array:
    return pa.array(
        [BKTree.of(values).nodes for values in members.to_pylist()], _TREE_TYPE
    )


def _search_bk_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    def matches(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        for nodes, probes in zip(*batch.columns):
            tree = BKTree(zip(*(field.to_pylist() for field in nodes.values.flatten())))
            for probe in probes.as_py():
                yield from zip(repeat(probe), tree.within(probe, radius))

    return (_build_star_edges(matches(batch)) for batch in batches)


def _contract_edges(links: DataFrame) -> DataFrame:
    """Shorten chains within bounded shares of the links, which spares most passes of the distributed search."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _build_star_edges(
            link for batch in batches for link in zip(*batch.to_pydict().values())
        )

    links = stage(links, "links")
    return links.repartition(links.count() // _LINKS_PER_TASK + 1).mapInArrow(
        contract, _EDGE_SCHEMA
    )


def _build_star_edges(pairs: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    """A link from each value to the least that ``pairs`` connect it with, found by union-find."""
    parents: dict[int, int] = {}

    def root(value: int) -> int:
        while (parent := parents.get(value)) is not None:
            parents[value] = parents.get(parent, parent)
            value = parent
        return value

    for left, right in pairs:
        left, right = root(left), root(right)
        if left != right:
            parents[max(left, right)] = min(left, right)
    highs = list(parents)
    return pa.record_batch(
        {
            "high": pa.array(highs, pa.int64()),
            "low": pa.array(map(root, highs), pa.int64()),
        }
    )
