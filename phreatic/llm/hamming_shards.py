"""Sharding of fingerprints so that any two within a Hamming radius have a shard in common.

The 64 bits are split into blocks, as in Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). Two
fingerprints within the radius differ in at most ``radius`` blocks. A shard is keyed by one choice of the remaining
blocks and their value. The number of key bits is capped so that shards stay large enough for the search within a shard
to prune effectively.

Texts generated from the same template agree on many bits and produce oversized shards. These are split recursively on
the bits that still vary within the shard, as long as each split at least halves the number of candidate pairs.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.operators.skew import skew_safe_join
from phreatic.storage.scratch import stage

_MAX_SHARDS_PER_FINGERPRINT = 64


def assign_shards(
    fingerprints: DataFrame, radius: int, crowded_above: int, usual_size: int = 1
) -> DataFrame:
    """Return one row per ``fingerprint`` and ``shard``, with the shard size as ``count``. Singleton shards are dropped.

    ``fingerprints`` must be unique on ``fingerprint``. Unrelated fingerprints form shards of ``usual_size`` to twice
    that. A shard exceeds ``crowded_above`` only if its fingerprints are too similar for a split to separate them.
    """
    n_fingerprints = fingerprints.count()
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in build_shard_masks(n_fingerprints // usual_size, radius)
        )
    )
    root_shard = fingerprints.withColumns(
        {"shard": F.lit(0), "count": F.lit(n_fingerprints), "masks": masks}
    )
    members, finalized = _split_shards(root_shard, radius, crowded_above), []
    while not (oversized := members.filter("masks IS NOT NULL")).isEmpty():
        subshards = _split_shards(oversized, radius, crowded_above)
        pair_counts = subshards.groupBy("parent").agg(
            F.expr("sum(CAST(count - 1 AS decimal(19))) AS n_partners")
        )
        unsplittable = stage(
            pair_counts.filter(
                "2 * n_partners / parent.count > parent.count - 1"
            ).select("parent"),
            "futile",
        )
        finalized.append(members.filter("masks IS NULL"))
        finalized.append(
            oversized.join(unsplittable.select("parent.shard"), "shard", "left_semi")
        )
        members = subshards.join(unsplittable, "parent", "left_anti")
    return reduce(
        DataFrame.union,
        (df.select("fingerprint", "shard", "count") for df in (*finalized, members)),
    )


def build_shard_masks(n_shards: int, radius: int) -> list[int]:
    """Build signed bitmasks such that any two fingerprints within ``radius`` are equal under at least one.

    Each mask yields up to ``n_shards`` distinct values. Wider masks must overlap, so a larger corpus needs more masks.
    """
    n_bits, n_blocks = max(n_shards.bit_length() - 1, 0), radius + 1
    while (
        64 * (n_blocks - radius) / n_blocks < n_bits
        and math.comb(n_blocks + 1, radius) <= _MAX_SHARDS_PER_FINGERPRINT
    ):
        n_blocks += 1
    masks = {
        sum([1 << bit for bit in range(64) if bit % n_blocks in blocks][:n_bits])
        for blocks in combinations(range(n_blocks), n_blocks - radius)
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _split_shards(members: DataFrame, radius: int, crowded_above: int) -> DataFrame:
    """Assign each member to one subshard per mask in ``masks``. Members of oversized subshards get new ``masks``."""
    assignments = members.withColumn("mask", F.explode("masks")).selectExpr(
        "fingerprint",
        "struct(shard, count) AS parent",
        "xxhash64(shard, mask, fingerprint & mask) AS shard",
    )
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    shards = (
        assignments.groupBy("shard")
        .agg(F.count("*").alias("count"), varying_bits)
        .filter("count > 1")
    )
    masks = F.when(
        F.col("count") > crowded_above, _split_mask(F.col("varying"), radius + 1)
    )
    return stage(
        skew_safe_join(
            assignments,
            shards.select("shard", "count", masks.alias("masks")),
            ["shard"],
            "inner",
        ),
        "shards",
    )


def _split_mask(mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across an array of ``n_blocks`` masks."""
    all_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(
            set_bits, lambda _, index: index % n_blocks == block_index
        )
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(n_blocks))), build_block_mask)
