"""Tests that operators return exact results and keep partitions balanced under key skew."""

import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from phreatic import configure
from phreatic.operators.components import group_by_shared_keys
from phreatic.operators.sessions import (
    BLOCK_BITS,
    debounce_sessions,
    assign_sessions,
    number_sessions,
)
from phreatic.operators.skew import (
    exact_median,
    skew_safe_join,
    with_running_aggregates,
)
from tests.support.tables import assert_rows_equal, frame


@pytest.fixture
def uncoalesced(spark):
    """Return a session that simulates large data: no coalescing, no auto-broadcast and low skew thresholds."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    return session


def _get_largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("least_rows_to_cut", [0, 5000])
def test_running_aggregates_match_sequential_scan(spark, keys, least_rows_to_cut):
    rng = Random(3)
    rows = [
        (rng.choice((0, 0, 1, pos)), pos, rng.choice((None, rng.randint(-50, pos))))
        for pos in range(4000)
    ]
    last_pos = {key if keys else None: pos for key, pos, _ in rows}
    seen, expected = defaultdict(list), []
    for key, pos, value in rows:
        group = key if keys else None
        expected.append(
            (
                pos,
                max(seen[group], default=None),
                sum(seen[group]),
                pos == last_pos[group],
            )
        )
        seen[group] += [] if value is None else [value]

    df = frame(
        spark, "key bigint, place bigint, value bigint", rng.sample(rows, len(rows))
    )
    aggregates = {"maxima": {"top": F.col("value")}, "sums": {"total": F.col("value")}}
    result = with_running_aggregates(
        df, keys, ["place"], **aggregates, least_rows_to_cut=least_rows_to_cut
    )
    assert_rows_equal(result.select("place", "top", "total", "is_last"), expected)


def test_running_aggregates_split_hot_key_across_partitions(uncoalesced):
    df = uncoalesced.range(400_000).selectExpr("IF(id < 300000, 0, id) AS key", "id")
    counts_df = with_running_aggregates(df, ["key"], ["id"], sums={"n": F.lit(1)})
    correct_df = counts_df.filter("n = IF(key = 0, id, 0) AND is_last = (id >= 299999)")
    assert correct_df.count() == 400_000
    assert _get_largest_partition_share(correct_df) < 0.3


def test_skew_safe_join_splits_hot_key_across_partitions(uncoalesced):
    df = uncoalesced.range(400_000, numPartitions=16).selectExpr(
        "IF(id < 300000, 0, id div 9) AS key", "id"
    )
    joined_df = skew_safe_join(
        df, df.groupBy("key").agg(F.max("id").alias("top")), ["key"]
    )
    assert (
        _get_largest_partition_share(joined_df.filter("top <=> NULL OR top >= id"))
        < 0.3
    )


def test_exact_median(spark):
    rng = Random(5)
    groups = {
        0: [rng.randint(0, 10**6) for _ in range(3000)],
        1: [5],
        2: [1, 2],
        3: [1, 1, 9, 9],
        4: [-3, 7, 7],
    }
    groups |= {key: [rng.randint(0, 4) for _ in range(key)] for key in range(5, 30)}
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [(99, None)]
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_median(frame(spark, "key bigint, value bigint", rows), ["key"], "value"),
        expected,
    )


def test_sessions_span_time_block_boundaries(spark):
    gap = timedelta(seconds=2)
    tick = timedelta(microseconds=1)
    block = gap * 2**BLOCK_BITS
    boundary = datetime.min + (datetime(2025, 1, 1) - datetime.min) // block * block
    sessions = {
        ("endless", 1): [
            boundary - gap + step * gap for step in range(2**BLOCK_BITS + 3)
        ],
        ("joined", 1): [boundary - tick, boundary - tick + gap],
        ("parted", 1): [boundary - tick],
        ("parted", 2): [boundary + gap],
        ("near", 1): [boundary - gap],
        ("near", 2): [boundary + tick, boundary + tick, boundary + gap],
        ("near", 3): [boundary + block - gap, boundary + block],
        ("old", 1): [datetime(1969, 12, 31, 23, 59, 58, 500_000)],
        ("old", 2): [datetime(1970, 1, 1, 0, 0, 1)],
    }
    expected = [
        (feed, ts, number, times[-1] + gap)
        for (feed, number), times in sessions.items()
        for ts in times
    ]
    messages_df = frame(
        spark,
        "seq bigint, feed string, ts timestamp_ntz, kind string, verdict string",
        [
            (seq, feed, ts, "photo", "accepted")
            for seq, (feed, ts, _, _) in enumerate(expected)
        ],
    )
    result = assign_sessions(
        messages_df, number_sessions(debounce_sessions(messages_df, gap)), gap
    )
    assert_rows_equal(result.select("feed", "ts", "session_no", "flushed_at"), expected)


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    rng = Random(9)
    nodes = rng.sample(range(10_000), 2300)
    chain = nodes[:250]
    clique = nodes[250:2250]
    isolated = nodes[2250:]
    rows = [
        (node, f"link {pos + offset}")
        for pos, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "common") for node in clique] * 2 + [
        (node, f"own {node}") for node in isolated
    ]
    expected = [
        (node, min(group))
        for group in (chain, clique)
        for node in group
        if node != min(group)
    ]
    assert_rows_equal(
        group_by_shared_keys(
            frame(spark, "node bigint, key string", rows), "node", ["key"]
        ),
        expected,
    )
