"""Split a database table into balanced range partitions for parallel JDBC reads.

Equal-width key ranges are skewed by hot keys and outliers. Instead, the database counts rows per key, and per day for
each hot key, and Spark computes quantiles from those counts. The ranges are always disjoint and exhaustive, so rows
inserted between the count and the read are still read exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.operators.skew import with_running_aggregates
from phreatic.storage.scratch import stage

# A key is split by day if its row count exceeds this fraction of the target partition size.
_HOT_KEY_FRACTION = 1 / 16


def build_partition_predicates(
    run_query: Callable[[str], DataFrame],
    table: str,
    key_col: str,
    date_col: str | None,
    n_partitions: int,
) -> list[str]:
    """Return at most ``n_partitions`` disjoint, exhaustive SQL predicates that match similar numbers of rows.

    Args:
        run_query: Runs a SQL statement in the database.
        key_col: The integer column to partition by. Nulls sort first.
        date_col: The date column used to split hot keys, if the table has one.
    """
    key_counts = run_query(
        f"SELECT {key_col}, COUNT(*) AS n FROM {table} GROUP BY {key_col}"
    ).toDF("key", "n")
    histogram = stage(
        key_counts.selectExpr("bigint(key)", "date(NULL) AS day", "bigint(n)"), "counts"
    )
    n_rows = histogram.agg(F.sum("n")).first()[0] or 1
    is_hot_key = F.col("n") > _HOT_KEY_FRACTION * n_rows / n_partitions
    if date_col and (hot_keys := histogram.filter(is_hot_key).collect()):
        key_filter = " OR ".join(
            f"{key_col} IS NULL" if row.key is None else f"{key_col} = {row.key}"
            for row in hot_keys
        )
        day_counts = run_query(
            f"SELECT {key_col}, {date_col}, COUNT(*) AS n FROM {table} WHERE {key_filter} GROUP BY {key_col}, {date_col}"
        )
        day_counts = day_counts.toDF("key", "day", "n").groupBy(
            F.expr("bigint(key)"), F.expr("date(day)")
        )
        histogram = histogram.filter(~is_hot_key).union(
            day_counts.agg(F.expr("bigint(sum(n))"))
        )

    cumulative = with_running_aggregates(
        histogram, [], ["key", "day"], sums={"n_before": F.col("n")}
    )
    partitions = cumulative.groupBy(
        F.expr(
            f"least(floor((n_before + n / 2) * {n_partitions} / {n_rows}), {n_partitions - 1})"
        )
    )
    starts = (
        partitions.agg(F.min(F.struct("n_before", "key", "day")).alias("first"))
        .select("first.*")
        .collect()
    )
    lower_bounds = [
        _lower_bound_predicate(key_col, date_col, start.key, start.day)
        for start in sorted(starts)[1:]
    ]
    return [
        f"({lower}) AND NOT ({upper})"
        for lower, upper in pairwise(["1 = 1", *lower_bounds, "1 = 0"])
    ]


def _lower_bound_predicate(
    key_col: str, date_col: str | None, start_key: int | None, start_date: date | None
) -> str:
    """Build an inclusive lower-bound predicate that never evaluates to null and can use an index on the key."""
    if start_date is None:
        return f"{key_col} IS NOT NULL AND {key_col} >= {start_key}"
    date_predicate = (
        f"{date_col} IS NOT NULL AND {date_col} >= {{d '{start_date.isoformat()}'}}"
    )
    if start_key is None:
        return f"{key_col} IS NOT NULL OR ({date_predicate})"
    return f"{key_col} IS NOT NULL AND {key_col} >= {start_key} AND ({key_col} > {start_key} OR ({date_predicate}))"
