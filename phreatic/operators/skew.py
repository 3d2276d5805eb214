"""Joins and running aggregates that handle data skew by spreading hot keys across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.session import estimated_bytes, parallelism
from phreatic.storage.scratch import stage

# The size below which Spark does not split a file.
_SPLIT_BYTES = 4 * 1024 * 1024

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16


def skew_safe_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``summary`` with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A
    summary that was just aggregated by the same keys does not, so it is rebalanced first.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input that is too small to give every core a split, ahead of expensive per-row work.

    Larger and streaming inputs are returned unchanged, so at most a few megabytes per core are shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimated_bytes(df) > n_cores * _SPLIT_BYTES:
        return df
    return df.repartition(n_cores)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    maxima: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
    least_rows_to_cut: int = 0,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, and an ``is_last`` flag.

    Equivalent to a window partitioned by ``keys``, which may be empty, but no task processes an entire hot key.
    Hot keys are range-partitioned by ``order`` into slices, each a fraction of the average task size. The
    window runs per slice and is merged with the aggregates of the key's preceding slices. There are a few
    slices per task regardless of data size, which bounds both broadcasts. The rows are shuffled once.

    Args:
        keys: Non-null columns to partition by.
        order: Columns that order the rows of each key, without ties.
        maxima: Output columns mapped to expressions for a running maximum; null if there is no preceding value.
        sums: Output columns mapped to expressions for a running sum; 0 if there is no preceding value.
        least_rows_to_cut: Inputs with fewer rows use a plain window, skipping the jobs that compute slice boundaries.
    """
    agg_specs = [
        (name, value, F.max, F.greatest) for name, value in (maxima or {}).items()
    ]
    agg_specs += [(name, value, F.sum, _add) for name, value in (sums or {}).items()]

    df = stage(df, "ordered")
    if (n_rows := df.count()) < least_rows_to_cut:
        null_prefix_cols = dict.fromkeys(
            ["next_slice", *(name for name, *_ in agg_specs)], F.lit(None)
        )
        return _accumulate_within_slices(
            df.withColumns(null_prefix_cols), keys, order, agg_specs
        )
    all_rows, hot_key_rows = _split_hot_keys(df, n_rows, keys, order)
    slice_window = Window.partitionBy(*keys).orderBy("slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = (
        hot_key_rows.groupBy(*keys, "slice")
        .agg(*(agg_fn(value).alias(name) for name, value, agg_fn, _ in agg_specs))
        .select(
            *keys,
            "slice",
            F.lead("slice").over(slice_window).alias("next_slice"),
            *(
                agg_fn(name).over(preceding_slices).alias(name)
                for name, _, agg_fn, _ in agg_specs
            ),
        )
    )
    joined = all_rows.join(F.broadcast(prefix_aggregates), [*keys, "slice"], "left")
    return _accumulate_within_slices(joined, [*keys, "slice"], order, agg_specs).drop(
        "slice"
    )


def _accumulate_within_slices(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    agg_specs: list[tuple],
) -> DataFrame:
    """Compute running aggregates within each slice and merge them with each row's aggregates from preceding slices."""
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {
        name: merge_fn(F.col(name), agg_fn(value).over(preceding_rows))
        for name, value, agg_fn, merge_fn in agg_specs
    }
    columns["is_last"] = F.lead(F.lit(0)).over(window).isNull() & F.isnull("next_slice")
    return df.withColumns(columns).drop("next_slice")


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of non-null values per key, without collecting a hot key into one task."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n_equal"))
    )
    ranked = with_running_aggregates(
        counts, keys, [value_col], sums={"n_below": F.col("n_equal")}
    )
    group_sizes = ranked.filter("is_last").select(
        *keys, F.expr("n_below + n_equal AS n")
    )
    middle_values = skew_safe_join(ranked, group_sizes, keys, "inner").filter(
        "n BETWEEN 2 * n_below AND 2 * (n_below + n_equal)"
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def _add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


def _split_hot_keys(
    df: DataFrame, n_rows: int, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``slice`` index and return two DataFrames: all rows, and only the rows of keys that are split.

    Slice boundaries come from a sample, as in range partitioning; they affect row placement, never the result.
    Sampling is hash-based, so a recomputed task finds the same boundaries.
    """
    n_slices = _SLICES_PER_TASK * parallelism(df.sparkSession)
    sample_fraction = min(1.0, n_slices * _SAMPLES_PER_SLICE / max(n_rows, 1))
    sort_key = F.struct(*order)
    sorted_samples = F.sort_array(F.collect_list(sort_key))
    split_points = F.filter(
        sorted_samples, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    boundaries = (
        df.filter(F.xxhash64(*keys, *order) / 2.0**64 + 0.5 <= sample_fraction)
        .groupBy(*keys)
        .agg(split_points.alias("cuts"))
        .filter("size(cuts) > 0")
    )
    if not keys:
        sliced = _with_slice_index(
            df.withColumn("cuts", boundaries.scalar()), order, 2 * n_slices
        )
        return sliced, sliced
    all_rows, hot_key_rows = (
        df.join(F.broadcast(boundaries), list(keys), how) for how in ("left", "inner")
    )
    return _with_slice_index(all_rows, order, 2 * n_slices), _with_slice_index(
        hot_key_rows, order, 2 * n_slices
    )


def _with_slice_index(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Replace the sorted ``cuts`` array with ``slice``, the number of boundaries at or before the row's sort key.

    The binary search is unrolled instead of using a lambda so that it stays in the same whole-stage codegen
    stage as the join. At a codegen boundary, the array would be copied into every row.
    """
    df = df.withColumn("slice", F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        reached_boundary = (
            f"get(cuts, slice + {2**power - 1}) <= struct({', '.join(order)})"
        )
        df = df.withColumn(
            "slice", F.expr(f"slice + IF({reached_boundary}, {2**power}, 0)")
        )
    return df.drop("cuts")
