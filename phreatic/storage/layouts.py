"""Table layouts that support key lookups without a full scan.

A layout partitions and sorts rows on write, and turns lookup keys into predicates that Spark uses for partition
pruning and Parquet data skipping. It affects only which data is read, never the query result.

Every predicate has to be planned, compiled and evaluated against each file. Predicates are therefore omitted when
doing so at most roughly doubles the data read, as with the keys of a large batch, and their number is capped in
proportion to the table size.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache
from heapq import nlargest
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from phreatic.session import estimated_bytes

# Up to this size, a full scan is faster than collecting the lookup keys.
SMALL_TABLE_BYTES = 4 * 2**20

# Writes with fewer rows are not worth splitting into multiple partitions.
SMALL_WRITE_ROWS = 100_000

# This many predicates cost about as much as scanning a small table.
_PREDICATES_PER_SMALL_TABLE = 8

_SLOT_BITS = 20
_MAX_BUCKET_BITS = 10
_MAX_SLOTS = 1024
_MOST_RANGES = 256
_MOST_CELLS = 4096
_CELL_BITS = range(14, 64, 7)

# A function that filters a table's rows by value.
RowFilter = Callable[[DataFrame], DataFrame]


def everything(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged (the identity filter)."""
    return rows


def among(keys_df: DataFrame) -> RowFilter:
    """Return a filter that semi-joins rows with ``keys_df``. A small key set needs no shuffle."""
    return lambda rows: rows.join(keys_df, keys_df.columns, "left_semi")


def is_small_table(rows: DataFrame) -> bool:
    """Return whether the table is small enough that a full scan is cheapest."""
    return estimated_bytes(rows) <= SMALL_TABLE_BYTES


class Layout:
    """Base layout that applies no partitioning, sorting or pruning.

    Attributes:
        columns: Integer columns that the layout adds to the files.
        partitions: The subset of ``columns`` used as partition columns.
        order: Sort columns within each file.
    """

    columns: tuple[str, ...] = ()
    partitions: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    def arrange(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Prepare ``rows`` for writing, given an estimated row count of ``n_rows``."""
        return rows

    def may_hold(self, keys_df: DataFrame, max_predicates: int = sys.maxsize) -> Column:
        """Build a pruning condition that matches every stored row whose key is in ``keys_df``.

        The condition lists at most ``max_predicates`` slots or ranges.
        """
        return F.lit(True)

    def near(self, keys_df: DataFrame) -> RowFilter:
        """Return a filter that prunes a table to the rows that may match ``keys_df``."""
        build_condition = cache(
            lambda max_predicates: self.may_hold(keys_df, max_predicates)
        )
        return lambda rows: (
            rows
            if is_small_table(rows)
            else rows.filter(build_condition(_predicate_budget(rows)))
        )

    def among(self, keys_df: DataFrame) -> RowFilter:
        """Return a filter that prunes with :meth:`near` and then semi-joins with :func:`among`."""
        prune = self.near(keys_df)
        return lambda rows: among(keys_df)(prune(rows))


class HashBucketLayout(Layout):
    """Layout for unordered keys: partitions by a prefix of the key's hash and sorts files by a longer prefix.

    Larger writes use more bits for partitioning. A ``bucket`` is those bits prefixed with a 1 bit, so a single
    predicate works for writes of any size. The bucket of a hot key is written by multiple tasks.

    Args:
        key: SQL expressions that make up the key.
        sort_exprs: Additional integer columns to store and sort by, mapped to their SQL expressions. If the lookup
            keys include such a column, its value is used as a lower bound. If there are too many keys to look up
            individually, those with the lowest values in the first such column still get their own predicates, and
            the rest share one lower bound, which skips all older files.
    """

    partitions = ("bucket",)

    def __init__(self, *key: str, **sort_exprs: str) -> None:
        self.columns = self.order = ("bucket", "slot", *sort_exprs)
        self._slot = (
            f"int(pmod(xxhash64({', '.join(key)}), {2**_SLOT_BITS})) + {2**_SLOT_BITS}"
        )
        self._then_by = sort_exprs

    def arrange(self, rows: DataFrame, n_rows: int) -> DataFrame:
        n_bits = (
            0
            if n_rows < SMALL_WRITE_ROWS
            else min(n_rows.bit_length() // 3, _MAX_BUCKET_BITS)
        )
        bucket_expr = f"shiftright({self._slot}, {_SLOT_BITS - n_bits}) AS bucket"
        sort_exprs = (
            f"{expression} AS {name}" for name, expression in self._then_by.items()
        )
        rows = rows.selectExpr("*", bucket_expr, f"{self._slot} AS slot", *sort_exprs)
        return (
            rows.hint("rebalance", "bucket") if n_bits else rows
        ).sortWithinPartitions(*self.order)

    def may_hold(self, keys_df: DataFrame, max_predicates: int = sys.maxsize) -> Column:
        bound_cols = [name for name in self._then_by if name in keys_df.columns]
        lower_bounds = (F.min(name).alias(name) for name in bound_cols)
        slots_df = keys_df.groupBy(F.expr(f"{self._slot} AS slot")).agg(
            F.count("*"), *lower_bounds
        )
        max_slots = min(max_predicates, _MAX_SLOTS)
        slots = slots_df.sort(*bound_cols, "slot").take(max_slots + 1)
        if len(slots) <= max_slots:
            buckets = {
                row.slot >> (_SLOT_BITS - n_bits)
                for row in slots
                for n_bits in range(_MAX_BUCKET_BITS + 1)
            }
            bucket_predicate = (
                f"bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
            )
            return F.expr(
                f"{bucket_predicate} AND ({_build_slot_predicate(slots, bound_cols)})"
            )
        if not bound_cols:
            return F.lit(True)
        min_bound = slots[0][bound_cols[0]]
        cutoff = slots[-1][bound_cols[0]]
        if (
            cutoff == min_bound
            or cutoff - min_bound
            <= keys_df.agg(F.max(bound_cols[0])).first()[0] - cutoff
        ):
            return F.expr(f"{bound_cols[0]} >= {min_bound}")
        older_slots = [row for row in slots if row[bound_cols[0]] < cutoff]
        return F.expr(
            f"{bound_cols[0]} >= {cutoff} OR ({_build_slot_predicate(older_slots, bound_cols)})"
        )


class RangeLayout(Layout):
    """Layout for a number that increases over time, such as a seq: sorts files so min/max statistics skip most pages.

    Reads skip the widest gaps between the lookup keys, however many keys there are, so a mix of old and new keys does
    not scan everything in between.
    """

    def __init__(self, column: str) -> None:
        self.order = (column,)
        self._column = column

    def arrange(self, rows: DataFrame, n_rows: int) -> DataFrame:
        return rows.sortWithinPartitions(*self.order)

    def may_hold(self, keys_df: DataFrame, max_predicates: int = sys.maxsize) -> Column:
        key_col = F.col(self._column)
        for n_bits in _CELL_BITS:
            grouped = keys_df.filter(key_col.isNotNull()).groupBy(
                F.shiftright(key_col, n_bits)
            )
            if (
                len(
                    bins := grouped.agg(F.min(key_col), F.max(key_col)).take(
                        _MOST_CELLS + 1
                    )
                )
                <= _MOST_CELLS
            ):
                break
        ranges = _coalesce_ranges(
            sorted(row[1:] for row in bins), min(max_predicates, _MOST_RANGES)
        )
        predicates = [
            (low, f"{self._column} >= {low} AND {self._column} <= {high}")
            for low, high in ranges
        ]
        return F.expr(_build_binary_search_predicate(self._column, predicates))


class ConditionalLayout(Layout):
    """Wraps another layout and writes rows that match a SQL condition to separate partitions."""

    def __init__(self, layout: Layout, condition: str) -> None:
        self.columns = ("apart", *layout.columns)
        self.partitions = ("apart", *layout.partitions)
        self.order = ("apart", *layout.order)
        self._layout = layout
        self._condition = condition

    def arrange(self, rows: DataFrame, n_rows: int) -> DataFrame:
        rows = self._layout.arrange(rows, n_rows).selectExpr(
            "*", f"IF({self._condition}, 1, 0) AS apart"
        )
        return rows.sortWithinPartitions(*self.order)

    def may_hold(self, keys_df: DataFrame, max_predicates: int = sys.maxsize) -> Column:
        return self._layout.may_hold(keys_df, max_predicates)

    @staticmethod
    def apart(rows: DataFrame) -> DataFrame:
        """Return the rows that match the condition. All other partitions are pruned."""
        return rows.filter("apart = 1")


def _predicate_budget(rows: DataFrame) -> int:
    return (
        _PREDICATES_PER_SMALL_TABLE * estimated_bytes(rows) // max(SMALL_TABLE_BYTES, 1)
    )


def _coalesce_ranges(
    ranges: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge sorted, disjoint ranges into at most ``max_ranges`` ranges that cover them.

    Gaps narrower than the smallest bin are always merged. The narrowest remaining gaps are merged too, as long as
    together they at most double the data read.
    """
    gaps = {
        idx: right[0] - left[1] for idx, (left, right) in enumerate(pairwise(ranges), 1)
    }
    candidates = [
        idx
        for idx in reversed(nlargest(max_ranges - 1, gaps, gaps.get))
        if gaps[idx] >> _CELL_BITS[0]
    ]
    covered = (
        ranges[-1][1] - ranges[0][0] - sum(map(gaps.get, candidates)) if ranges else 0
    )
    splits = sorted(
        idx
        for idx, total in zip(candidates, accumulate(map(gaps.get, candidates)))
        if total > covered
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *splits, len(ranges)])
        if start < end
    ]


def _build_slot_predicate(slots: list[Row], bound_cols: list[str]) -> str:
    predicates = (
        " AND ".join(
            [f"slot = {row.slot}", *(f"{name} >= {row[name]}" for name in bound_cols)]
        )
        for row in slots
    )
    return _build_binary_search_predicate(
        "slot", sorted(zip((row.slot for row in slots), predicates))
    )


def _build_binary_search_predicate(
    column: str, predicates: list[tuple[int, str]]
) -> str:
    """OR together predicates as a binary search. Each is paired with the lowest value of ``column`` it matches.

    With an IN list, Parquet would compare only the list's minimum and maximum against its page statistics.
    """
    if len(predicates) <= 1:
        return predicates[0][1] if predicates else "false"
    middle = len(predicates) // 2
    lower = _build_binary_search_predicate(column, predicates[:middle])
    upper = _build_binary_search_predicate(column, predicates[middle:])
    return f"{column} < {predicates[middle][0]} AND ({lower}) OR {column} >= {predicates[middle][0]} AND ({upper})"
