"""Analysis of how filters overlap and how many documents each removes under every filter order.

A single pass aggregates the corpus into counts per set of failed filters. The sets of applied filters form a lattice,
where an edge applies one more filter and an order is a path from bottom to top. The documents removed at a step depend
only on its edge. Forward and backward path counts give the number of orders that use each edge, which weights the
per-edge removals to produce Shapley values. The steps of any order are looked up from the same edges.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.llm.columns import unique_column_name, quoted, text_or_empty
from phreatic.operators.skew import skew_safe_join
from phreatic.session import configure

# Ten filters produce 5,120 edges. The permutations of eight filters have 322,560 steps in total.
MAX_FILTERS = 10
MAX_ORDERED_FILTERS = 8


@dataclass(frozen=True)
class FilterAudit:
    """The subset lattice of a set of filters, with document counts for each edge.

    Attributes:
        names: The filter names. A set of filters is a bitmask in which bit ``i`` represents ``names[i]``.
        edges: One row per ``part``, set of filters already ``applied``, and next ``filter``. It counts the documents
            ``kept`` after the step, ``removed`` by it, and ``redundant`` (failing it but already removed). It also has
            ``unique_fails`` (failing only this filter), a removal count for each loss condition, ``n_orders`` (orders
            that include the step), and ``shapley`` (the filter's removals summed over all orders).
    """

    names: tuple[str, ...]
    edges: DataFrame

    def shapley_values(self) -> DataFrame:
        """Return ``fails``, ``unique_fails`` and the Shapley ``share`` of removals per ``part`` and ``filter``."""
        first_steps = self.edges.filter("applied = 0")
        share = (F.col("shapley") / math.factorial(len(self.names))).alias("share")
        return first_steps.select(
            "part", "filter", F.col("removed").alias("fails"), "unique_fails", share
        )

    def steps(self, separator: str = " > ") -> DataFrame:
        """Return the edges along every ``filter_order``, with a 1-based ``step`` number."""
        if len(self.names) > MAX_ORDERED_FILTERS:
            raise ValueError(
                f"the orders of more than {MAX_ORDERED_FILTERS} filters are too many to list"
            )
        step_rows = [
            {
                "filter_order": separator.join(self.names[bit] for bit in order),
                "step": position + 1,
                "applied": sum(1 << applied_bit for applied_bit in order[:position]),
                "filter": self.names[bit],
            }
            for order in permutations(range(len(self.names)))
            for position, bit in enumerate(order)
        ]
        schema = "filter_order string, step int, applied int, filter string"
        steps = self.edges.sparkSession.createDataFrame(
            pa.Table.from_pylist(step_rows), schema
        )
        return self.edges.join(F.broadcast(steps), ["applied", "filter"]).drop(
            "applied", "n_orders"
        )


def audit_filters(
    docs: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
) -> FilterAudit:
    """Audit filters within each ``part``. Each filter is defined by the condition under which a document fails it.

    ``losses`` maps names to conditions, such as having a good label; removed documents that match one are also counted
    separately. A null condition is treated as false, and a null part as the empty string. Every row is counted,
    including duplicates, and only the columns referenced by the conditions are read. Each part has every edge,
    including those with zero counts. Empty input produces no parts.
    """
    names, losses = tuple(fail_conditions), dict(losses or {})
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    configure(docs.sparkSession)
    failed_mask = sum(
        F.when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(fail_conditions.values())
    )
    histogram = docs.groupBy(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        failed_mask.alias("failed"),
    ).agg(
        F.count("*").alias("n"),
        F.array(*map(F.count_if, losses.values()))
        .cast("array<long>")
        .alias("n_marked"),
    )

    def sum_if(condition: str, count: Column = F.col("n")) -> Column:
        return F.sum(F.when(F.expr(condition), count).otherwise(0))

    is_removed = "failed & applied = 0 AND failed & added != 0"
    forward_counts, backward_counts = (
        F.lit(counts) for counts in count_paths(len(names))
    )
    edges = (
        histogram.withColumn(
            "applied", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(names) - 1)))
        )
        .select("*", F.posexplode(F.lit(list(names))).alias("bit", "filter"))
        .withColumn("added", F.expr("shiftleft(1, bit)"))
        .filter("applied & added = 0")
        .groupBy("part", "applied", "filter", "added")
        .agg(
            sum_if("failed & (applied | added) = 0").alias("kept"),
            sum_if(is_removed).alias("removed"),
            sum_if("failed & applied != 0 AND failed & added != 0").alias("redundant"),
            sum_if("failed = added").alias("unique_fails"),
            *(
                sum_if(is_removed, F.col("n_marked")[index]).alias(name)
                for index, name in enumerate(losses)
            ),
        )
        .withColumn(
            "n_orders",
            forward_counts[F.col("applied")]
            * backward_counts[F.expr("applied | added")],
        )
        .withColumn(
            "shapley",
            F.sum(F.expr("removed * n_orders")).over(
                Window.partitionBy("part", "filter")
            ),
        )
    )
    return FilterAudit(names, edges.drop("added"))


def count_paths(n_filters: int) -> tuple[list[int], list[int]]:
    """For each set of filters, count the lattice paths from the empty set to it, and from it to the full set."""
    n_sets = 2**n_filters
    edges = [
        (src, src | 1 << bit)
        for src in range(n_sets)
        for bit in range(n_filters)
        if not src >> bit & 1
    ]
    forward_counts = [1] + [0] * (n_sets - 1)
    backward_counts = [0] * (n_sets - 1) + [1]
    for src, dst in edges:
        forward_counts[dst] += forward_counts[src]
    for src, dst in reversed(edges):
        backward_counts[src] += backward_counts[dst]
    return forward_counts, backward_counts


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, for exact duplicate detection. Null text is treated as empty."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def flag_duplicates(df: DataFrame, digest_col: str) -> DataFrame:
    """Add ``is_copy``, which is true if a row with a smaller ``doc_id`` has the same digest.

    A row with a null id is never flagged and never causes another row to be flagged. Every column is shuffled, so
    derive what is needed from the text and drop it first.
    """
    first_id_col = unique_column_name(df, "first_id")
    first_ids = df.groupBy(quoted(digest_col)).agg(F.min("doc_id").alias(first_id_col))
    is_duplicate = F.coalesce(F.col("doc_id") > F.col(first_id_col), F.lit(False))
    return (
        skew_safe_join(df, first_ids, [digest_col])
        .withColumn("is_copy", is_duplicate)
        .drop(first_id_col)
    )
