"""Approximate aggregations with accuracy settings shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hll_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch that can be stored and merged. Its estimate has a standard error of 0.8%."""
    return F.hll_sketch_agg(value, lgConfigK=14)


def approx_quantiles(value: Column, *probabilities: float) -> Column:
    """Return an array of approximate quantiles, each an observed value with a relative rank error of at most 0.01%."""
    return F.percentile_approx(value, list(probabilities), accuracy=10_000)
