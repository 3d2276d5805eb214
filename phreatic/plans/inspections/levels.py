"""Time series analysis of water levels per instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators.series import (
    find_constant_runs,
    resample_monthly,
    with_changes,
    with_robust_scores,
)
from phreatic.plans.inputs import read_daily_values


def reading_changes(
    spark: SparkSession, data_dir: str, *, lookback_days: int = 90
) -> DataFrame:
    """Compute the rate of change between inspections and the value range over the lookback window."""
    return with_changes(read_daily_values(spark, data_dir), lookback_days)


def reading_outliers(
    spark: SparkSession, data_dir: str, *, min_days: int = 10, max_score: float = 3.5
) -> DataFrame:
    """Find daily values far from their instrument's median, such as those with a misplaced decimal point."""
    return with_robust_scores(read_daily_values(spark, data_dir), min_days).filter(
        F.abs("score") > max_score
    )


def stuck_readings(
    spark: SparkSession, data_dir: str, *, min_days: int = 5
) -> DataFrame:
    """Find runs of identical daily values, which can indicate a blocked tube or copied readings."""
    return find_constant_runs(read_daily_values(spark, data_dir)).filter(
        F.col("n_days") >= min_days
    )


def month_start_levels(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 120
) -> DataFrame:
    """Resample irregular inspections to the first of each month, so that instruments can be compared."""
    return resample_monthly(read_daily_values(spark, data_dir), max_gap_days)
