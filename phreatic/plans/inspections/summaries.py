"""Aggregates for periodic monitoring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.sketches import hll_sketch, approx_quantiles
from phreatic.operators.catalog import CODE_COLUMN, filter_dated_inspections
from phreatic.operators.series import DATE_COLUMN, VALUE_COLUMN
from phreatic.operators.skew import skew_safe_join
from phreatic.plans.inputs import read_active, read_daily_values, read_register
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sources.tables import read_measurements
from phreatic.storage.scratch import output_folder
from phreatic.storage.tables import SnapshotTable


def monthly_reading_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the daily values of active instruments by company and type, at month, year and total grain."""
    instruments = read_active(spark, data_dir, settings).filter(
        "cd_empresa IS NOT NULL"
    )
    monthly_stats = (
        read_daily_values(spark, data_dir)
        .groupBy(CODE_COLUMN, F.trunc(DATE_COLUMN, "month").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.sum(VALUE_COLUMN).alias("total"),
            F.min(VALUE_COLUMN).alias("low"),
            F.max(VALUE_COLUMN).alias("high"),
        )
    )
    return (
        _expand_time_grains(monthly_stats.join(instruments, CODE_COLUMN))
        .groupBy("cd_empresa", "type_group", "grain", "period_label")
        .agg(
            F.sum("n").alias("n_values"),
            F.count_distinct(CODE_COLUMN).alias("n_instruments"),
            F.min("low").alias("min_reading"),
            (F.sum("total") / F.sum("n")).alias("mean_reading"),
            F.max("high").alias("max_reading"),
        )
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of all readings per instrument type and year."""
    readings = filter_dated_inspections(read_measurements(spark, data_dir)).filter(
        F.isnotnull(VALUE_COLUMN)
    )
    return (
        skew_safe_join(
            readings,
            read_register(spark, data_dir).select(CODE_COLUMN, "type_group"),
            [CODE_COLUMN],
            "inner",
        )
        .groupBy("type_group", F.year(DATE_COLUMN).alias("reading_year"))
        .agg(
            F.count("*").alias("n_readings"),
            approx_quantiles(F.col(VALUE_COLUMN), 0.05, 0.5, 0.95).alias("p"),
        )
        .selectExpr(
            "type_group",
            "reading_year",
            "n_readings",
            "p[0] AS p05",
            "p[1] AS p50",
            "p[2] AS p95",
        )
    )


def approx_inspected_instruments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate how many distinct instruments were inspected per month, per year and in total.

    One HyperLogLog sketch is stored per month. Longer periods are computed by merging the monthly sketches,
    which avoids a second scan of the history.
    """
    sketch_table = SnapshotTable(
        spark,
        f"{output_folder(spark, settings)}/monthly_sketches",
        "month date, n_rows bigint, codes binary",
    )
    sketch_table.replace(
        filter_dated_inspections(read_measurements(spark, data_dir))
        .groupBy(F.trunc(DATE_COLUMN, "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"), hll_sketch(F.col(CODE_COLUMN)).alias("codes")
        )
    )
    return (
        _expand_time_grains(sketch_table.read())
        .groupBy("grain", "period_label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("approx_instruments"),
        )
    )


def _expand_time_grains(monthly_stats: DataFrame) -> DataFrame:
    """Expand each row into one row per time grain (month, year and total), with its period label."""
    return monthly_stats.selectExpr(
        "*",
        """stack(3, 'month', date_format(month, 'yyyy-MM'), 'year', date_format(month, 'yyyy'), 'total', 'all')
           AS (grain, period_label)""",
    )
