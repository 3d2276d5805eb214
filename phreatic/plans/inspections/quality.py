"""Data quality checks on the inspection history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phreatic.functions.json_values import finite
from phreatic.operators.catalog import CODE_COLUMN, filter_dated_inspections
from phreatic.operators.series import DATE_COLUMN, VALUE_COLUMN, instrument_date_window
from phreatic.operators.skew import skew_safe_join
from phreatic.session import run_concurrently
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sources.schemas import SCHEMAS
from phreatic.sources.tables import read_measurements, read_table
from phreatic.storage.scratch import output_folder, stage
from phreatic.storage.tables import SnapshotTable


def inspection_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split inspections into clean and quarantine tables, and count rows per load month and verdict.

    Each row gets the first matching verdict: ``no_code``, ``unknown_instrument``, ``no_date``, ``future_date``,
    ``no_reading``, ``repeat`` or ``ok``. Quarantined rows are deduplicated, with their count in ``n_rows``.
    """
    inspections = read_table(spark, data_dir, "inspections")
    join_key = "cd_inspecao_piezometro"
    known_codes = read_table(spark, data_dir, "instruments").selectExpr(
        f"{CODE_COLUMN} AS {join_key}", "true AS is_known"
    )
    rejection_reason = (
        F.when(F.isnull(join_key), "no_code")
        .when(F.isnull("is_known"), "unknown_instrument")
        .when(F.isnull(DATE_COLUMN), "no_date")
        .when(F.col(DATE_COLUMN) > F.to_date("loaded_at"), "future_date")
        .when(finite(F.col(VALUE_COLUMN)).isNull(), "no_reading")
    )
    deduplicated = inspections.groupBy(*inspections.columns).agg(
        F.count("*").alias("n_copies")
    )
    validated = stage(
        skew_safe_join(deduplicated, known_codes.distinct(), [join_key]).withColumn(
            "flaw", rejection_reason
        ),
        "judged",
    )
    rejected = validated.selectExpr(
        "*",
        "coalesce(flaw, 'repeat') AS verdict",
        "n_copies - IF(flaw IS NULL, 1, 0) AS n_rows",
    )

    output_dir = output_folder(spark, settings)
    schema = SCHEMAS["inspections"]
    clean_table = SnapshotTable(spark, f"{output_dir}/clean_inspections", schema)
    quarantine_table = SnapshotTable(
        spark,
        f"{output_dir}/quarantined_inspections",
        f"{schema}, verdict string, n_rows bigint",
    )
    run_concurrently(
        spark,
        lambda: clean_table.replace(validated.filter("flaw IS NULL")),
        lambda: quarantine_table.replace(rejected.filter("n_rows > 0")),
    )
    return (
        quarantine_table.read()
        .unionByName(
            clean_table.read().selectExpr("*", "'ok' AS verdict", "1L AS n_rows")
        )
        .groupBy(
            F.trunc(F.to_date("loaded_at"), "month").alias("load_month"), "verdict"
        )
        .agg(
            F.sum("n_rows").alias("n_rows"), F.count_distinct(join_key).alias("n_codes")
        )
    )


def same_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which an instrument has conflicting readings. The catalog publishes only the maximum."""
    return (
        filter_dated_inspections(read_measurements(spark, data_dir))
        .groupBy(CODE_COLUMN, DATE_COLUMN, VALUE_COLUMN)
        .agg(F.max("loaded_at").alias("loaded_at"))
        .groupBy(CODE_COLUMN, DATE_COLUMN)
        .agg(
            F.count(VALUE_COLUMN).alias("n_values"),
            F.min(VALUE_COLUMN).alias("min_reading"),
            F.max(VALUE_COLUMN).alias("max_reading"),
            F.max(
                F.when(F.isnotnull(VALUE_COLUMN), F.struct("loaded_at", VALUE_COLUMN))
            )[VALUE_COLUMN].alias("last_entered"),
        )
        .withColumn(
            "is_latest",
            F.col(DATE_COLUMN)
            == F.max(DATE_COLUMN).over(Window.partitionBy(CODE_COLUMN)),
        )
        .filter("n_values > 1")
    )


def inspection_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's median and longest gap between inspections, in days (earliest gap on ties)."""
    gap_sort_key = F.when(F.isnotnull("gap"), F.struct(-F.col("gap"), DATE_COLUMN))
    return (
        filter_dated_inspections(read_measurements(spark, data_dir))
        .select(CODE_COLUMN, DATE_COLUMN)
        .distinct()
        .withColumn(
            "gap",
            F.datediff(F.lead(DATE_COLUMN).over(instrument_date_window()), DATE_COLUMN),
        )
        .groupBy(CODE_COLUMN)
        .agg(
            F.count("*").alias("n_days"),
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.min(gap_sort_key)[DATE_COLUMN].alias("max_gap_start"),
        )
    )
