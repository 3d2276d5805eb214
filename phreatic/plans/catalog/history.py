"""Jobs on the catalog's source inspections and the change history of its latest readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phreatic.functions.clock import interval, timestamp_literal
from phreatic.operators.catalog import (
    CODE_COLUMN,
    filter_dated_inspections,
    join_latest_inspection,
    latest_inspection_date,
    merge_latest,
    recency_sort_key,
)
from phreatic.plans.inputs import read_active, read_catalog_instruments
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sources.tables import read_measurements
from phreatic.storage.scratch import output_folder
from phreatic.storage.tables import SnapshotTable

LATEST_SCHEMA = "cd_piezometro bigint, dt_inspecao date, qt_leitura double, n_changes bigint, changed_year int"


def latest_inspection_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List all inspections on each catalog instrument's latest date, to trace its published reading."""
    instruments = read_catalog_instruments(spark, data_dir, settings).select(
        CODE_COLUMN
    )
    return join_latest_inspection(instruments, read_measurements(spark, data_dir))


def catalog_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconstruct what past daily refreshes would have published, as SCD Type 2 rows per instrument.

    Refreshes are not replayed. Each inspection is assigned to the first refresh at or after its load time,
    and changes are detected with a running maximum over each instrument's refreshes (at most one per day).
    """
    local_time = F.convert_timezone(
        F.lit("UTC"), F.lit(settings.refresh_zone), "loaded_at"
    )
    offset_to_midnight = timedelta(hours=24 - settings.refresh_hour, microseconds=-1)
    first_refresh_date = F.to_date(local_time + interval(offset_to_midnight))
    refresh_window = Window.partitionBy(CODE_COLUMN).orderBy("valid_from")
    return (
        filter_dated_inspections(read_measurements(spark, data_dir))
        .groupBy(CODE_COLUMN, first_refresh_date.alias("valid_from"))
        .agg(F.max(recency_sort_key()).alias("offer"))
        .join(
            read_catalog_instruments(spark, data_dir, settings),
            CODE_COLUMN,
            "left_semi",
        )
        .withColumn(
            "held",
            F.max("offer").over(
                refresh_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("held IS NULL OR offer > held")
        .select(
            CODE_COLUMN,
            "valid_from",
            F.lead("valid_from").over(refresh_window).alias("valid_to"),
            "offer.*",
        )
    )


def catalog_incremental_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally upsert the latest reading per instrument code, with one batch per load year.

    Each merge is idempotent and reads only its batch and the target table. ``n_changes`` counts the batches
    that changed a code's row, and ``changed_year`` is the year of the last such batch.
    """
    inspections = filter_dated_inspections(read_measurements(spark, data_dir))
    table = SnapshotTable(
        spark, f"{output_folder(spark, settings)}/latest_readings", LATEST_SCHEMA
    )
    for (year,) in sorted(inspections.select(F.year("loaded_at")).distinct().collect()):
        start = timestamp_literal(datetime.min.replace(year=year))
        end = timestamp_literal(datetime.max.replace(year=year))
        merged = merge_latest(
            table.read(),
            inspections.filter(F.col("loaded_at").between(start, end)),
            "full",
        )
        audit_columns = {
            "n_changes": F.expr("zeroifnull(n_changes) + IF(changed, 1, 0)"),
            "changed_year": F.when(F.col("changed"), year).otherwise(
                F.col("changed_year")
            ),
        }
        table.replace(merged.withColumns(audit_columns))
    return table.read()


def overdue_instruments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_days: int = 30,
) -> DataFrame:
    """List active instruments that were never inspected or were last inspected over ``max_days`` days ago.

    The report is as of the latest load date. Inspections dated after that are ignored.
    """
    inspections = read_measurements(spark, data_dir)
    report_date = F.lit(inspections.agg(F.to_date(F.max("loaded_at"))).first()[0]).cast(
        "date"
    )
    latest_dates = latest_inspection_date(
        inspections.filter(F.col("dt_inspecao") <= report_date)
    )
    return (
        read_active(spark, data_dir, settings)
        .join(
            latest_dates.withColumnRenamed("dt_inspecao", "last_date"),
            CODE_COLUMN,
            "left",
        )
        .select(CODE_COLUMN, "cd_empresa", "type_group", "last_date")
        .withColumn("days_since", F.datediff(report_date, "last_date"))
        .filter(F.isnull("last_date") | (F.col("days_since") > max_days))
    )
