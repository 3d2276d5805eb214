"""Load the instrument register and inspections from the source database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators.catalog import CODE_COLUMN
from phreatic.session import run_concurrently
from phreatic.sources.relational import RelationalSource
from phreatic.sources.schemas import SCHEMAS
from phreatic.sources.tables import to_measurements
from phreatic.storage.scratch import stage
from phreatic.storage.tables import SnapshotTable


def load_relational(
    spark: SparkSession, source: RelationalSource, output_dir: str
) -> DataFrame:
    """Overwrite the stored register and inspections from ``source`` and return control totals per code.

    Rows are loaded unchanged, except that inspections without a code are quarantined. Both tables are
    fully staged before either is overwritten, so a failed extract leaves the previous load intact.
    """
    staged_instruments = stage(source.scan(spark, "instruments"), "instruments")
    staged_inspections = stage(source.scan(spark, "inspections"), "inspections")
    instruments_table = SnapshotTable(
        spark, f"{output_dir}/instruments", SCHEMAS["instruments"]
    )
    inspections_table = SnapshotTable(
        spark, f"{output_dir}/inspections", SCHEMAS["inspections"]
    )
    quarantine_table = SnapshotTable(
        spark, f"{output_dir}/uncoded_inspections", SCHEMAS["inspections"]
    )
    run_concurrently(
        spark,
        lambda: instruments_table.replace(staged_instruments),
        lambda: inspections_table.replace(
            staged_inspections.filter("cd_inspecao_piezometro IS NOT NULL")
        ),
        lambda: quarantine_table.replace(
            staged_inspections.filter("cd_inspecao_piezometro IS NULL")
        ),
    )
    return control_totals(instruments_table.read(), inspections_table.read())


def control_totals(instruments: DataFrame, inspections: DataFrame) -> DataFrame:
    """Compute control totals per instrument code, for reconciling a load against the source."""
    instrument_totals = instruments.groupBy(
        CODE_COLUMN, F.hex("nm_piezometro").alias("name_hex"), "fg_situacao"
    ).agg(F.count("*").alias("n_instrument_rows"))
    inspection_totals = (
        to_measurements(inspections)
        .groupBy(CODE_COLUMN)
        .agg(
            F.count("*").alias("n_inspections"),
            F.max("dt_inspecao").alias("latest_date"),
            F.max("qt_leitura").alias("max_reading"),
        )
    )
    return (
        instrument_totals.join(inspection_totals, CODE_COLUMN, "full")
        .fillna(0, ["n_instrument_rows", "n_inspections"])
        .select(
            CODE_COLUMN,
            "n_instrument_rows",
            "name_hex",
            "fg_situacao",
            *inspection_totals.columns[1:],
        )
    )
