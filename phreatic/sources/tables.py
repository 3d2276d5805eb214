"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet`` in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phreatic.functions.json_values import finite
from phreatic.session import configure
from phreatic.sources.own_tables import read_output_table
from phreatic.sources.schemas import SCHEMAS, SchemaError
from phreatic.storage.files import qualify_path

_COMPATIBLE_TYPES = {
    "smallint": ("int", "bigint"),
    "int": ("bigint",),
    "float": ("double",),
    "timestamp": ("timestamp_ntz",),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, including any rows jobs have added in the same folder."""
    output_df = read_output_table(
        configure(spark), data_dir, name, lambda: _read_input(spark, data_dir, name)
    )
    return (
        _read_input(spark, data_dir, name)
        if output_df is None
        else output_df.select(*StructType.fromDDL(SCHEMAS[name]).names)
    )


def read_base_table(
    spark: SparkSession, data_dir: str, name: str, output_dir: str
) -> DataFrame:
    """Like :func:`read_table`, for a job that extends the table in ``output_dir`` and must not read its own output."""
    is_same_dir = qualify_path(spark, data_dir) == qualify_path(spark, output_dir)
    return (_read_input if is_same_dir else read_table)(
        configure(spark), data_dir, name
    )


def _read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table after validating its schema, because Parquet would read a missing column as all null."""
    path = f"{data_dir}/{name}.parquet"
    schema = StructType.fromDDL(SCHEMAS[name])
    readable_fields = {
        f"{column.lower()}:{readable_type}"
        for column, dtype in spark.read.parquet(path).dtypes
        for readable_type in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    }
    missing_fields = [
        field.simpleString()
        for field in schema
        if field.simpleString() not in readable_fields
    ]
    if missing_fields:
        raise SchemaError(f"table {name} lacks {', '.join(missing_fields)}")
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, path: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive at ``path``, using the named table's schema."""
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def to_measurements(
    inspections: DataFrame, instrument_col: str = "cd_inspecao_piezometro"
) -> DataFrame:
    """Convert inspections to the format operators expect: keyed by ``cd_piezometro``, with only finite readings.

    ``instrument_col`` is the column that identifies the instrument.
    """
    return inspections.select(
        F.col(instrument_col).alias("cd_piezometro"),
        "dt_inspecao",
        finite(F.col("qt_leitura")).alias("qt_leitura"),
        "loaded_at",
    )


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inspections table and convert it with :func:`to_measurements`."""
    return to_measurements(read_table(spark, data_dir, "inspections"))
