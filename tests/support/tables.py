"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import base64
import json
import math
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from phreatic.sources.schemas import SCHEMAS

START_TIME = datetime(2025, 3, 1, 12)
PHOTO_BASE_URL = "http://photos.example:3001/ver-fotos/"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_envelope(
    seq: int, seconds: float, *readings: object, feed: str = "a"
) -> tuple:
    """Build a readings message row. A non-dict reading is shorthand for ``{"id": reading}``."""
    body = {
        "Campo": {
            "PP": [
                reading if isinstance(reading, dict) else {"id": reading}
                for reading in readings
            ]
        }
    }
    return make_raw_envelope(seq, seconds, json.dumps(body), feed=feed)


def make_raw_envelope(
    seq: int, seconds: float, payload: str | None, feed: str = "a"
) -> tuple:
    return seq, feed, at(seconds), "site/campo/leituras", payload


def photo(
    seq: int, seconds: float, photo_id: object, content: bytes = b"jpg", feed: str = "a"
) -> tuple:
    payload = json.dumps({"fotoBase64": base64.b64encode(content).decode()})
    return seq, feed, at(seconds), f"site/campo/fotos/{photo_id}", payload


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS.get(schema, schema).split(","))
    ]
    columns = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(fields)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append a Parquet file with the given rows to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / f".{uuid.uuid4().hex}"
        pq.write_table(make_arrow_table(name, rows), temp_path)
        temp_path.rename(table_dir / f"{temp_path.name[1:]}.parquet")
    return str(data_dir)


def list_data_files(output_dir: str | Path) -> set[Path]:
    """Return the Parquet files of all tables in ``output_dir``."""
    return set(Path(output_dir).rglob("*.parquet"))


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance of 1e-9."""

    def sort_key(row: tuple) -> tuple[str, list[float]]:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [value for value in row if isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = sorted(map(tuple, actual_df.collect()), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert actual_df.columns == columns
    assert_rows_equal(actual_df, rows)
