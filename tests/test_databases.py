"""Tests for loading from extracts or JDBC and writing audit rows over JDBC, using embedded Derby."""

import uuid
from datetime import date, timedelta
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from phreatic.cli import main
from phreatic.plans.inspections.extracts import load_relational
from phreatic.plans.photos.audit import photo_audit_append
from phreatic.sinks.audit import AUDIT_SCHEMA
from phreatic.sources.json_lines import WRITE_OPTIONS
from phreatic.sources.relational import JdbcSource, JsonLinesSource
from phreatic.sources.schemas import SCHEMAS, SchemaError
from phreatic.sources.tables import read_table
from phreatic.storage.tables import SnapshotTable, empty_table
from tests.support.tables import (
    assert_rows_equal,
    at,
    make_envelope,
    frame,
    photo,
    write_tables,
)

TABLES = ("instruments", "inspections")


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def _create_jdbc_table(df, url, table, **options):
    df.toDF(*map(str.upper, df.columns)).coalesce(1).write.options(**options).jdbc(
        url, table
    )


def _read_snapshot(spark, output_dir, table_name, schema_name=None):
    return SnapshotTable(
        spark, f"{output_dir}/{table_name}", SCHEMAS[schema_name or table_name]
    ).read()


def _assert_loaded(spark, output_dir, instruments_df, inspections_df):
    code_col = F.col("cd_inspecao_piezometro")
    for actual_df, expected_df in (
        (_read_snapshot(spark, output_dir, "instruments"), instruments_df),
        (
            _read_snapshot(spark, output_dir, "inspections"),
            inspections_df.filter(code_col.isNotNull()),
        ),
        (
            _read_snapshot(spark, output_dir, "uncoded_inspections", "inspections"),
            inspections_df.filter(code_col.isNull()),
        ),
    ):
        assert sorted(map(repr, actual_df.collect())) == sorted(
            map(repr, expected_df.collect())
        )


def test_extracts_round_trip_and_reload_overwrites(spark, odd_dir, tmp_path, settings):
    instruments_df, inspections_df = (
        read_table(spark, odd_dir, name) for name in TABLES
    )
    instruments_df.write.options(**WRITE_OPTIONS).json(str(tmp_path / "instruments"))
    inspections_df.write.options(**WRITE_OPTIONS).json(str(tmp_path / "inspections"))
    for _ in range(2):
        totals_df = load_relational(
            spark, JsonLinesSource(str(tmp_path)), settings.output_dir
        )
    _assert_loaded(spark, settings.output_dir, instruments_df, inspections_df)
    expected = (
        instruments_df.count(),
        inspections_df.dropna(subset="cd_inspecao_piezometro").count(),
    )
    assert_rows_equal(
        totals_df.groupBy().sum("n_instrument_rows", "n_inspections"), [expected]
    )


# These malformed records are synthetic.
@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            '{"cd_inspecao_piezometro": 1, "dt_inspecao": null, "loaded_at": null}',
            "lacks qt_leitura",
        ),
        (
            '{"cd_inspecao_piezometro": "x", "dt_inspecao": null, "qt_leitura": 1, "loaded_at": null}',
            "unreadable",
        ),
        ('{"cd_inspecao_piezometro": 1', "unreadable"),
    ],
)
def test_malformed_extract_fails_load_before_any_write(
    spark, tmp_path, line, complaint
):
    for name, text in zip(TABLES, ("", line)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.json").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError), match=complaint):
        load_relational(spark, JsonLinesSource(str(tmp_path)), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_jdbc_source_reads_all_rows_in_parallel(spark, odd_dir, url, settings):
    instruments_df, inspections_df = (
        read_table(spark, odd_dir, name) for name in TABLES
    )
    storable_df = inspections_df.filter("qt_leitura IS NULL OR abs(qt_leitura) < 1e9")
    _create_jdbc_table(instruments_df, url, "register")
    _create_jdbc_table(storable_df, url, "inspections")
    source = JdbcSource(
        url, {"instruments": "(SELECT * FROM register) r"}, connections=3
    )
    assert source.scan(spark, "inspections").rdd.getNumPartitions() == 3
    load_relational(spark, source, settings.output_dir)
    _assert_loaded(spark, settings.output_dir, instruments_df, storable_df)
    with pytest.raises(SchemaError, match="lacks cd_empresa"):
        JdbcSource(url, {"instruments": "inspections"}).scan(spark, "instruments")


@pytest.mark.parametrize("hot_code", [101, None])
def test_jdbc_partitions_are_balanced_despite_key_skew_and_outliers(
    spark, url, hot_code
):
    rng = Random(1)
    days = [None, *(date(2019, 7, 1) + timedelta(offset) for offset in range(500))]
    codes = (
        [hot_code] * 4000
        + [rng.randrange(400) for _ in range(8000)]
        + [None] * 20
        + [2**62, -(2**63)]
    )
    rows = [(code, rng.choice(days), float(i), at(0)) for i, code in enumerate(codes)]
    _create_jdbc_table(frame(spark, "inspections", rows), url, "inspections")
    scanned_df = JdbcSource(url, connections=10).scan(spark, "inspections")
    partition_sizes = [
        row["count"]
        for row in scanned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 10 and max(partition_sizes) < 1.05 * min(
        partition_sizes
    )

    new_rows = [
        (code, day, -1.0, at(1))
        for code in (hot_code, None, 555, 2**63 - 1)
        for day in (None, date(1970, 1, 1))
    ]
    frame(spark, "inspections", new_rows).coalesce(1).write.jdbc(
        url, "inspections", "append"
    )
    assert_rows_equal(scanned_df, rows + new_rows)


def test_rejects_legacy_text_already_decoded_by_database(spark, url):
    instruments_df = frame(spark, "instruments", [(1, b"P-1", None, b"PP", "A", 18)])
    decoded_df = instruments_df.withColumn("nm_piezometro", F.lit("Poço"))
    _create_jdbc_table(
        decoded_df,
        url,
        "instruments",
        createTableColumnTypes="NM_PIEZOMETRO VARCHAR(50)",
    )
    with pytest.raises(SchemaError, match="gives nm_piezometro as text"):
        JdbcSource(url).scan(spark, "instruments")


def test_settings_configure_source_queries_and_audit_database(spark, tmp_path, url):
    instrument_rows = [(3, b"P-3", b"Po\xe7o", b"PP", "A", 18)]
    _create_jdbc_table(frame(spark, "instruments", instrument_rows), url, "register")
    _create_jdbc_table(frame(spark, "inspections", []), url, "inspections")
    _create_jdbc_table(
        empty_table(spark, AUDIT_SCHEMA),
        url,
        "photos",
        createTableColumnTypes="SOURCE VARCHAR(20)",
    )
    site_dir = write_tables(
        tmp_path / "site",
        messages=[make_envelope(1, 0, 7), photo(2, 1, 7)],
        stored_photos=[],
    )
    (tmp_path / "site.toml").write_text(f"""
        source_database = {{ url = "{url}", tables.instruments = "(SELECT * FROM register) r" }}
        audit_database = {{ url = "{url}", tables.photo_audit = "photos", connections = 1 }}
        """)
    cli_args = ["--settings", str(tmp_path / "site.toml"), "--output", site_dir]
    main(["load", *cli_args])
    assert_rows_equal(_read_snapshot(spark, site_dir, "instruments"), instrument_rows)
    for _ in range(2):
        main(["run", "reconcile_batch", "--data", site_dir, *cli_args])
    assert_rows_equal(
        spark.read.jdbc(url, "photos").select("source_id", "nm_arquivo"), [(2, "7.jpg")]
    )
