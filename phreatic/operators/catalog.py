"""Build the catalog of active instruments with their latest readings, grouped by type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.text import cleaned, trim_whitespace
from phreatic.operators.bloom import bloom_filter_rows
from phreatic.operators.skew import skew_safe_join

CODE_COLUMN = "cd_piezometro"
LEGACY_COLUMNS = ("id_piezometro", "nm_piezometro", "tp_piezometro")

CODES_PER_FRAGMENT = 4096

# Approximate JVM size limit for a single value.
MAX_PAYLOAD_BYTES = 2_000_000_000

# Fallback group for instruments with no type.
DEFAULT_TYPE_GROUP = "OUTROS"

# JSON schema of a published record: field names and types, in output order.
RECORD_FIELDS = {
    "CD_PIEZOMETRO": "bigint",
    "ID_PIEZOMETRO": "string",
    "NM_PIEZOMETRO": "string",
    "TP_PIEZOMETRO": "string",
    "CD_EMPRESA": "int",
    "FG_SITUACAO": "string",
    "DT_INSPECAO": "string",
    "QT_LEITURA": "double",
}


def is_active(status: str) -> Column:
    """Match raw register rows with ``status``, ignoring trailing spaces because the database pads the column."""
    return F.rtrim("fg_situacao") == status


def filter_active(
    instruments: DataFrame, status: str, company: int | None = None
) -> DataFrame:
    """Filter raw register rows by ``status`` and, optionally, by ``company``."""
    active_instruments = instruments.filter(is_active(status))
    return (
        active_instruments
        if company is None
        else active_instruments.filter(F.col("cd_empresa") == company)
    )


def normalize_legacy_text(
    df: DataFrame, columns: Sequence[str] = (*LEGACY_COLUMNS, "fg_situacao")
) -> DataFrame:
    """Decode and trim the given text columns.

    Binary columns are decoded as Windows-1252 and trimmed. In string columns, empty values become null and
    the rest are trimmed. Columns of other types are unchanged.
    """
    cleaners = {
        "binary": cleaned,
        "string": lambda text: trim_whitespace(F.nullif(text, F.lit(""))),
    }
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: cleaners[dtypes[name]](F.col(name))
            for name in columns
            if dtypes[name] in cleaners
        }
    )


def clean_register(instruments: DataFrame) -> DataFrame:
    """Normalize text columns, add the ``type_group`` used for publishing, and deduplicate by instrument code."""
    type_group = F.coalesce(
        F.nullif("tp_piezometro", F.lit("")), F.lit(DEFAULT_TYPE_GROUP)
    )
    return (
        normalize_legacy_text(instruments)
        .withColumn("type_group", type_group)
        .dropDuplicates([CODE_COLUMN])
    )


def latest_inspection_date(measurements: DataFrame) -> DataFrame:
    """Return the latest ``dt_inspecao`` for each instrument code that has a dated inspection."""
    return (
        filter_dated_inspections(measurements)
        .groupBy(CODE_COLUMN)
        .agg(F.max("dt_inspecao").alias("dt_inspecao"))
    )


def join_latest_inspection(
    instruments: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Join each instrument to all inspections on its latest date. Instruments with none get one row with nulls."""
    latest_dates = instruments.join(
        latest_inspection_date(measurements), CODE_COLUMN, "left"
    )
    latest_inspections = skew_safe_join(
        measurements, latest_dates, [CODE_COLUMN, "dt_inspecao"], "inner"
    )
    return latest_inspections.unionByName(
        latest_dates.filter("dt_inspecao IS NULL"), allowMissingColumns=True
    )


def filter_dated_inspections(measurements: DataFrame) -> DataFrame:
    """Drop inspections with a null instrument code or date."""
    return measurements.dropna(subset=[CODE_COLUMN, "dt_inspecao"])


def recency_sort_key() -> Column:
    """Return the key that ranks inspections by date, then by reading, with nulls ranked lowest."""
    return F.struct("dt_inspecao", "qt_leitura")


def get_latest_per_code(measurements: DataFrame) -> DataFrame:
    """Return each code's latest date and the largest reading on that date. Each task shuffles one row per code."""
    return (
        filter_dated_inspections(measurements)
        .groupBy(CODE_COLUMN)
        .agg(F.max(recency_sort_key()).alias("latest"))
        .select(CODE_COLUMN, "latest.*")
    )


def with_latest_reading(instruments: DataFrame, measurements: DataFrame) -> DataFrame:
    """Add the latest ``dt_inspecao`` and ``qt_leitura`` to deduplicated instruments, or nulls if never inspected.

    A Bloom filter drops nearly all inspections of other instruments during the scan, before the aggregation's sort.
    """
    return instruments.join(
        get_latest_per_code(bloom_filter_rows(measurements, instruments, CODE_COLUMN)),
        CODE_COLUMN,
        "left",
    )


def merge_latest(
    current_readings: DataFrame, measurements: DataFrame, how: str
) -> DataFrame:
    """Merge new inspections into a table of latest readings and add a ``changed`` flag.

    ``how="full"`` upserts, while ``"left"`` only updates existing codes. The merge is idempotent, and the
    resulting readings do not depend on merge order.
    """
    updates = get_latest_per_code(measurements).select(
        CODE_COLUMN, recency_sort_key().alias("offer")
    )
    latest_reading = F.greatest(recency_sort_key(), "offer")
    updated_columns = {
        "changed": F.coalesce(F.col("offer") > recency_sort_key(), F.lit(False)),
        "dt_inspecao": latest_reading["dt_inspecao"],
        "qt_leitura": latest_reading["qt_leitura"],
    }
    return (
        current_readings.join(updates, CODE_COLUMN, how)
        .withColumns(updated_columns)
        .drop("offer")
    )


def with_topic(register: DataFrame, topic_base: str, *level_columns: str) -> DataFrame:
    """Add a ``topic`` column that joins ``topic_base``, ``level_columns`` and the type group with slashes."""
    return register.withColumn(
        "topic", F.concat_ws("/", F.lit(topic_base), *level_columns, "type_group")
    )


def group_by_type(catalog: DataFrame) -> DataFrame:
    """Serialize each topic to a JSON array sorted by code, split into rows of ``topic``, ``fragment`` and ``text``.

    Concatenating a topic's ``text`` values in ``fragment`` order yields the array. Each fragment covers a range
    of ``CODES_PER_FRAGMENT`` codes, so a topic of any size can be written in parallel. ``catalog`` is scanned
    twice, so stage it first if it is expensive to compute.
    """
    fields = {name: F.col(name.lower()) for name in RECORD_FIELDS}
    fields["DT_INSPECAO"] = F.concat(
        F.col("dt_inspecao").cast("string"), F.lit("T00:00:00.000Z")
    )
    record_json = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
    code_bounds = catalog.groupBy("topic").agg(
        F.min(CODE_COLUMN).alias("first_code"), F.max(CODE_COLUMN).alias("last_code")
    )
    item = F.concat(
        F.expr(f"IF({CODE_COLUMN} = first_code, '[', ',')"),
        record_json,
        F.expr(f"IF({CODE_COLUMN} = last_code, ']', '')"),
    )
    sorted_items = F.sort_array(
        F.collect_list(F.struct(CODE_COLUMN, item.alias("item")))
    )
    return (
        skew_safe_join(catalog, code_bounds, ["topic"], "inner")
        .groupBy("topic", F.expr(f"{CODE_COLUMN} div {CODES_PER_FRAGMENT} AS fragment"))
        .agg(F.array_join(sorted_items["item"], "").alias("text"))
    )


def concat_fragments(fragments: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Concatenate fragments into one ``payload`` per ``topic``. Evaluation fails above ``MAX_PAYLOAD_BYTES``."""
    topic_sizes = fragments.groupBy("topic").agg(
        F.sum(F.octet_length("text")).alias("n_bytes")
    )
    error_message = F.format_string(
        "topic %s has %d bytes, too many for one row; read its fragments",
        "topic",
        "n_bytes",
    )
    validated_text = F.when(
        F.col("n_bytes") > MAX_PAYLOAD_BYTES, F.raise_error(error_message)
    ).otherwise(F.col("text"))
    validated_fragments = skew_safe_join(
        fragments, topic_sizes, ["topic"], "inner"
    ).withColumn("text", validated_text)
    sorted_fragments = F.sort_array(F.collect_list(F.struct("fragment", "text")))
    return validated_fragments.groupBy("topic", *passthrough_columns).agg(
        F.array_join(sorted_fragments["text"], "").alias("payload")
    )


def explode_records(fragments: DataFrame) -> DataFrame:
    """Invert :func:`group_by_type`: return one row per record with its ``topic``, without assembling full payloads."""
    record_schema = ", ".join(
        f"{name} {json_type}" for name, json_type in RECORD_FIELDS.items()
    )
    json_array = F.concat(F.lit("["), F.btrim("text", F.lit("[,]")), F.lit("]"))
    records = fragments.select(
        "topic", F.inline(F.from_json(json_array, f"array<struct<{record_schema}>>"))
    )
    return records.toDF(*(name.lower() for name in records.columns)).withColumn(
        "dt_inspecao", F.substring_index("dt_inspecao", "T", 1).try_cast("date")
    )
