"""Data cleaning jobs for the instrument register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.text import (
    REPLACEMENT_CHAR,
    cleaned,
    decode_cp1252,
    trim_whitespace,
)
from phreatic.operators.catalog import (
    CODE_COLUMN,
    LEGACY_COLUMNS,
    clean_register,
    is_active,
)
from phreatic.operators.components import group_by_shared_keys
from phreatic.operators.skew import skew_safe_join
from phreatic.plans.inputs import read_register
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sources.tables import read_table


def unicode_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the register's legacy-encoded columns to cleaned Unicode text, for all companies and statuses."""
    return read_register(spark, data_dir).drop("type_group")


def legacy_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register text that decodes incorrectly as Windows-1252 and suggest a repair.

    ``problem`` is ``utf8`` for text that was stored as UTF-8, and ``undefined_byte`` otherwise.
    """
    raw_bytes = F.col("raw")
    utf8_text = F.try_validate_utf8(raw_bytes.cast("string"))
    is_utf8 = F.length(utf8_text) < F.octet_length(raw_bytes)
    problem = F.when(is_utf8, "utf8").when(
        decode_cp1252(raw_bytes).contains(REPLACEMENT_CHAR), "undefined_byte"
    )
    repaired_text = F.when(is_utf8, utf8_text).otherwise(
        F.replace(decode_cp1252(raw_bytes), F.lit(REPLACEMENT_CHAR))
    )
    return (
        read_table(spark, data_dir, "instruments")
        .unpivot(CODE_COLUMN, list(LEGACY_COLUMNS), "column_name", "raw")
        .select(
            CODE_COLUMN,
            "column_name",
            problem.alias("problem"),
            cleaned(raw_bytes).alias("published_text"),
            trim_whitespace(repaired_text).alias("repaired_text"),
        )
        .filter("problem IS NOT NULL")
        .distinct()
    )


def instrument_identity_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group register entries that refer to the same physical instrument (entity resolution).

    Entries within a company are linked by a case-insensitive match on tag or name, and each connected component
    is a group. ``group_code`` is the group's lowest code and ``current_code`` is its highest active code.
    """
    instruments = read_table(spark, data_dir, "instruments")
    register = clean_register(
        instruments.withColumn("is_active", is_active(settings.active_status))
    )
    match_keys = (
        register.unpivot(
            [CODE_COLUMN, "cd_empresa"],
            ["id_piezometro", "nm_piezometro"],
            "field",
            "text",
        )
        .filter("cd_empresa IS NOT NULL AND text != ''")
        .withColumn("text", F.lower("text"))
    )
    components = group_by_shared_keys(
        match_keys, CODE_COLUMN, ["cd_empresa", "field", "text"]
    )
    members = register.join(components, CODE_COLUMN, "left").withColumn(
        "group_code", F.coalesce("root", CODE_COLUMN)
    )
    groups = members.groupBy("group_code").agg(
        F.count("*").alias("group_size"),
        F.max(F.when(F.col("is_active"), F.col(CODE_COLUMN))).alias("current_code"),
    )
    return skew_safe_join(members, groups, ["group_code"]).select(
        CODE_COLUMN, "group_code", "group_size", "current_code"
    )
