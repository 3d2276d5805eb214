"""Detection of duplicate and near-duplicate photos that may have been reused as evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.fingerprints import fingerprints
from phreatic.functions.images import undecodable_reason
from phreatic.functions.photos import sha256_hex
from phreatic.operators.catalog import CODE_COLUMN
from phreatic.operators.components import group_by_shared_keys
from phreatic.operators.skew import skew_safe_join, repartition_small_input
from phreatic.plans.inputs import read_file_audit
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.photo_store import FILE_KEY
from phreatic.sources.images import describe_images
from phreatic.sources.tables import read_table
from phreatic.storage.scratch import output_folder, stage
from phreatic.storage.tables import AppendOnlyTable, SnapshotTable


def duplicate_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List byte-identical files across all feeds.

    ``is_original`` flags the oldest copy. ``n_instruments > 1`` indicates reused evidence.
    """
    stored_photos = repartition_small_input(
        read_table(spark, data_dir, "stored_photos").filter("length(content) > 0")
    )
    files = stage(
        stored_photos.withColumn("sha256", sha256_hex(F.col("content"))).drop(
            "content"
        ),
        "digests",
    )
    return _find_duplicate_groups(
        files, read_file_audit(spark, data_dir), "sha256"
    ).selectExpr(
        *FILE_KEY, "sha256", "n_files AS n_copies", "is_original", "n_instruments"
    )


def similar_photos(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List near-duplicate photos, including resized, recompressed or converted copies.

    Each distinct image is decoded once, on the JVM. Images that share a fingerprint are clustered into connected
    components, which avoids pairwise comparison. Each row includes the cluster's oldest file, the Hamming
    ``distance`` to it, and the cluster's counts of files, distinct contents and audited instruments. Files
    without a fingerprint are grouped only with exact duplicates, and are written to ``unrecognized_photos``
    with the reason.

    Fingerprints are cached by digest in the output folder, so a rerun only decodes new images.
    """
    folder = output_folder(spark, settings)
    stored_photos = repartition_small_input(
        read_table(spark, data_dir, "stored_photos")
    )
    content = F.col("content")
    stored_photos = stored_photos.withColumns(
        {"sha256": sha256_hex(content), "obstacle": undecodable_reason(content)}
    )
    files = stage(stored_photos.drop("content"), "digests")
    decoded = _compute_fingerprints(
        files.filter("obstacle IS NULL"),
        stored_photos.select("sha256", "content"),
        folder,
    )
    # Each fingerprint is shuffled with its content key, so use a numeric surrogate key, 1/8 the size of a digest.
    decoded = stage(
        decoded.withColumn("content_no", F.monotonically_increasing_id()), "numbered"
    )

    primary_fingerprints = decoded.selectExpr(
        "sha256", "content_no", "get(fingerprints, 0) AS fingerprint"
    )
    files = skew_safe_join(files, primary_fingerprints, ["sha256"])
    reason = F.expr(
        "coalesce(obstacle, IF(content_no IS NULL, 'undecodable', 'featureless'))"
    )
    SnapshotTable(
        spark,
        f"{folder}/unrecognized_photos",
        "feed string, file_name string, reason string",
    ).replace(files.filter("fingerprint IS NULL").withColumn("reason", reason))

    candidates = decoded.select(
        "content_no", F.explode("fingerprints").alias("fingerprint")
    )
    components = group_by_shared_keys(candidates, "content_no", ["fingerprint"])
    files_with_roots = skew_safe_join(
        files.filter("NOT obstacle <=> 'empty'").drop("obstacle"),
        components,
        ["content_no"],
    )
    cluster_id = F.coalesce(F.coalesce("root", "content_no").cast("string"), "sha256")
    clustered_files = stage(
        files_with_roots.withColumn("picture", cluster_id).drop("root", "content_no"),
        "pictures",
    )
    return _find_duplicate_groups(
        clustered_files, read_file_audit(spark, data_dir), "picture"
    ).selectExpr(
        *FILE_KEY,
        "original.feed AS original_feed",
        "original.file_name AS original_file_name",
        "zeroifnull(bit_count(fingerprint ^ original.fingerprint)) AS distance",
        *("n_files", "n_contents", "n_instruments"),
    )


def _compute_fingerprints(
    files: DataFrame, contents: DataFrame, folder: str
) -> DataFrame:
    """Return ``sha256`` and ``fingerprints`` for each distinct decodable image in ``files``."""
    cache = AppendOnlyTable(
        files.sparkSession,
        f"{folder}/photo_fingerprints",
        "sha256 string, fingerprints array<bigint>",
    )
    digests = files.select("sha256").distinct()
    new_digests = stage(digests.join(cache.read(), "sha256", "left_anti"), "digests")
    if n_new := new_digests.count():
        fingerprints_column = fingerprints(F.col("image")).alias("fingerprints")
        decoded = describe_images(
            contents.join(new_digests, "sha256", "left_semi"),
            n_new,
            fingerprints_column,
        )
        cache.append(new_digests.join(decoded, "sha256", "left"))
    return (
        cache.read()
        .filter("fingerprints IS NOT NULL")
        .join(digests, "sha256", "left_semi")
    )


def _find_duplicate_groups(
    files: DataFrame, audit: DataFrame, group_key: str
) -> DataFrame:
    """Return the files in groups of two or more, with group statistics and the oldest file as ``original``."""
    sort_columns = ["modified_at", *FILE_KEY]
    groups = files.groupBy(group_key).agg(
        F.count("*").alias("n_files"),
        F.count_distinct("sha256").alias("n_contents"),
        F.min(F.struct(*sort_columns, *files.drop(*sort_columns).columns)).alias(
            "original"
        ),
    )
    instrument_counts = (
        audit.select(*FILE_KEY, CODE_COLUMN)
        .distinct()
        .join(files, list(FILE_KEY))
        .groupBy(group_key)
        .agg(F.count_distinct(CODE_COLUMN).alias("n_instruments"))
    )
    group_stats = (
        groups.filter("n_files > 1")
        .join(instrument_counts, group_key, "left")
        .fillna(0, "n_instruments")
    )
    is_original = F.expr("feed = original.feed AND file_name = original.file_name")
    return skew_safe_join(files, group_stats, [group_key], "inner").withColumn(
        "is_original", is_original
    )
