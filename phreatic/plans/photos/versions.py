"""Version history and point-in-time rollback for the web server's photo folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.clock import timestamp_literal
from phreatic.functions.photos import sha256_hex, has_safe_path, byte_length
from phreatic.operators.messages import PHOTO_KEY
from phreatic.reconciler import Reconciler
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.photo_store import FILE_KEY
from phreatic.sources.photo_folder import scan_attachments
from phreatic.storage.scratch import stage

_FILE_KEY_COLUMNS = list(FILE_KEY)


def photo_file_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sync the photo folder with the full log, and list every restorable version of each file.

    Versions with a ``photo_seq`` are uploads, and ``written_at`` is their flush time. The rest are stored photos,
    or files that were added to the folder externally and later overwritten by an upload.
    """
    reconciler = Reconciler.with_photo_folder(spark, data_dir, settings)
    store = reconciler.store

    def select_metadata(versions: DataFrame, *columns: str) -> DataFrame:
        size = byte_length(F.col("content"))
        digest = sha256_hex(F.col("content"))
        return versions.select(
            *_FILE_KEY_COLUMNS,
            *columns,
            size.alias("size_bytes"),
            digest.alias("sha256"),
        )

    originals = select_metadata(store.base.filter(has_safe_path())).union(
        select_metadata(reconciler.photo_folder.originals())
    )
    uploads = store.with_contents(store.uploads.read()).withColumnRenamed(
        "modified_at", "written_at"
    )
    return select_metadata(uploads, "written_at", "photo_seq").unionByName(
        originals.distinct(), allowMissingColumns=True
    )


def photo_folder_rollback(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    instant: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Sync the photo folder with the full log, then roll back all writes at or after ``instant``.

    Each file reverts to its latest earlier upload, or else to its original content. ``action`` is ``kept``,
    ``restored``, or ``removed`` if there is no earlier version. Files created by a previous Spark application are
    reported as ``left_over`` instead of being deleted. Digests are computed from the files in the folder.

    The rollback does not modify the tables, so a later ``instant`` rolls the folder forward again, and repeating
    the same one is a no-op.
    """
    reconciler = Reconciler.with_photo_folder(spark, data_dir, settings)
    store = reconciler.store
    folder = reconciler.photo_folder
    is_before_cutoff = F.col("modified_at") < timestamp_literal(instant)
    latest_upload = F.max(
        F.when(is_before_cutoff, F.struct("modified_at", *PHOTO_KEY))
    ).alias("last")
    targets = (
        store.uploads.read()
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(F.count_if(~is_before_cutoff).alias("n_undone"), latest_upload)
    )
    targets = stage(targets.select(*_FILE_KEY_COLUMNS, "n_undone", "last.*"), "targets")

    published = folder.entries().select(
        *_FILE_KEY_COLUMNS, F.struct(*PHOTO_KEY).alias("served")
    )
    is_outdated = (F.col("n_undone") > 0) | ~F.col("served").eqNullSafe(
        F.struct(*PHOTO_KEY)
    )
    outdated = stage(
        targets.join(published, _FILE_KEY_COLUMNS, "left")
        .filter(is_outdated)
        .select(*_FILE_KEY_COLUMNS, *PHOTO_KEY),
        "outdated",
    )
    folder.publish(
        outdated.select(*_FILE_KEY_COLUMNS),
        store.with_contents(outdated.filter("photo_seq IS NOT NULL")),
    )

    files = scan_attachments(spark, folder.path, folder.inventory())
    digests = stage(
        files.select(*_FILE_KEY_COLUMNS, sha256_hex(F.col("content")).alias("sha256")),
        "digests",
    )
    action = """
        CASE WHEN n_undone = 0 THEN 'kept' WHEN sha256 IS NULL THEN 'removed'
             WHEN is_left_over THEN 'left_over' ELSE 'restored' END AS action"""
    report = digests.join(targets, _FILE_KEY_COLUMNS, "full").join(
        folder.entries().select(*_FILE_KEY_COLUMNS, "is_left_over"),
        _FILE_KEY_COLUMNS,
        "left",
    )
    return report.fillna(0, "n_undone").selectExpr(
        *_FILE_KEY_COLUMNS, action, "n_undone", "photo_seq", "sha256"
    )
