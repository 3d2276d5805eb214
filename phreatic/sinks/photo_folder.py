"""Sink that writes photos as individual files for a web server to serve. Each file is written atomically."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.photos import sha256_hex, has_safe_path
from phreatic.operators.messages import PHOTO_KEY
from phreatic.operators.skew import repartition_small_input
from phreatic.session import configure
from phreatic.sinks.photo_store import FILE_LAYOUT, FILE_KEY
from phreatic.sources.photo_folder import existing_files, scan_attachments
from phreatic.sources.schemas import SCHEMAS
from phreatic.storage.folders import publish_file, read_file, shared_folder
from phreatic.storage.layouts import RowFilter, among, everything
from phreatic.storage.scratch import stage
from phreatic.storage.tables import AppendOnlyTable

_FILE_KEY_COLUMNS = list(FILE_KEY)
_JOURNAL_SCHEMA = (
    "feed string, file_name string, photo_source string, photo_seq bigint, sha256 string, found_sha256 string, "
    "original_sha256 string, made_by string, is_left_over boolean, original binary"
)


def write_photo_folder(
    photos: DataFrame, folder: str, overwrite: bool = True
) -> DataFrame:
    """Write distinct photos to ``<folder>/<feed>/<file_name>``, and return those skipped for having unsafe names.

    Each task writes the rows it scans, and task retries are idempotent. If ``overwrite`` is false, existing files
    are left unchanged.
    """
    target_folder = shared_folder(configure(photos.sparkSession), folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = target_folder.open()
        for batch in batches:
            for feed in batch["feed"].unique().to_pylist():
                fs.create_dir(f"{root}/{feed}")
            for feed, file_name, content in zip(*batch.to_pydict().values()):
                path = f"{root}/{feed}/{file_name}"
                if overwrite or not fs.get_file_info(path).is_file:
                    publish_file(fs, path, content, drafts=root)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    driver_fs, driver_root = target_folder.open()
    driver_fs.create_dir(driver_root)
    safe_photos = repartition_small_input(
        photos.filter(has_safe_path()).select("feed", "file_name", "content")
    )
    safe_photos.mapInArrow(write_files, "n_files long").count()
    return photos.filter(~has_safe_path())


class PhotoFolder:
    """A photo folder shared with external writers, with the state tables needed to roll back our writes.

    A file's original is its state without our uploads: either the content an external writer put there, or no file.
    The ``journal`` is a write-ahead log. Before a file is changed, it records the digests of the current, target and
    original content, plus the original's bytes if they are about to be overwritten. After a crash the file matches
    either the current or the target digest, so retrying the call completes the change.

    A file is deleted only if the current Spark application created it and its content is unchanged. A file created by
    an earlier application is left in place, treated as absent, and listed by :meth:`leftovers`.
    """

    def __init__(self, spark: SparkSession, path: str, tables_dir: str) -> None:
        self.spark = spark
        self.path = path
        self.journal = AppendOnlyTable(
            spark, f"{tables_dir}/photo_journal", _JOURNAL_SCHEMA, layout=FILE_LAYOUT
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{tables_dir}/unexported_photos", SCHEMAS["stored_photos"]
        )
        self._exported = AppendOnlyTable(
            spark, f"{tables_dir}/exported_photos", "feed string, file_name string"
        )

    def export(self, photos: DataFrame) -> None:
        """Export the stored ``photos`` that no earlier call has processed, and quarantine those with unsafe names.

        Files that were replaced or removed after an earlier export are therefore not restored.
        """
        new_keys = stage(
            photos.select(*_FILE_KEY_COLUMNS).join(
                self._exported.read(), _FILE_KEY_COLUMNS, "left_anti"
            ),
            "names",
        )
        if not new_keys.isEmpty():
            new_photos = (
                among(new_keys)(photos) if self._exported.last_run() else photos
            )
            unsafe_photos = write_photo_folder(new_photos, self.path, overwrite=False)
            self.quarantine.append(
                unsafe_photos.join(
                    self.quarantine.read(), _FILE_KEY_COLUMNS, "left_anti"
                )
            )
            self._exported.append(new_keys)

    def publish(self, file_keys: DataFrame, uploads: DataFrame) -> None:
        """Write the upload for each file in ``file_keys``, or restore the file's original if it has no upload.

        ``file_keys`` must be distinct and have safe names. ``uploads`` has at most one row per file, with the photo's
        key and ``content``. Up-to-date files are skipped, and nothing is journaled if all files are up to date.
        """
        uploads = stage(
            uploads.withColumn("upload_sha256", sha256_hex(F.col("content"))), "uploads"
        )
        changes = stage(self._changes(file_keys, uploads), "changes")
        if not (n_changes := changes.count()):
            return
        self.journal.append(changes, n_rows=n_changes)

        outdated = changes.filter("NOT sha256 <=> found_sha256")
        to_restore = outdated.filter("photo_seq IS NULL").select(
            *_FILE_KEY_COLUMNS, "sha256"
        )
        originals = among(to_restore)(
            self.originals(FILE_LAYOUT.near(to_restore))
        ).select(*_FILE_KEY_COLUMNS, "content")
        # Up-to-date files are usually few, so anti-joining on them avoids shuffling the photo contents.
        up_to_date_keys = stage(
            file_keys.join(outdated, _FILE_KEY_COLUMNS, "left_anti"), "names"
        )
        changed_uploads = uploads.join(
            up_to_date_keys, _FILE_KEY_COLUMNS, "left_anti"
        ).select(*_FILE_KEY_COLUMNS, "content")
        write_photo_folder(changed_uploads.union(originals), self.path)
        self._remove_own(outdated.filter("sha256 IS NULL AND NOT is_left_over"))

    def entries(self, row_filter: RowFilter = everything) -> DataFrame:
        """Return the latest journal entry for each file matching ``row_filter``, without the original's bytes."""
        history = self.journal.history(only=row_filter).drop("original")
        latest_entry = F.max_by(
            F.struct(*history.drop(*_FILE_KEY_COLUMNS, "run").columns), "run"
        ).alias("last")
        return (
            history.groupBy(*_FILE_KEY_COLUMNS)
            .agg(latest_entry)
            .select(*_FILE_KEY_COLUMNS, "last.*")
        )

    def originals(self, row_filter: RowFilter = everything) -> DataFrame:
        """Return every original that an upload has overwritten, with its ``sha256`` and ``content``."""
        backups = self.journal.history(only=row_filter).filter("original IS NOT NULL")
        versions = backups.selectExpr(
            *_FILE_KEY_COLUMNS, "original_sha256 AS sha256", "original AS content"
        )
        return versions.dropDuplicates([*_FILE_KEY_COLUMNS, "sha256"])

    def foreign_files(self, file_keys: DataFrame) -> DataFrame:
        """Filter distinct ``file_keys`` to the files that exist independently of our uploads."""
        owned = self.entries(FILE_LAYOUT.among(file_keys)).filter(
            "made_by IS NOT NULL AND (sha256 IS NOT NULL OR is_left_over)"
        )
        return existing_files(
            file_keys.filter(has_safe_path()).join(
                owned, _FILE_KEY_COLUMNS, "left_anti"
            ),
            self.path,
        )

    def leftovers(self) -> DataFrame:
        """Return the orphaned files that still exist, for the folder's owner to delete."""
        return existing_files(self.entries().filter("is_left_over"), self.path)

    def inventory(self) -> DataFrame:
        """Return the keys of all exported or published files, so the folder can be read without listing it."""
        return (
            self._exported.read()
            .select(*_FILE_KEY_COLUMNS)
            .union(self.journal.read().select(*_FILE_KEY_COLUMNS))
            .distinct()
        )

    def _changes(self, file_keys: DataFrame, uploads: DataFrame) -> DataFrame:
        """Build new journal entries. A file matching neither its last found nor target digest was written externally."""
        latest_entries = self.entries(FILE_LAYOUT.among(file_keys)).select(
            *_FILE_KEY_COLUMNS, F.struct("*").alias("last")
        )
        on_disk = scan_attachments(self.spark, self.path, file_keys).withColumn(
            "found_sha256", sha256_hex(F.col("content"))
        )
        app_id = F.lit(self.spark.sparkContext.applicationId)
        made_by = F.when(F.isnull("content"), app_id).when(
            F.col("is_known"), F.col("last.made_by")
        )
        return (
            file_keys.join(
                uploads.select(*_FILE_KEY_COLUMNS, *PHOTO_KEY, "upload_sha256"),
                _FILE_KEY_COLUMNS,
                "left",
            )
            .join(latest_entries, _FILE_KEY_COLUMNS, "left")
            .join(on_disk.hint("merge"), _FILE_KEY_COLUMNS, "left")
            .withColumn(
                "is_known",
                F.expr("(found_sha256 IN (last.sha256, last.found_sha256)) IS TRUE"),
            )
            .withColumn(
                "original_sha256",
                F.expr("IF(is_known, last.original_sha256, found_sha256)"),
            )
            .withColumn("original", F.expr("IF(is_known, NULL, content)"))
            .withColumn("sha256", F.coalesce("upload_sha256", "original_sha256"))
            .withColumn("made_by", made_by)
            .withColumn(
                "is_left_over",
                F.isnull("sha256") & ~F.col("made_by").eqNullSafe(app_id),
            )
            .filter(
                "NOT (sha256 <=> found_sha256 AND sha256 <=> last.sha256 AND photo_seq <=> last.photo_seq)"
            )
            .filter("NOT (is_left_over AND last.is_left_over)")
            .drop("last", "content")
        )

    def _remove_own(self, entries: DataFrame) -> None:
        target_folder = shared_folder(self.spark, self.path)

        def remove_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = target_folder.open()
            for batch in batches:
                for feed, file_name, expected_sha256 in zip(
                    *batch.to_pydict().values()
                ):
                    content = read_file(fs, path := f"{root}/{feed}/{file_name}")
                    if (
                        content is not None
                        and hashlib.sha256(content).hexdigest() == expected_sha256
                    ):
                        fs.delete_file(path)
                yield pa.record_batch({"n_files": [batch.num_rows]})

        owned = entries.filter(
            has_safe_path()
            & (F.col("made_by") == self.spark.sparkContext.applicationId)
        )
        owned.select(*_FILE_KEY_COLUMNS, "found_sha256").mapInArrow(
            remove_files, "n_files long"
        ).count()
