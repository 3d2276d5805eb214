"""Table-backed photo store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.photos import sha256_hex, byte_length
from phreatic.operators.messages import PHOTO_KEY, attach_contents
from phreatic.sources.schemas import SCHEMAS
from phreatic.storage.layouts import HashBucketLayout, among, is_small_table
from phreatic.storage.scratch import scratch_folder
from phreatic.storage.tables import AppendOnlyTable, ChangelogTable, empty_table

FILE_KEY = ("feed", "file_name")
FILE_LAYOUT = HashBucketLayout(*FILE_KEY)

_CONTENT_SCHEMA = "photo_source string, photo_seq bigint, content binary"
_UPLOAD_SCHEMA = "feed string, file_name string, modified_at timestamp_ntz, photo_source string, photo_seq bigint"


class PhotoStore:
    """Files keyed by feed and name, with uploads overlaid on ``base``, a ``stored_photos`` table read in place.

    A photo is decoded and written once, when it is received or upserted, and its bytes are never rewritten. The
    narrow ``uploads`` table maps photos to files. The latest upload of a file supersedes all earlier versions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base: DataFrame | None = None
    ) -> None:
        self.base = (
            empty_table(spark, SCHEMAS["stored_photos"]) if base is None else base
        )
        self.uploads = ChangelogTable(
            spark, f"{folder}/photo_store", _UPLOAD_SCHEMA, FILE_LAYOUT
        )
        self._upserted = AppendOnlyTable(
            spark, f"{folder}/photo_contents", _CONTENT_SCHEMA
        )
        self._received = AppendOnlyTable(spark, f"{folder}/received", _CONTENT_SCHEMA)
        self._base_index: AppendOnlyTable | None = None

    def index_base(self) -> None:
        """Index the file keys of a large base table in scratch space, to speed up repeated :meth:`in_base` calls."""
        if self._base_index is None and not is_small_table(self.base):
            spark = self.base.sparkSession
            file_keys = self.base.select(*FILE_KEY)
            index = AppendOnlyTable(
                spark,
                scratch_folder(spark, "names"),
                "feed string, file_name string",
                layout=FILE_LAYOUT,
            )
            index.append(file_keys, n_rows=file_keys.count())
            self._base_index = index

    def in_base(self, file_keys: DataFrame) -> DataFrame:
        """Return the given ``feed`` and ``file_name`` pairs that exist in the base table."""
        if self._base_index is None:
            return among(file_keys)(self.base.select(*FILE_KEY))
        return self._base_index.history(only=FILE_LAYOUT.among(file_keys)).drop("run")

    def upsert(self, photos: DataFrame, contents: DataFrame) -> None:
        """Store photos under their ``file_name`` as of ``flushed_at``. No photo is stored twice."""
        self._upserted.append(
            attach_contents(self._upserted.unseen(photos, PHOTO_KEY), contents)
        )
        self.uploads.replace(among(photos.select(*PHOTO_KEY)), to_upload_rows(photos))

    def with_contents(self, photos: DataFrame) -> DataFrame:
        """Add the ``content`` column to distinct photos that were received or upserted."""
        received, upserted = (
            table.around(photos, "photo_seq")
            for table in (self._received, self._upserted)
        )
        return attach_contents(photos, received.union(upserted).drop("run"))

    def file_names(self) -> DataFrame:
        """Return the feed and name of every file without reading its content."""
        return (
            self.base.select(*FILE_KEY)
            .union(self.uploads.read().select(*FILE_KEY))
            .distinct()
        )

    def files(self) -> DataFrame:
        """Return the current version of every file, with the ``stored_photos`` schema."""
        latest_uploads = get_latest_uploads(self.uploads.read())
        columns = (*FILE_KEY, "content", "modified_at")
        unchanged_files = self.base.join(latest_uploads, list(FILE_KEY), "left_anti")
        return unchanged_files.select(*columns).union(
            self.with_contents(latest_uploads).select(*columns)
        )

    def inventory(self) -> DataFrame:
        """Return ``in_base``, ``n_writes`` and the current version's ``photo_seq``, size and digest for each file."""
        content = F.col("content")
        metadata = F.struct(
            byte_length(content).alias("size_bytes"),
            sha256_hex(content).alias("sha256"),
        )
        base_files = self.base.select(*FILE_KEY, metadata.alias("old"))
        uploaded_files = (
            self.with_contents(get_latest_uploads(self.uploads.read()))
            .withColumn("new", metadata)
            .drop("content")
        )
        return (
            base_files.join(uploaded_files, list(FILE_KEY), "full")
            .withColumns(
                {"in_base": F.isnotnull("old"), "now": F.coalesce("new", "old")}
            )
            .selectExpr(
                *FILE_KEY,
                "in_base",
                "zeroifnull(n_writes) AS n_writes",
                "photo_seq",
                "now.*",
            )
        )


def to_upload_rows(consumed_photos: DataFrame) -> DataFrame:
    """Convert consumed photos to rows of :attr:`PhotoStore.uploads`."""
    return consumed_photos.withColumnRenamed("flushed_at", "modified_at")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload of each file, with the file's upload count as ``n_writes``."""
    latest = F.max(F.struct("modified_at", *PHOTO_KEY)).alias("last")
    return (
        uploads.groupBy(*FILE_KEY)
        .agg(latest, F.count("*").alias("n_writes"))
        .select(*FILE_KEY, "last.*", "n_writes")
    )
