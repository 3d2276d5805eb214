"""Tests for the photo store, its audit table and image content analysis. Corrupt files are synthetic."""

import struct
from pathlib import Path
from random import Random

import numpy as np
from pyspark.sql import functions as F

from phreatic.plans.photos.audit import audit_backfill, audit_url_migration
from phreatic.plans.photos.reuse import duplicate_photos, similar_photos
from phreatic.plans.photos.store import (
    late_photo_repair,
    photo_folder_scan,
    photo_format_check,
)
from phreatic.session import parallelism
from phreatic.sinks.photo_store import PhotoStore
from phreatic.sources.images import describe_images
from tests.support.jpeg import encode, encode_png, picture, segment
from tests.support.tables import (
    PHOTO_BASE_URL,
    assert_rows_equal,
    at,
    make_envelope,
    frame,
    photo,
    read_rows,
    write_tables,
)


def test_detects_format_and_dimensions(spark, tmp_path):
    valid_jpeg = encode(picture(1, 24, 16))
    soi_marker = b"\xff\xd8"
    frame_header = segment(0xC2, struct.pack(">BHH", 8, 300, 40000) + bytes(4))
    cases = {
        b"": ("empty", None, None),
        valid_jpeg: ("jpeg", 24, 16),
        valid_jpeg[:-1]: ("cut_jpeg", 24, 16),
        soi_marker
        + segment(0xE1, valid_jpeg)
        + frame_header
        + b"\xff\xd9": ("jpeg", 40000, 300),
        soi_marker + b"\xff" + frame_header[:9]: ("cut_jpeg", 40000, 300),
        soi_marker + frame_header[:8]: ("cut_jpeg", None, None),
        soi_marker + segment(0xDA, b"") + frame_header: ("cut_jpeg", None, None),
        soi_marker
        + segment(0xFE, b"")
        + b"\x00"
        + frame_header: ("cut_jpeg", None, None),
        soi_marker + b"\xff\xe0\x00\x00" + frame_header: ("cut_jpeg", None, None),
        soi_marker + b"\xff\xd9": ("jpeg", None, None),
        soi_marker: ("other", None, None),
        b"\x89PNG\r\n\x1a\n" + frame_header: ("png", None, None),
    }
    stored_photos = [("a", str(i), content, at(0)) for i, content in enumerate(cases)]
    expected = [
        ("a", name, cases[content][0], len(content), *cases[content][1:])
        for _, name, content, _ in stored_photos
    ]
    assert_rows_equal(
        photo_format_check(spark, write_tables(tmp_path, stored_photos=stored_photos)),
        expected,
    )


def test_jpeg_encoder_helper_round_trips_through_independent_decoder(spark, tmp_path):
    pixels = picture(1, 70, 50)
    (tmp_path / "grey.jpg").write_bytes(encode(pixels))
    (tmp_path / "colour.jpg").write_bytes(encode(pixels, colour=True, restart=2))
    images = spark.read.format("image").load(str(tmp_path)).select("image.*").collect()
    assert len(images) == 2
    for image in images:
        assert (
            np.abs(
                np.frombuffer(image.data, np.uint8).reshape(50, 70, -1)[:, :, 0]
                - pixels
            ).mean()
            < 1.5
        )


def test_groups_near_duplicates_and_separates_distinct_images(spark, tmp_path):
    stored_photos = []
    for seed in range(40):
        variants = {
            "original": encode(picture(seed, 320, 240)),
            "smaller": encode(picture(seed, 203, 150), colour=True, restart=5),
            "coarser": encode(picture(seed, 320, 240), step=24, colour=True),
            "paler": encode(picture(seed, 256, 192) * 0.8 + 30, progressive=True),
        }
        stored_photos += [
            (str(seed), name, content, at(seconds))
            for seconds, (name, content) in enumerate(variants.items())
        ]
    rng = Random(2)
    valid_jpeg = encode(picture(99, 64, 64))
    corrupt_images = [
        valid_jpeg[:offset] + rng.randbytes(4) for offset in range(3, 330, 3)
    ]
    blank_images = [encode(np.full((64, 64), level)) for level in (0.0, 255.0)]
    stored_photos += [
        ("odd", str(i), content, at(0))
        for i, content in enumerate([b"", b"", *blank_images, *corrupt_images])
    ]
    stored_photos += [
        ("text", name, b"no image", at(seconds))
        for seconds, name in enumerate(("original", "copy"))
    ]
    audit_rows = [
        (*row, None, at(0))
        for row in (
            (1, "0", 5, "original"),
            (2, "0", 6, "smaller"),
            (3, "1", 0, "paler"),
        )
    ]

    result_df = similar_photos(
        spark,
        write_tables(tmp_path, stored_photos=stored_photos, photo_audit=audit_rows),
    )
    expected = [
        (
            feed,
            name,
            feed,
            "original",
            *((2, 1) if feed == "text" else (4, 4)),
            2 if feed == "0" else 0,
        )
        for feed, name, _, _ in stored_photos
        if feed != "odd"
    ]
    assert_rows_equal(result_df.filter("distance <= 8").drop("distance"), expected)


def test_matches_png_and_thumbnail_to_original_and_reports_unrecognized_files(
    spark, tmp_path, settings
):
    variants = {
        "original": encode(picture(3, 320, 240)),
        "converted": encode_png(picture(3, 200, 150)),
        "thumbnail": encode(picture(3, 48, 36), colour=True),
    }
    unrecognized = {
        "empty": b"",
        "other": b"no image",
        "cut_jpeg": variants["original"][:-40],
        "undecodable": variants["converted"][:60],
        "featureless": encode_png(np.full((9, 9), 200)),
        "too_large": variants["converted"][:16] + struct.pack(">II", 10**5, 10**5),
    }
    stored_photos = [
        ("a", name, content, at(seconds))
        for seconds, (name, content) in enumerate((variants | unrecognized).items())
    ]
    result_df = similar_photos(
        spark,
        write_tables(tmp_path / "data", stored_photos=stored_photos, photo_audit=[]),
        settings,
    )
    assert_rows_equal(
        result_df.select("file_name", "original_file_name"),
        [(name, "original") for name in variants],
    )
    unrecognized_df = spark.read.parquet(f"{settings.output_dir}/unrecognized_photos")
    assert_rows_equal(
        unrecognized_df.select("file_name", "reason"),
        [(reason, reason) for reason in unrecognized],
    )


def test_decodes_all_images_in_batches_and_only_new_images_on_rerun(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr("phreatic.sources.images.FILES_PER_WAVE", 2)
    for i, size in enumerate(((320, 240), (200, 150))):
        stored_photos = [
            (str(seed), str(i), encode(picture(seed, *size)), at(i))
            for seed in range(8)
        ]
        result_df = similar_photos(
            spark,
            write_tables(
                tmp_path / "data", stored_photos=stored_photos, photo_audit=[]
            ),
            settings,
        )
    assert_rows_equal(
        result_df.select("feed", "original_feed", "n_files"),
        [(str(seed), str(seed), 2) for seed in range(8)] * 2,
    )
    fingerprints_df = spark.read.parquet(f"{settings.output_dir}/photo_fingerprints")
    assert_rows_equal(fingerprints_df.groupBy("run").count(), [(1, 8), (2, 8)])


def test_small_images_are_packed_into_few_tasks_and_output_files(spark):
    widths = range(1, 40 * parallelism(spark))
    rows = [(str(width), encode_png(np.full((1, width), 200))) for width in widths]
    result_df = describe_images(
        frame(spark, "sha256 string, content binary", rows),
        len(rows),
        F.col("image.width"),
    )
    assert_rows_equal(result_df, [(str(width), width) for width in widths])
    assert len(result_df.inputFiles()) <= parallelism(spark)


def test_similar_photos_include_exact_duplicates(spark, sample_dir):
    join_keys = ["feed", "file_name"]
    assert (
        duplicate_photos(spark, sample_dir)
        .join(similar_photos(spark, sample_dir), join_keys, "left_anti")
        .isEmpty()
    )


def test_quarantines_unsafe_names_and_prevents_path_traversal(
    spark, tmp_path, settings
):
    unsafe_keys = [
        ("a", "../../escape.jpg"),
        ("..", "escape.jpg"),
        ("a", "nul\0.jpg"),
        ("", "x.jpg"),
        ("a", "x" * 256),
    ]
    safe_keys = [("a", "x" * 251 + ".jpg"), ("_a", ".jpg")]
    data_dir = write_tables(
        tmp_path / "data",
        stored_photos=[(*key, b"", at(0)) for key in unsafe_keys + safe_keys],
    )
    assert_rows_equal(
        photo_folder_scan(spark, data_dir, settings).select("feed", "file_name"),
        safe_keys,
    )
    assert set(tmp_path.rglob("*.jpg")) == {
        Path(settings.output_dir, "photo_files", *key) for key in safe_keys
    }
    assert_rows_equal(
        spark.read.parquet(f"{settings.output_dir}/unsafe_photos").select(
            "feed", "file_name"
        ),
        unsafe_keys,
    )


def test_late_photo_is_decoded_and_stored(spark, tmp_path, settings):
    messages = [
        make_envelope(1, 0, 7),
        photo(2, 5, 7, b"late"),
        photo(3, 5, 8, b"stray"),
    ]
    corrections_df = late_photo_repair(
        spark, write_tables(tmp_path / "data", messages=messages), settings
    )
    assert_rows_equal(
        corrections_df, [(2, "a", "7", 1, "PP", 0, 0, 5000, PHOTO_BASE_URL + "7.jpg")]
    )
    assert_rows_equal(
        PhotoStore(spark, settings.output_dir).files(), [("a", "7.jpg", b"late", at(5))]
    )


def test_backfill_preserves_existing_rows_and_assigns_sequential_ids(
    spark, odd_dir, settings
):
    existing_rows = sorted(read_rows(odd_dir, "photo_audit"))
    n_backfilled = audit_backfill(spark, odd_dir, settings).count()
    audit_rows = sorted(
        spark.read.parquet(f"{settings.output_dir}/backfilled_audit").collect()
    )
    assert n_backfilled and [row.audit_id for row in audit_rows] == list(
        range(len(existing_rows) + n_backfilled)
    )
    assert [row[:6] for row in audit_rows[: len(existing_rows)]] == existing_rows


def test_url_migration_is_idempotent(spark, odd_dir, settings):
    audit_url_migration(spark, odd_dir, settings)
    assert_rows_equal(
        audit_url_migration(spark, odd_dir, settings).select("action").distinct(),
        [("unchanged",)],
    )
    migrated_df = spark.read.parquet(
        f"{settings.output_dir}/migrated_audit/run=2"
    ).drop("attempt")
    assert_rows_equal(
        migrated_df,
        [
            (*row[:4], PHOTO_BASE_URL + row[3], row[5])
            for row in read_rows(odd_dir, "photo_audit")
        ],
    )
