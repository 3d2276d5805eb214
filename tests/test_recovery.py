"""Tests for recovering discarded images. All data URIs, valid and malformed, are synthetic."""

import hashlib
import json

from phreatic.plans.photos.recovery import discarded_photo_recovery
from phreatic.sinks.photo_store import PhotoStore
from phreatic.sources.tables import read_table
from tests.support.tables import (
    assert_rows_equal,
    at,
    make_envelope,
    photo,
    make_raw_envelope,
    write_tables,
)

ONE = "data:image/jpeg;base64,AQ=="
TWO = "data:;base64,Ag"
THREE = "data:é;base64,\r\n_-8="
MALFORMED_DATA_URIS = (
    "data:;base64",
    "data:;base64,",
    "data:,;base64,AQ==",
    "data:;BASE64,AQ==",
    "data:;base64, AQ==",
    "data:",
)
NON_DATA_URI_VALUES = (
    "DATA:;base64,AQ==",
    " data:;base64,AQ==",
    "/device/1.jpg",
    [ONE],
    7,
    None,
)


def upload(seq, seconds, photo_id, body):
    return (
        seq,
        "a",
        at(seconds),
        f"site/campo/fotos/{photo_id}",
        json.dumps({"fotoBase64": body}),
    )


def test_recovers_latest_valid_image_per_id_unless_photo_exists(
    spark, tmp_path, settings
):
    def make_inline_readings(**uris_by_id):
        return [
            {"id": reading_id, "foto": uri} for reading_id, uri in uris_by_id.items()
        ]

    def read_stored_files():
        store = PhotoStore(
            spark, settings.output_dir, read_table(spark, data_dir, "stored_photos")
        )
        return store.files().select("file_name", "content")

    two_category_payload = json.dumps(
        {
            "Campo": {
                "Z": make_inline_readings(order=ONE, other=THREE),
                "A": make_inline_readings(order=TWO),
            }
        }
    )
    messages = [
        make_raw_envelope(1, 0, two_category_payload),
        make_envelope(
            2,
            1,
            *make_inline_readings(late=ONE, stored=ONE, sent=ONE),
            *(
                {"id": 0, "foto": uri}
                for uri in MALFORMED_DATA_URIS + NON_DATA_URI_VALUES
            ),
        ),
        upload(3, -5, "late", TWO),
        upload(4, 9, "alone", THREE),
        upload(5, 9, "order", MALFORMED_DATA_URIS[0]),
        photo(6, 99, "sent", b""),
        make_raw_envelope(
            7,
            9,
            json.dumps({"Campo": {"A": make_inline_readings(misshapen=ONE), "B": 1}}),
        ),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        messages=messages * 2,
        stored_photos=[("a", "stored.jpg", b"s", at(0))],
    )
    files = [
        ("order", 2, "inline", 1, b"\x02", "recovered"),
        ("other", 1, "inline", 1, b"\xff\xef", "recovered"),
        ("late", 2, "inline", 2, b"\x01", "recovered"),
        ("alone", 1, "upload", 4, b"\xff\xef", "recovered"),
        ("stored", 1, "inline", 2, b"\x01", "redundant"),
        ("sent", 1, "inline", 2, b"\x01", "redundant"),
    ]
    expected = [
        (
            "a",
            f"{name}.jpg",
            *source_fields,
            len(content),
            hashlib.sha256(content).hexdigest(),
            action,
        )
        for name, *source_fields, content, action in files
    ]
    expected_stored_files = [
        ("stored.jpg", b"s"),
        *((f"{file[0]}.jpg", file[4]) for file in files[:4]),
    ]
    for _ in range(2):
        assert_rows_equal(discarded_photo_recovery(spark, data_dir, settings), expected)
        assert_rows_equal(read_stored_files(), expected_stored_files)
    quarantine_df = spark.read.parquet(f"{settings.output_dir}/unsound_photos")
    assert_rows_equal(
        quarantine_df.select("seq", "text"),
        [(5, MALFORMED_DATA_URIS[0]), *((2, uri) for uri in MALFORMED_DATA_URIS)],
    )

    write_tables(tmp_path / "data", messages=[upload(8, 60, "order", ONE)])
    discarded_photo_recovery(spark, data_dir, settings)
    assert_rows_equal(read_stored_files(), expected_stored_files)
