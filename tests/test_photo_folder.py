"""Tests for publishing, rolling back and listing the web server's photo folder. File contents are synthetic."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import SparkContext

from phreatic.cli import main
from phreatic.plans.photos.store import photo_folder_scan
from phreatic.plans.photos.versions import photo_file_versions, photo_folder_rollback
from phreatic.reconciler import Reconciler
from phreatic.sinks.photo_folder import PhotoFolder, write_photo_folder
from tests.support import model
from tests.support.tables import (
    assert_rows_equal,
    at,
    make_envelope,
    list_data_files,
    frame,
    photo,
    read_rows,
    write_tables,
)

FILE_KEY_SCHEMA = "feed string, file_name string"


def read_folder_contents(folder):
    return {
        "/".join(file.parts[-2:]): file.read_bytes()
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def digest(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "photos" / "a").mkdir(parents=True)
    return PhotoFolder(spark, str(tmp_path / "photos"), str(tmp_path / "tables"))


def publish(folder, **uploads):
    """Publish uploads to feed ``a``. A value of None reverts the file to its original state."""
    rows = [
        ("a", name, "messages", len(content), content)
        for name, content in uploads.items()
        if content is not None
    ]
    folder.publish(
        frame(folder.spark, FILE_KEY_SCHEMA, [("a", name) for name in uploads]),
        frame(
            folder.spark,
            f"{FILE_KEY_SCHEMA}, photo_source string, photo_seq bigint, content binary",
            rows,
        ),
    )


def write_files_directly(folder, **files):
    for name, content in files.items():
        Path(folder.path, "a", name).write_bytes(content)


def test_revert_restores_external_files_and_deletes_only_published_files(folder):
    write_files_directly(folder, old=b"theirs", same=b"1", empty=b"")
    names = ("old", "same", "empty", "ours", "edited", "taken")
    publish(folder, **dict.fromkeys(names, b"1"))
    write_files_directly(folder, edited=b"by hand")
    publish(folder, **dict.fromkeys(names, b"22"))
    assert set(read_folder_contents(folder.path).values()) == {b"22"}

    write_files_directly(folder, taken=b"by hand", unknown=b"theirs")
    publish(folder, **dict.fromkeys((*names, "unknown", "never")))
    expected = {
        "old": b"theirs",
        "same": b"1",
        "empty": b"",
        "edited": b"by hand",
        "taken": b"by hand",
    }
    assert read_folder_contents(folder.path) == {
        f"a/{name}": expected[name] for name in expected
    } | {"a/unknown": b"theirs"}
    journal_files = list_data_files(folder.journal.path)
    publish(folder, **dict.fromkeys((*names, "unknown", "never")))
    assert list_data_files(folder.journal.path) == journal_files


@pytest.mark.parametrize("step", ["write_photo_folder", "PhotoFolder._remove_own"])
def test_crash_between_journal_and_file_writes_preserves_originals(
    folder, monkeypatch, step
):
    write_files_directly(folder, old=b"theirs")
    for content in (b"1", b"22", None):
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(f"phreatic.sinks.photo_folder.{step}", None)
            publish(folder, old=content, ours=content)
        publish(folder, old=content, ours=content)
    assert read_folder_contents(folder.path) == {"a/old": b"theirs"}


def test_file_from_previous_spark_application_is_reported_not_deleted(
    spark, folder, monkeypatch
):
    write_files_directly(folder, old=b"theirs")
    with monkeypatch.context() as patch:
        patch.setattr(SparkContext, "applicationId", "an earlier one")
        publish(folder, old=b"1", ours=b"1")
    publish(folder, old=None, ours=None)
    assert read_folder_contents(folder.path) == {"a/old": b"theirs", "a/ours": b"1"}
    assert_rows_equal(folder.leftovers(), [("a", "ours")])
    assert_rows_equal(
        folder.foreign_files(
            frame(spark, FILE_KEY_SCHEMA, [("a", "old"), ("a", "ours")])
        ),
        [("a", "old")],
    )


def test_file_writes_are_atomic(spark, folder):
    size, observed_sizes = 2**24, set()
    write_files_directly(folder, large=bytes(size))
    content_expr = f"binary(repeat('x', {size} + int(id))) AS content"
    upload_df = spark.range(1).selectExpr(
        "'a' AS feed", "'large' AS file_name", content_expr
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: [write_photo_folder(upload_df, folder.path) for _ in range(3)]
        )
        while not future.done():
            observed_sizes.add(Path(folder.path, "a/large").stat().st_size)
    assert observed_sizes == {size} and read_folder_contents(folder.path) == {
        "a/large": b"x" * size
    }


def test_folder_matches_full_recompute_after_late_messages(
    spark, odd_dir, tmp_path, settings
):
    messages = sorted(read_rows(odd_dir, "messages"), key=lambda message: message[0])
    stored_photos = [
        row
        for row in read_rows(odd_dir, "stored_photos")
        if row[0] != "." and row[1][0].isdigit()
    ]
    on_time_messages = [
        message for i, message in enumerate(messages) if "fotos" in message[3] or i % 2
    ]
    write_tables(tmp_path / "data", stored_photos=stored_photos)
    snapshots = []
    for log in (on_time_messages, messages):
        reconciler = Reconciler.with_photo_folder(
            spark, write_tables(tmp_path / "data", messages=log), settings
        )
        snapshots.append(read_folder_contents(reconciler.photo_folder.path))
        assert snapshots[-1] == {
            "/".join(key): content
            for key, content in model.reconcile(log, stored_photos).files.items()
        }
    assert snapshots[0].keys() - snapshots[1].keys(), "some uploads were withdrawn"


def test_retracted_upload_falls_back_to_stored_photo(spark, tmp_path, settings):
    stored_photos = [("a", "7.jpg", b"stored", at(0))]
    for messages in (
        [photo(1, 0, 7), photo(2, 0, 8), make_envelope(3, 1, 7, 8)],
        [make_envelope(4, 2, 9)],
    ):
        data_dir = write_tables(
            tmp_path / "data", messages=messages, stored_photos=stored_photos
        )
        reconciler = Reconciler.with_photo_folder(spark, data_dir, settings)
        stored_photos = []
    assert read_folder_contents(reconciler.photo_folder.path) == {"a/7.jpg": b"stored"}


def test_rollback_restores_any_point_in_time_and_is_idempotent(
    spark, tmp_path, settings
):
    settings = replace(settings, photo_folder=str(tmp_path / "photos"))
    first_batch = [
        photo(1, 0, 1, b"1 early"),
        photo(2, 0, 2, b"2 early"),
        make_envelope(3, 0, 1, 2),
    ]
    second_batch = [
        *(photo(10 + photo_id, 98, photo_id, b"late") for photo_id in (2, 3, 4)),
        make_envelope(20, 98, 2, 3, 4),
    ]
    stored_photos = [
        ("a", name, b"stored", at(-9))
        for name in ("2.jpg", "3.jpg", "5.jpg", "../6.jpg")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        messages=first_batch + second_batch,
        stored_photos=stored_photos,
    )
    expected = [
        ("a", "1.jpg", "kept", 0, 1, digest(b"1 early")),
        ("a", "2.jpg", "restored", 1, 2, digest(b"2 early")),
        ("a", "3.jpg", "restored", 1, None, digest(b"stored")),
        ("a", "4.jpg", "removed", 1, None, None),
        ("a", "5.jpg", "kept", 0, None, digest(b"stored")),
    ]
    assert_rows_equal(
        photo_folder_rollback(spark, data_dir, settings, at(100)), expected
    )
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*") if file.is_file()
    }
    assert_rows_equal(
        photo_folder_rollback(spark, data_dir, settings, at(100)), expected
    )
    assert mtimes_before == {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*") if file.is_file()
    }

    versions_df = photo_file_versions(spark, data_dir, settings).filter(
        "file_name = '2.jpg'"
    )
    expected_versions = [(None, None, 6), (at(2), 2, 7), (at(100), 12, 4)]
    assert_rows_equal(
        versions_df.select("written_at", "photo_seq", "size_bytes"), expected_versions
    )
    photo_folder_rollback(spark, data_dir, settings, at(100.000001))
    second_batch_files = dict.fromkeys(("a/2.jpg", "a/3.jpg", "a/4.jpg"), b"late")
    assert read_folder_contents(settings.photo_folder) == second_batch_files | {
        "a/1.jpg": b"1 early",
        "a/5.jpg": b"stored",
    }


def test_cli_rollback_requires_instant_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="needs --instant"):
        main(["run", "photo_folder_rollback", "--data", str(tmp_path)])
