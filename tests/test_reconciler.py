"""Tests for batch and incremental reconciliation against the sequential reference model."""

import re
from dataclasses import replace
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from phreatic import Settings
from phreatic.plans.reconciliation.jobs import reconcile_batch, reconcile_incremental
from phreatic.plans.service import service_run
from phreatic.reconciler import Reconciler
from phreatic.sources.schemas import SchemaError
from phreatic.sources.tables import read_table
from tests.support import model
from tests.support.outcomes import assert_reconciliation_result
from tests.support.tables import (
    PHOTO_BASE_URL,
    assert_rows_equal,
    at,
    make_envelope,
    list_data_files,
    frame,
    photo,
    make_raw_envelope,
    read_rows,
    write_tables,
)

# Maps each case name to its input messages and the expected (reading_id, origin, photo_seq) of each
# delivered reading. The malformed payloads are synthetic.
CASES = {
    "photo after reading": (
        [make_envelope(1, 0, 7), photo(2, 1, 7)],
        [("7", "fresh", 2)],
    ),
    "photo at the very gap": (
        [make_envelope(1, 0, 7), photo(2, 2, 7)],
        [("7", "fresh", 2)],
    ),
    "early photo": ([photo(1, 0, 7), make_envelope(2, 86400, 7)], [("7", "fresh", 1)]),
    "late photo": (
        [make_envelope(1, 0, 7), photo(2, 2.000001, 7)],
        [("7", "none", None)],
    ),
    "replaced envelope": (
        [make_envelope(2, 0, 7), make_envelope(1, 1, 8)],
        [("8", "none", None)],
    ),
    "photo extends": (
        [make_envelope(1, 0, 7), photo(2, 1.5, 9), make_envelope(3, 3, 8)],
        [("8", "none", None)],
    ),
    "bad json does not": (
        [
            make_envelope(1, 0, 7),
            make_raw_envelope(2, 1.5, "{broken"),
            make_envelope(3, 3, 8),
        ],
        [("7", "none", None), ("8", "none", None)],
    ),
    "falsy envelope wins": (
        [make_envelope(1, 0, 7), make_raw_envelope(2, 1, "null")],
        [],
    ),
    "replaced photo": (
        [photo(1, 0, 7), photo(2, 0, 7), make_envelope(3, 2, 7)],
        [("7", "fresh", 2)],
    ),
    "id twice": (
        [photo(1, 0, 7), make_envelope(2, 1, "7", 7.0)],
        [("7", "fresh", 1), ("7", "stored", None)],
    ),
    "padded id": (
        [photo(1, 0, 7), make_envelope(2, 1, "007")],
        [("007", "none", None)],
    ),
    "upload again": (
        [
            photo(1, 0, 7),
            make_envelope(2, 1, 7),
            photo(3, 9, 7),
            make_envelope(4, 10, 7),
            make_envelope(5, 20, 7),
        ],
        [("7", "fresh", 1), ("7", "fresh", 3), ("7", "stored", None)],
    ),
    "own path": (
        [make_envelope(1, 0, {"id": 7, "caminho_imagem": "old/7"})],
        [("7", "carried", None)],
    ),
}


def _read_tables(data_dir, *names):
    return [read_rows(data_dir, name) for name in names]


def test_hand_written_cases(spark, tmp_path):
    messages, expected = [], []
    for i, (name, (rows, readings)) in enumerate(CASES.items()):
        messages += [(100 * i + seq, name, *rest) for seq, _, *rest in rows]
        expected += [
            (name, reading_id, origin, seq and 100 * i + seq)
            for reading_id, origin, seq in readings
        ]
    result_df = reconcile_batch(
        spark, write_tables(tmp_path, messages=messages, stored_photos=[])
    )
    assert_rows_equal(
        result_df.select("feed", "reading_id", "origin", "photo_seq"), expected
    )


def test_gap_and_base_url_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        messages=[make_envelope(1, 0, "a b"), photo(2, 9, "a b")],
        stored_photos=[],
    )
    result_df = reconcile_batch(
        spark, data_dir, Settings(gap=timedelta(seconds=9), photo_base_url="x/")
    )
    assert_rows_equal(
        result_df.select("origin", "caminho_imagem"), [("fresh", "x/a b.jpg")]
    )


def test_rejects_settings_incompatible_with_existing_output(spark, tmp_path, settings):
    data_dir = write_tables(
        tmp_path / "data",
        messages=[make_envelope(1, 0, 7)],
        stored_photos=[("a", "7.jpg", b"", at(0))],
    )
    reconcile_batch(spark, data_dir, settings)
    overrides = {
        "gap": timedelta(seconds=9),
        "photo_base_url": "x/",
        "photo_folder": str(tmp_path / "photos"),
    }
    for name, value in overrides.items():
        with pytest.raises(ValueError, match=f"{name} was"):
            reconcile_batch(spark, data_dir, replace(settings, **{name: value}))
    assert not (tmp_path / "photos").exists()
    assert (
        reconcile_batch(
            spark, data_dir, replace(settings, lateness=timedelta(0), company=7)
        ).count()
        == 1
    )


def test_batch_run_writes_all_tables_and_is_idempotent(spark, data_dir, settings):
    for _ in range(2):
        reconcile_batch(spark, data_dir, settings)
    expected = model.reconcile(*_read_tables(data_dir, "messages", "stored_photos"))
    reconciler = Reconciler.for_site(spark, data_dir, settings)
    assert_reconciliation_result(reconciler, expected)
    expected_rejects = [
        message
        for message in set(read_rows(data_dir, "messages"))
        if message[0] in expected.rejects
    ]
    assert_rows_equal(reconciler.rejects.read().drop("reject_reason"), expected_rejects)


def test_fuzzed_payloads_match_reference_model(spark, odd_dir, settings):
    # The corruption is synthetic.
    rng = Random(1)
    fuzz_tokens = ("", "null", "e5", *'"\\,:{}[]0e.-1 \n\0é=A')
    source_messages = [
        message for message in read_rows(odd_dir, "messages") if message[4]
    ]
    messages = []
    for seq, (_, feed, _, topic, payload) in enumerate(
        rng.choices(source_messages, k=6000)
    ):
        offset = rng.randrange(len(payload) + 1)
        fuzzed_payload = (
            payload[:offset]
            + rng.choice(fuzz_tokens)
            + payload[offset + rng.randint(0, 2) :]
        )
        messages.append((seq, feed, at(seq), topic, fuzzed_payload))
    reconciler = Reconciler(spark, settings.output_dir)
    reconciler.reconcile_log(frame(spark, "messages", messages))
    assert_reconciliation_result(reconciler, model.reconcile(messages))


def test_incremental_runs_resume_on_new_messages_across_compaction(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr("phreatic.storage.tables.PARTS_PER_MERGE", 2)
    stored_photos = [("a", "1.jpg", b"stored", at(0))]
    pending_photos = [(1, "a", "6", at(0), "AQID")]
    batches = [
        [
            photo(1, 10, 2),
            photo(2, 10, 3, b"waits"),
            make_envelope(3, 10, 2),
            make_envelope(4, 19, 3),
        ],
        [photo(5, 20, 4), photo(6, 20, 5, b"waits too"), make_envelope(7, 20, 4)],
        [make_envelope(8, 30, 1, 2, 3, 4, 5, 6)],
    ]
    data_dir = write_tables(
        tmp_path / "data", stored_photos=stored_photos, pending_photos=pending_photos
    )
    for messages in batches:
        reconcile_incremental(
            spark,
            write_tables(tmp_path / "data", messages=messages),
            settings,
            n_runs=1,
        )
    assert_reconciliation_result(
        Reconciler.for_site(spark, data_dir, settings),
        model.reconcile(sum(batches, []), stored_photos, pending_photos),
    )
    files_before_rerun = list_data_files(settings.output_dir)
    assert reconcile_incremental(spark, data_dir, settings).count() == 8
    assert list_data_files(settings.output_dir) == files_before_rerun


def test_rerun_with_late_data_matches_single_run_and_records_corrections(
    spark, tmp_path, settings
):
    initial_messages = [
        photo(1, 0, 7),
        make_envelope(2, 0, 7),
        make_envelope(3, 4, 8),
        make_envelope(4, 60, 5, 6, 3),
        make_envelope(5, 600, 9),
    ]
    late_messages = [
        photo(6, 2, 8),
        photo(7, 61, 5),
        make_envelope(8, 300, 7),
        make_envelope(9, 900, 1),
        photo(10, -2 * 10**9, 9),
    ]
    stored_photos = [("a", "6.jpg", b"found", at(0))]
    reconcile_batch(
        spark,
        write_tables(tmp_path / "data", messages=initial_messages, stored_photos=[]),
        settings,
    )
    data_dir = write_tables(
        tmp_path / "data", messages=late_messages, stored_photos=stored_photos
    )
    reconcile_batch(spark, data_dir, settings)

    reconciler = Reconciler.for_site(spark, data_dir, settings)
    assert_reconciliation_result(
        reconciler, model.reconcile(initial_messages + late_messages, stored_photos)
    )
    relinked_rows = [
        (seq, reading_id, "relinked", None, f"{PHOTO_BASE_URL}{reading_id}.jpg")
        for seq, reading_id in zip((3, 4, 4, 5), "8569")
    ]
    assert_rows_equal(
        reconciler.corrections.read().select(
            "envelope_seq", "reading_id", "correction", "old_path", "new_path"
        ),
        [
            (2, "7", "withdrawn", PHOTO_BASE_URL + "7.jpg", None),
            (8, "7", "added", None, PHOTO_BASE_URL + "7.jpg"),
            *relinked_rows,
        ],
    )


def test_stored_photo_content_is_never_read(spark, settings):
    stored_df = spark.range(9).selectExpr(
        "'a' AS feed", "id || '.jpg' AS file_name", "raise_error('read') AS content"
    )
    reconciler = Reconciler(spark, settings.output_dir, stored=stored_df)
    for _ in range(2):
        reconciler.reconcile_log(frame(spark, "messages", [make_envelope(1, 0, 7)]))
    assert_rows_equal(reconciler.readings.read().select("origin"), [("stored",)])


def test_service_reports_output_counts_on_first_run_and_rerun(spark, odd_dir, settings):
    messages, stored_photos, instruments = _read_tables(
        odd_dir, "messages", "stored_photos", "instruments"
    )
    subscribed_messages = [
        row
        for row in messages
        if re.fullmatch("site/campo/(leituras|fotos|fotos/.*)", row[3])
    ]
    outcome = model.reconcile(subscribed_messages, stored_photos)
    types_by_code = {
        code: (raw_type or b"").decode("cp1252").strip() or "OUTROS"
        for code, _, _, raw_type, status, company in instruments
        if company == 18 and (status or "").rstrip(" ") == "A"
    }
    expected = {
        "catalog_records": len(types_by_code),
        "catalog_topics": len(set(types_by_code.values())),
        "envelopes": len(outcome.bodies),
        "audit_rows": len(outcome.audit),
        "photo_files": len(outcome.files),
        "pending_photos": len(outcome.waiting),
        "rejects": len(outcome.rejects),
    }
    for _ in range(2):
        assert_rows_equal(service_run(spark, odd_dir, settings), expected.items())


def test_service_writes_nothing_on_input_schema_mismatch(spark, tmp_path, settings):
    data_dir = write_tables(
        tmp_path / "data", instruments=[], inspections=[], messages=[]
    )
    frame(spark, "feed string, file_name int", []).write.parquet(
        f"{data_dir}/stored_photos.parquet"
    )
    with pytest.raises(SchemaError, match="file_name:string, content:binary"):
        service_run(
            spark, data_dir, replace(settings, output_dir=str(tmp_path / "out"))
        )
    assert not (tmp_path / "out").exists()
