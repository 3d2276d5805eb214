"""Assertions that compare a reconciler's output tables with the reference model."""

from __future__ import annotations

import json

from phreatic.reconciler import Reconciler
from tests.support.model import ReconciliationResult, normalize_json
from tests.support.tables import assert_rows_equal


def assert_reconciliation_result(
    reconciler: Reconciler, expected: ReconciliationResult
) -> None:
    key_cols = ("envelope_seq", "category", "reading_pos")
    photo_cols = ("photo_source", "photo_seq", "caminho_imagem")
    assert_rows_equal(
        reconciler.readings.read().select(
            *key_cols, "reading_id", "origin", *photo_cols
        ),
        expected.readings,
    )
    assert_rows_equal(reconciler.audit.read().drop("inserted_at"), expected.audit)
    assert_rows_equal(
        reconciler.rejects.read().select("seq", "reject_reason"),
        expected.rejects.items(),
    )
    assert_rows_equal(
        reconciler.store.files().drop("modified_at"),
        [(*key, content) for key, content in expected.files.items()],
    )
    assert_rows_equal(
        reconciler.waiting_photos().drop("waiting_since"),
        [
            (*key, source, seq, len(content))
            for key, (source, seq, content) in expected.waiting.items()
        ],
    )
    outbox_rows = reconciler.outbox.read().orderBy("envelope_seq").collect()
    assert [
        (row.envelope_seq, normalize_json(json.loads(row.payload)))
        for row in outbox_rows
    ] == [
        (seq, normalize_json(expected.bodies[seq])) for seq in sorted(expected.bodies)
    ]
