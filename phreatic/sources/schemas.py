"""The declared schemas of the input tables.

Column names match the source systems. Timestamps are in UTC.
"""

SCHEMAS = {
    "instruments": (
        "cd_piezometro bigint, id_piezometro binary, nm_piezometro binary, tp_piezometro binary, "
        "fg_situacao string, cd_empresa int"
    ),
    "inspections": (
        "cd_inspecao_piezometro bigint, dt_inspecao date, qt_leitura double, loaded_at timestamp_ntz"
    ),
    "messages": "seq bigint, feed string, ts timestamp_ntz, topic string, payload string",
    "stored_photos": "feed string, file_name string, content binary, modified_at timestamp_ntz",
    "photo_audit": (
        "audit_id bigint, feed string, cd_piezometro bigint, nm_arquivo string, caminho_completo string, "
        "inserted_at timestamp_ntz"
    ),
    "pending_photos": (
        "photo_seq bigint, feed string, photo_id string, received_at timestamp_ntz, foto_base64 string"
    ),
    "outbox": "envelope_seq bigint, feed string, flushed_at timestamp_ntz, payload string",
    "delivery_attempts": (
        "attempt_id bigint, envelope_seq bigint, attempted_at timestamp_ntz, http_status int, "
        "duration_ms int, error_text string"
    ),
    "retained_topics": "topic string, payload string, published_at timestamp_ntz",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""
