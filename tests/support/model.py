"""Sequential reference implementation of reconciliation, used as a test oracle for the Spark jobs."""

from __future__ import annotations

import base64
import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.tables import PHOTO_BASE_URL

INVALID = object()
MISSING = object()


def parse(payload: str | None) -> object:
    try:
        return json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def normalize_json(value: object) -> object:
    """Normalize parsed JSON for comparison so that ``true`` does not equal 1."""
    if isinstance(value, dict):
        return {name: normalize_json(member) for name, member in value.items()}
    return (
        [normalize_json(item) for item in value]
        if isinstance(value, list)
        else (isinstance(value, bool), value)
    )


def is_truthy(value: object) -> bool:
    return isinstance(value, (list, dict)) or bool(value)


def format_js_number(value: object) -> str:
    if value is MISSING:
        return "undefined"
    if isinstance(value, str):
        return value
    if isinstance(value, dict):
        return "[object Object]"
    if isinstance(value, list):
        return ",".join(
            "" if item is None else format_js_number(item) for item in value
        )
    if not isinstance(value, float) or math.isinf(value):
        return json.dumps(value)
    decimal_value = Decimal(repr(value)).normalize()
    return (
        format(decimal_value, "f" if 1e-6 <= abs(value) < 1e21 else "e")
        if value
        else "0"
    )


def get_instrument_code(reading: dict) -> int | None:
    code = reading.get("CD_PIEZOMETRO")
    is_digits = isinstance(code, str) and re.fullmatch("[0-9]+", code)
    is_integral = type(code) is int or (type(code) is float and code.is_integer())
    return (
        int(code) or None
        if (is_digits or is_integral) and -(2**63) <= int(code) < 2**63
        else None
    )


def get_reading_value(reading: dict) -> float | None:
    value = reading.get("valor")
    return (
        float(value) if type(value) in (int, float) and abs(value) < 2**1024 else None
    )


def get_reading_photo_path(reading: dict) -> str | None:
    path = reading.get("caminho_imagem")
    if not is_truthy(path):
        return None
    return (
        format_js_number(path)
        if isinstance(path, (str, float))
        else json.dumps(path, separators=(",", ":"))
    )


def decode(text: object) -> bytes | None:
    if not isinstance(text, str):
        return None
    normalized = re.sub("[\r\n]", "", text).translate(str.maketrans("-_", "+/"))
    if not re.fullmatch(
        "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?", normalized
    ):
        return None
    return base64.b64decode(normalized + "=" * (-len(normalized) % 4))


def get_categories(document: object) -> dict[str, list[dict]] | None:
    members = document.get("Campo") if isinstance(document, dict) else None
    if not isinstance(members, dict):
        return None
    categories = {
        name: value if is_truthy(value) else [] for name, value in members.items()
    }
    is_valid = all(
        isinstance(readings, list) and all(isinstance(r, dict) for r in readings)
        for readings in categories.values()
    )
    return categories if is_valid else None


def classify_topic(topic: str) -> str:
    if topic.startswith("site/lista"):
        return "echo"
    return (
        "readings" if "leituras" in topic else "photo" if "fotos" in topic else "other"
    )


@dataclass
class ReconciliationResult:
    """The outputs and final state produced by reconciling a message log."""

    files: dict[tuple[str, str], bytes] = field(default_factory=dict)
    waiting: dict[tuple[str, str], tuple[str, int, bytes]] = field(default_factory=dict)
    readings: list[tuple] = field(default_factory=list)
    audit: list[tuple] = field(default_factory=list)
    bodies: dict[int, object] = field(default_factory=dict)
    rejects: dict[int, str] = field(default_factory=dict)

    def flush(self, feed: str, seq: int, document: object) -> None:
        categories = get_categories(document)
        if categories is None:
            self.rejects[seq] = (
                "bad_envelope" if is_truthy(document) else "falsy_envelope"
            )
            return
        for category, readings in categories.items():
            for position, reading in enumerate(readings):
                reading_id = format_js_number(reading.get("id", MISSING))
                file_name = f"{reading_id}.jpg"
                path = get_reading_photo_path(reading)
                source, photo_seq, content = self.waiting.pop(
                    (feed, reading_id), (None, None, None)
                )
                if source:
                    self.files[feed, file_name] = content
                    self.audit.append(
                        (
                            source,
                            photo_seq,
                            feed,
                            seq,
                            get_instrument_code(reading) or 0,
                            file_name,
                            PHOTO_BASE_URL + file_name,
                        )
                    )
                if (feed, file_name) in self.files:
                    origin = "fresh" if source else "stored"
                    path = reading["caminho_imagem"] = PHOTO_BASE_URL + file_name
                elif path is None:
                    origin, reading["caminho_imagem"] = "none", None
                else:
                    origin = "carried"
                reading.pop("foto", None)
                self.readings.append(
                    (
                        seq,
                        category,
                        position,
                        reading_id,
                        origin,
                        source,
                        photo_seq,
                        path,
                    )
                )
        self.bodies[seq] = document


def reconcile(
    messages: Iterable[tuple],
    stored_photos: Iterable[tuple] = (),
    pending_photos: Iterable[tuple] = (),
    gap: timedelta = timedelta(seconds=2),
) -> ReconciliationResult:
    result = ReconciliationResult(
        {(feed, file_name): content for feed, file_name, content, _ in stored_photos}
    )
    for seq, feed, photo_id, _, photo_base64 in pending_photos:
        if decode(photo_base64) is not None:
            result.waiting[feed, photo_id] = (
                "pending_photos",
                seq,
                decode(photo_base64),
            )

    buffers = {}
    last_event_ts = defaultdict(lambda: datetime.min)
    for seq, feed, ts, topic, payload in sorted(
        set(messages), key=lambda message: (message[2], message[0])
    ):
        kind = classify_topic(topic)
        document = parse(payload)
        if kind in ("echo", "other"):
            continue
        if document is INVALID or (kind == "photo" and document is None):
            result.rejects[seq] = (
                "invalid_json" if document is INVALID else "null_photo"
            )
            continue
        if ts - last_event_ts[feed] > gap and feed in buffers:
            result.flush(feed, *buffers.pop(feed))
        last_event_ts[feed] = ts
        if kind == "readings":
            if feed in buffers:
                result.rejects[buffers[feed][0]] = "superseded"
            buffers[feed] = (seq, document)
        elif (
            isinstance(document, dict)
            and (content := decode(document.get("fotoBase64"))) is not None
        ):
            result.waiting[feed, topic.split("/")[-1]] = ("messages", seq, content)
        else:
            result.rejects[seq] = "bad_photo"
    for feed, buffered in buffers.items():
        result.flush(feed, *buffered)
    return result
