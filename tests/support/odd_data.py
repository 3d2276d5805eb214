"""Small edge-case tables with a high density of ties, duplicates, nulls and boundary values.

All data is synthetic, including the malformed payloads and mis-encoded names.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.support.tables import PHOTO_BASE_URL

FEEDS = ("hot", "hot", "hot", "Hot", "b c", "ç")
IDS = (
    1,
    1,
    1,
    "1",
    1.0,
    2,
    "2 ",
    "a",
    "A",
    "",
    None,
    "../1",
    "x\\y",
    "leituras-9",
    "Poço",
    2**60 + 1,
    *range(3, 40),
)
PHOTO_IDS = (
    "1",
    "1",
    "1",
    "2",
    "2 ",
    "a",
    "",
    "null",
    "undefined",
    "leituras-9",
    "Poço",
    *map(str, range(3, 50)),
)
BASE64_BODIES = (
    "AAAA",
    "AAAA",
    "AQID",
    "/9j/2Q==",
    "_9j_2Q",
    "/9j/\r\n2Q==",
    "",
    "/9j/2Q=",
    "A",
    "data:,AAAA",
    "AA AA",
    None,
)
MESSAGE_GAPS_US = (
    0,
    0,
    1,
    500_000,
    1_999_999,
    2_000_000,
    2_000_001,
    4_000_000,
    5_000_000,
    60_000_000,
    600_000_000,
)
HOUR_US = 3_600_000_000


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    outbox = _generate_outbox(rng)
    return {
        "instruments": _add_duplicates(rng, _generate_instruments(rng)),
        "inspections": _add_duplicates(rng, _generate_inspections(rng)),
        "messages": _add_duplicates(rng, _generate_messages(rng)),
        "stored_photos": _generate_stored_photos(rng),
        "photo_audit": _generate_photo_audit(rng),
        "pending_photos": _generate_pending_photos(rng),
        "outbox": outbox,
        "delivery_attempts": _add_duplicates(rng, _generate_attempts(rng, outbox)),
        "retained_topics": _generate_retained_topics(),
    }


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_instruments(rng: Random) -> list[tuple]:
    mixed_encodings = (
        b"Po\xe7o",
        b"PO\xc7O ",
        "Poço\xa0".encode(),
        b"\x81 a\x80",
        "Á".encode(),
        b"\x85",
    )
    texts = (None, b"", b" \xa0\t", *mixed_encodings, *(b"t%d" % i for i in range(30)))
    types = (
        b"PP",
        b"PP",
        b"PP \r\n",
        b"pp",
        b"PR",
        b"P/V",
        b"R\xc9GUA",
        b"OUTROS",
        b"",
        b"\xa0",
        None,
    )
    statuses = ("A", "A", "A", "A", "A  ", " A", "A\t", "a", "I", "", " ", None)
    choice = rng.choice
    return [
        (
            code,
            choice(texts),
            choice(texts),
            choice(types),
            choice(statuses),
            choice((18, 18, 18, 19, None)),
        )
        for code in range(-1, 60)
    ]


def _generate_inspections(rng: Random) -> list[tuple]:
    edge_values = (None, float("nan"), float("inf"), float("-inf"), -999.0, 0.0, 150.0)
    refresh_boundary_delays = (
        timedelta(hours=9),
        timedelta(hours=9, microseconds=1),
        timedelta(hours=8.5),
    )
    load_delays = (*refresh_boundary_delays, timedelta(days=400), timedelta(days=-1))
    rows = []
    for code in (None, 999, *range(50)):
        day, value = date(2018, 10, 1), 10.0
        for _ in range(rng.choice((1, 2, 12, 40, 120))):
            day += timedelta(
                days=rng.choice((0, 0, 1, 1, 7, 7, 14, 30, 31, 90, 91, 120, 121))
            )
            day = min(day, date(2025, 2, rng.randint(1, 28)))
            value = value if rng.random() < 0.6 else round(rng.gauss(10, 1), 1)
            loaded_at = datetime.combine(day, datetime.min.time()) + rng.choice(
                load_delays
            )
            recorded_date = (
                day
                if rng.random() < 0.96
                else rng.choice((None, date(1970, 1, 1), date(2060, 1, 1)))
            )
            rows.append(
                (
                    code,
                    recorded_date,
                    value if rng.random() < 0.85 else rng.choice(edge_values),
                    loaded_at,
                )
            )
    return [
        *rows,
        (50, None, 4.0, datetime(2020, 1, 1)),
        (51, date(2020, 1, 1), None, datetime(2020, 1, 1)),
    ]


def _generate_payload(rng: Random) -> str:
    def generate_reading() -> dict:
        fields = {
            "id": rng.choice(IDS),
            "CD_PIEZOMETRO": rng.choice(
                (0, None, "", "007", "x", 3.0, 3.5, True, -1, 999, *range(1, 20))
            ),
            "valor": rng.choice((10, 10.5, 9.9, -999, 1e3, "1.5", None)),
            "foto": rng.choice(("f", "f", "0", "", None, 0, [])),
            "caminho_imagem": rng.choice(
                (
                    "",
                    None,
                    0,
                    False,
                    "0",
                    5,
                    "old/1",
                    PHOTO_BASE_URL + "1.jpg",
                    "h/ver-fotos/2.jpg",
                )
            ),
            "ID": "other",
            "a.b": {"foto": [1, None, 'é"\n']},
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.8}

    def generate_category() -> object:
        readings = [generate_reading() for _ in range(rng.randint(0, 3))]
        return readings if rng.random() < 0.85 else rng.choice((None, 0, "", False))

    if rng.random() < 0.15:
        schema_violations = (
            '{"Campo":{"PP":[null]}}',
            '{"Campo":{"PP":"x"}}',
            '{"Campo":[]}',
            '{"campo":{}}',
            "[]",
            '"0"',
        )
        return rng.choice(
            (*schema_violations, "null", "0", '""', "false", '{"Campo":', "")
        )
    category_names = rng.sample(("PV", "PP", "OUTROS", "2", "1"), rng.randint(0, 3))
    return json.dumps(
        {"foto": 1, "Campo": {name: generate_category() for name in category_names}}
    )


def _generate_messages(rng: Random) -> list[tuple]:
    rows, ts = [], datetime(2025, 1, 31, 23, 59, 58)
    for i in range(900):
        long_gap_us = rng.choice((72 * HOUR_US, 72 * HOUR_US + 1, 5 * HOUR_US))
        ts += timedelta(
            microseconds=(
                long_gap_us if rng.random() < 0.02 else rng.choice(MESSAGE_GAPS_US)
            )
        )
        if rng.random() < 0.01:
            ts = ts.replace(hour=23, minute=59, second=59)
        seq = 10_000 * (i + rng.choice((0, 0, 0, 0, 3, 60))) + i
        if rng.random() < 0.45:
            topic = rng.choice(("site/campo/leituras",) * 9 + ("x/leituras/v2",))
            payload = _generate_payload(rng)
        else:
            edge_topics = (
                "site/lista/leituras",
                "site/campo/FOTOS/1",
                "site/campo/fotos",
                "fotos",
                "site/campo/fotos_old/1",
            )
            topic = (
                f"site/campo/fotos/{rng.choice(PHOTO_IDS)}"
                if rng.random() < 0.9
                else rng.choice(edge_topics)
            )
            body = json.dumps({"fotoBase64": rng.choice(BASE64_BODIES)})
            payload = (
                body
                if rng.random() < 0.9
                else rng.choice((None, " null ", "{}", "[]", "{'é"))
            )
        rows.append((seq, rng.choice(FEEDS), ts, topic, payload))
    return rows


def _generate_file_keys(rng: Random, n: int) -> list[tuple[str, str]]:
    file_names = [f"{photo_id}.jpg" for photo_id in PHOTO_IDS[:30]]
    file_names += ["1.JPG", "_a", "../1.jpg", "..", "é" * 128, "a.gz", "%2F:*"]
    return [(rng.choice((*FEEDS, ".")), rng.choice(file_names)) for _ in range(n)]


def _generate_past_timestamp(rng: Random) -> datetime:
    return datetime(2024, 12, rng.randint(1, 3))


def _generate_stored_photos(rng: Random) -> list[tuple]:
    contents = (b"", b"a", b"b", b"\xff\xd8\xff\xd9")
    return [
        (
            feed,
            file_name,
            rng.choice((*contents, rng.randbytes(3))),
            _generate_past_timestamp(rng),
        )
        for feed, file_name in sorted(set(_generate_file_keys(rng, 90)))
    ]


def _generate_photo_audit(rng: Random) -> list[tuple]:
    stale_paths = (None, "", "C:\\a", "/a/b")
    return [
        (
            i,
            feed,
            rng.randint(0, 8),
            file_name,
            rng.choice((*stale_paths, PHOTO_BASE_URL + file_name)),
            _generate_past_timestamp(rng),
        )
        for i, (feed, file_name) in enumerate(_generate_file_keys(rng, 90))
    ]


def _generate_pending_photos(rng: Random) -> list[tuple]:
    keys = sorted(
        {(rng.choice((*FEEDS, "gone")), rng.choice(PHOTO_IDS)) for _ in range(80)}
    )
    timestamps = (datetime(2024, 12, 1), datetime(2030, 1, 1))
    return [
        (10_001 * i, *key, rng.choice(timestamps), rng.choice(BASE64_BODIES))
        for i, key in enumerate(keys)
    ]


def _generate_outbox(rng: Random) -> list[tuple]:
    feeds = (*FEEDS, *FEEDS, "d", "e", "f", "g")
    return [
        (
            seq,
            rng.choice(feeds),
            _generate_past_timestamp(rng) + timedelta(minutes=rng.randint(0, 9)),
            _generate_payload(rng),
        )
        for seq in range(90)
    ]


def _generate_attempts(rng: Random, outbox: list[tuple]) -> list[tuple]:
    delays_us = (-1, -1500, 0, 999, 1000, 7_000_000, 300_000_000, 300_000_001)
    rows = []
    for attempt_id in range(160):
        seq, _, flushed_at, _ = rng.choice(outbox)
        attempted_at = flushed_at + timedelta(microseconds=rng.choice(delays_us))
        status = rng.choice((200, 299, 199, 300, 503, None))
        rows.append(
            (
                attempt_id,
                seq if rng.random() < 0.95 else 1000,
                attempted_at,
                status,
                None,
                None,
            )
        )
    return rows


def _generate_retained_topics() -> list[tuple]:
    records = [
        *(
            {"CD_PIEZOMETRO": code, "DT_INSPECAO": None, "QT_LEITURA": None}
            for code in range(45, 62)
        ),
        {
            "CD_PIEZOMETRO": 1,
            "DT_INSPECAO": "2024-01-01T00:00:00.000Z",
            "QT_LEITURA": 1,
        },
        {"CD_PIEZOMETRO": 1, "DT_INSPECAO": "2024-02-30", "QT_LEITURA": "2"},
        {"CD_PIEZOMETRO": 2, "DT_INSPECAO": "2024-02-03", "QT_LEITURA": 2.5},
        {"CD_PIEZOMETRO": "3"},
        {"CD_PIEZOMETRO": 4.5},
        None,
        7,
    ]
    payloads = {
        "PP": json.dumps(records),
        "GONE": json.dumps(records),
        "PR": '{"CD_PIEZOMETRO": 5}',
        "EMPTY": "[ ]",
        "TEXT": '[{"CD_PIEZOMETRO": 5}] and more',
    }
    return [
        (f"site/lista/{name}", payload, datetime(2024, 12, 1))
        for name, payload in payloads.items()
    ]
