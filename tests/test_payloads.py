"""Tests for payload parsing and rewriting. The malformed payloads are synthetic test data."""

import itertools
import json
import time
from random import Random

import pytest
from pyspark.sql import functions as F

from phreatic.functions.json_values import parse_json_strict, printed
from phreatic.functions.photos import decode_base64
from phreatic.functions.text import cleaned, decode_cp1252
from phreatic.functions.topics import matches
from phreatic.operators.messages import explode_readings, parse_payloads, route_messages
from phreatic.plans.reconciliation.steps import rewritten_envelopes, rewritten_readings
from tests.support import model
from tests.support.tables import (
    PHOTO_BASE_URL,
    assert_rows_equal,
    frame,
    photo,
    make_raw_envelope,
    read_rows,
    write_tables,
)

JSON_LITERALS = r"""
    null true false 0 -0 0.0 -0.0 0e5 -0e1 1e-400 7 7.0 0.7E1 70e-1 -7 1e3 1.50 0.1 -2.5e-3 0.000001 0.0000001
    1e20 1e21 1.5e300 123456789012345678 9223372036854775807 9223372036854775808 -9223372036854775808
    9.223372036854775808e18 12345678901234567890123456789 "" "0" "0.0" "false" "null" "007" "+7" "-7" "7.0"
    "7\n" "٧" "99999999999999999999" "é\u0000💧" "NaN" [] [[]] [0] [1,null,"a",[2.5,[],[true]],{}]
    {} {"a":1}
""".split()


def _parse_test_payloads(spark, payloads, *extra_columns):
    messages = [
        make_raw_envelope(seq, 10 * seq, payload)
        for seq, payload in enumerate(payloads)
    ]
    return parse_payloads(
        route_messages(frame(spark, "messages", messages), "site/lista"), *extra_columns
    )


def _make_payload_with_value(value):
    fields = ",".join(
        f'"{name}":{value}'
        for name in ("id", "CD_PIEZOMETRO", "valor", "foto", "caminho_imagem", "x")
    )
    return f'{{"foto":{value},"Campo":{{"PP":[{{{fields}}}]}}}}'


def test_accepts_only_a_single_strict_json_value(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "{} x",
            "{}{}",
            "1 2",
            "1,2",
            "1]",
            "{}]",
            "[1",
            "[1,]",
            '{"a":1,}',
            "{'a':1}",
            "{a:1}",
        ),
        *(
            "NaN",
            "Infinity",
            "-Infinity",
            "01",
            "1.",
            ".5",
            "+1",
            "tru",
            "True",
            '"a\tb"',
            '"\\x"',
            '"a',
            "\ufeff1",
        ),
        *(
            "/**/1",
            "1//",
            "\xa01",
            " \t\r\n{} \n",
            "[" * 200 + "]" * 200,
            '"\\ud800"',
            "1e400",
            *JSON_LITERALS,
        ),
    ]
    expected = [
        (seq, "invalid_json" if model.parse(payload) is model.INVALID else "accepted")
        for seq, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        _parse_test_payloads(spark, payloads).select("seq", "verdict"), expected
    )


def test_validates_envelope_structure(spark):
    templates = (
        "%s",
        '{"Campo":%s}',
        '{"Campo":{"PP":[],"PV":%s}}',
        '{"Campo":{"PP":[{},%s]}}',
        '{"campo":%s}',
    )
    payloads = [template % value for template in templates for value in JSON_LITERALS]

    def get_expected_defect(document):
        if model.get_categories(document) is not None:
            return None
        return "bad_envelope" if model.is_truthy(document) else "falsy_envelope"

    expected = [
        (payload, get_expected_defect(json.loads(payload))) for payload in payloads
    ]
    assert_rows_equal(
        _parse_test_payloads(spark, payloads, "payload", "defect").select(
            "payload", "defect"
        ),
        expected,
    )


def test_extracts_typed_fields_from_readings(spark):
    payloads = [
        _make_payload_with_value(value) for value in (*JSON_LITERALS, "9" * 45)
    ] + [
        '{"Campo":{"PP":[{},{"ID":1,"Foto":1,"valor":1e400,"id":-1e400}]}}',
        '{"Campo":{"z":[{"id":1}],"b":null,"a":[{"id":2,"id":3}],"z":[{"id":4},{"id":5}],"10":[{}],"9":[{}]}}',
        '{"Campo":7,"Campo":{"b":"bad","":[{"\\u0069d":6}],"b":[{"id":7}],"é.\\"":[{}]},"campo":{"a":[{}]}}',
    ]
    expected = [
        (
            seq,
            category,
            category_pos,
            pos,
            model.format_js_number(fields.get("id", model.MISSING)),
            model.get_instrument_code(fields),
        )
        + (
            model.get_reading_value(fields),
            model.get_reading_photo_path(fields),
            model.is_truthy(fields.get("foto")),
            len(fields),
        )
        for seq, payload in enumerate(payloads)
        for category_pos, (category, readings) in enumerate(
            model.get_categories(json.loads(payload)).items()
        )
        for pos, fields in enumerate(readings)
    ]
    assert_rows_equal(
        explode_readings(_parse_test_payloads(spark, payloads, "readings")).drop(
            "feed", "ts", "reading_no"
        ),
        expected,
    )


def test_double_formatting_matches_javascript(spark):
    rng = Random(1)
    numbers = [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 15) for _ in range(1000)]
    numbers += [
        float(f"{rng.randint(1, 9999)}e{rng.randint(-300, 300)}") for _ in range(1000)
    ]
    df = frame(spark, "text string", [(f"{number:.17e}",) for number in numbers])
    assert_rows_equal(
        df.select(printed(parse_json_strict(F.col("text")))),
        [(model.format_js_number(n),) for n in numbers],
    )


def test_base64_decoding_matches_reference_for_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("Q_=\n ", repeat=length)
    ]
    texts += [
        None,
        "QUJD+/+/",
        "QUJD-_-_QQ==",
        "QQ==QQ==",
        "QUJD\r\nQQ",
        "QUJD    ",
        "éé",
        "QQé",
        "QUJ\t",
    ]
    decoded_df = frame(spark, "text string", [(text,) for text in texts]).select(
        "text", decode_base64(F.col("text"))
    )
    assert_rows_equal(decoded_df, [(text, model.decode(text)) for text in texts])


def test_photo_parsing_handles_escapes_extra_keys_and_malformed_json(spark):
    fragments = (
        "",
        "QUJD",
        "QU\nJD",
        "QU\\nJD",
        "\\/9j\\/",
        "QQ  ",
        'QUJD","a":"QUJD',
        'x","fotoBase64":"QQ',
        "QUJ\\",
    )
    payloads = [
        '{"fotoBase64":"}',
        *('{"fotoBase64":"%s"}' % fragment for fragment in fragments),
    ]
    routed_df = route_messages(
        frame(
            spark, "messages", [(*photo(0, 0, 7)[:4], payload) for payload in payloads]
        ),
        "x",
    )
    expected = [
        (
            (payload, "invalid_json", None)
            if model.parse(payload) is model.INVALID
            else (payload, "accepted", model.decode(json.loads(payload)["fotoBase64"]))
        )
        for payload in payloads
    ]
    assert_rows_equal(
        parse_payloads(routed_df, "payload", "content").select(
            "payload", "verdict", "content"
        ),
        expected,
    )


def test_rewrite_changes_only_photo_fields(spark, tmp_path):
    payloads = [_make_payload_with_value(value) for value in JSON_LITERALS] + [
        '{"Campo":{}}',
        *(
            _make_payload_with_value(value)
            for value in ("9" * 45, "-" + "9" * 400, "1e400", '"a, 1e400, \\" 1E+0999"')
        ),
        '{"a": [ -1.5E+0400 , 1e400,true, "\\\\",1e999 ], "Campo": {}, "b": "%s"}'
        % ("long \\n" * 50_000),
        '{"Campo":{"a":[],"b":null,"c":0,"d":"","e":false},"n":null}',
        '{"Campo":{"z":[{"id":8},{"id":7}],"a":[{"id":7,"x":{"foto":1,"n":null}},{"foto":1}],"n":null}}',
    ]
    messages = [
        photo(1000, -9, 7),
        *(make_raw_envelope(seq, 10 * seq, text) for seq, text in enumerate(payloads)),
    ]
    rewritten_df = rewritten_envelopes(
        spark, write_tables(tmp_path, messages=messages, stored_photos=[])
    )
    assert {
        row.envelope_seq: model.normalize_json(json.loads(row.payload))
        for row in rewritten_df.collect()
    } == {
        seq: model.normalize_json(body)
        for seq, body in model.reconcile(messages).bodies.items()
    }


def test_lone_surrogates_become_replacement_characters(spark, tmp_path):
    high = chr(0xD800)
    low = chr(0xDC00)
    replacement = "\N{REPLACEMENT CHARACTER}"
    valid_strings = ["\N{DROPLET}", json.dumps(high)]
    payload = json.dumps(
        {
            "Campo": {
                high: 0,
                "a": 0,
                low: [{"id": f"{low}{high}", high: 1, low: 2, "?": valid_strings}],
            }
        }
    )
    messages = [make_raw_envelope(1, 0, payload), photo(2, 0, 2 * replacement)]
    (row,) = rewritten_envelopes(
        spark, write_tables(tmp_path, messages=messages, stored_photos=[])
    ).collect()
    reading = {
        "id": 2 * replacement,
        replacement: 2,
        "?": valid_strings,
        "caminho_imagem": f"{PHOTO_BASE_URL}{2 * replacement}.jpg",
    }
    assert json.loads(row.payload) == {"Campo": {"a": 0, replacement: [reading]}}


def test_rewritten_readings_match_reference_envelope_bodies(spark, odd_dir):
    bodies = model.reconcile(
        read_rows(odd_dir, "messages"), read_rows(odd_dir, "stored_photos")
    ).bodies
    rows = rewritten_readings(spark, odd_dir).collect()
    assert {
        (row.envelope_seq, row.category, row.reading_pos): json.loads(row.reading)
        for row in rows
    } == {
        (seq, category, position): reading
        for seq, body in bodies.items()
        for category, readings in model.get_categories(body).items()
        for position, reading in enumerate(readings)
    }


def test_rewrite_time_is_similar_for_many_categories_and_many_readings(spark, tmp_path):
    def time_rewrite(name, categories):
        messages = [
            make_raw_envelope(1, 0, json.dumps({"Campo": categories})),
            photo(2, 0, 7),
        ]
        data_dir = write_tables(tmp_path / name, messages=messages, stored_photos=[])
        start_time = time.monotonic()
        (row,) = rewritten_envelopes(spark, data_dir).collect()
        assert json.loads(row.payload) == model.reconcile(messages).bodies[1]
        return time.monotonic() - start_time

    readings = [{"id": i} for i in range(32_000)]
    baseline_seconds = time_rewrite("one", {"PP": readings})
    assert (
        time_rewrite("many", {f"c{reading['id']}": [reading] for reading in readings})
        < 4 * baseline_seconds
    )


def test_all_bytes_decode_as_windows_1252(spark):
    raw_df = frame(spark, "raw binary", [(bytes(range(256)),)])
    assert_rows_equal(
        raw_df.select(decode_cp1252(F.col("raw"))),
        [(bytes(range(256)).decode("cp1252", "replace"),)],
    )


def test_cleaning_trims_only_leading_and_trailing_whitespace(spark):
    cases = {
        b"\tPo\xe7o \x80\xa0": "Poço €",
        b"": "",
        b" \r\n": "",
        None: None,
        b"\x1f\x85": "\x1f…",
    }
    raw_df = frame(spark, "raw binary", [(case,) for case in cases])
    assert_rows_equal(raw_df.select("raw", cleaned(F.col("raw"))), cases.items())


@pytest.mark.parametrize(
    ("topic_filter", "selected"),
    [
        ("a/b", ["a/b"]),
        ("a/b/#", ["a/b", "a/b/", "a/b/c"]),
        ("a/+", ["a/b", "a/bc"]),
        ("+/b/#", ["a/b", "a/b/", "a/b/c", "A/b", "/b"]),
        ("a.+", None),
        ("a/#/b", None),
    ],
)
def test_topic_filters(spark, topic_filter, selected):
    topics_df = frame(
        spark,
        "topic string",
        [(t,) for t in ("a", "a/b", "a/b/", "a/b/c", "a/bc", "A/b", "/b")],
    )
    if selected is None:
        with pytest.raises(ValueError, match="misplaced wildcard"):
            matches(F.col("topic"), topic_filter)
    else:
        assert_rows_equal(
            topics_df.filter(matches(F.col("topic"), topic_filter)),
            [(topic,) for topic in selected],
        )
