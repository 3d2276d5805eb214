"""Parse and rewrite envelopes, the JSON documents in which devices send their readings.

An envelope has the form ``{"Campo": {"<category>": [<reading>, ...]}}``. Both the envelope and its readings
may have arbitrary additional fields. Each envelope is processed within its own row, in time linear in the
message size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phreatic.functions.json_values import (
    OBJECT,
    as_integer,
    as_number,
    as_string,
    as_text,
    edit_json,
    is_truthy,
    json_type,
    let,
    printed,
    replace_lone_surrogates,
)

# Field names in the field app's wire format.
CATEGORIES_FIELD = "Campo"
READING_ID_FIELD = "id"
READING_CODE_FIELD = "CD_PIEZOMETRO"
READING_VALUE_FIELD = "valor"
READING_DATE_FIELD = "data"
DEVICE_PHOTO_FIELD = "foto"
IMAGE_PATH_FIELD = "caminho_imagem"

READING_SCHEMA = (
    "struct<category string, category_pos int, reading_pos int, reading_id string, cd_piezometro bigint, "
    "valor double, own_path string, has_foto boolean, n_fields int>"
)

# Sentinel values that indicate a missing reading id.
MISSING_IDS = ("undefined", "null", "")

_READINGS_SCHEMA = f"array<{OBJECT}>"
_LONG_INTEGER_KEY_PATTERN = (
    rf'("(?:{READING_ID_FIELD}|{IMAGE_PATH_FIELD})"\s*:\s*)(-?[0-9]{{39,}}+)(?![.eE])'
)


def extract_categories(document: Column) -> Column:
    """Return a map from category to readings, or null if the envelope is malformed.

    In a well-formed envelope, each category is either an array of objects or falsy (treated as no readings).
    """

    def cast_categories(value_type: str) -> Column:
        return F.try_variant_get(
            document, f"$.{CATEGORIES_FIELD}", f"map<string,{value_type}>"
        )

    def null_if_malformed(categories: Column) -> Column:
        readings = F.flatten(F.map_values(categories))
        return F.when(F.forall(readings, lambda fields: fields.isNotNull()), categories)

    def cast_readings(_name: Column, value: Column) -> Column:
        return F.coalesce(
            value.try_cast(_READINGS_SCHEMA), F.when(~is_truthy(value), F.array())
        )

    # The direct cast is the fast path; the fallback is only needed when a category is falsy.
    candidates = cast_categories(_READINGS_SCHEMA), F.transform_values(
        cast_categories("variant"), cast_readings
    )
    return F.coalesce(*(let(candidate, null_if_malformed) for candidate in candidates))


def parse_readings(categories: Column, payload: Column) -> Column:
    """Parse an envelope's readings into an array of :data:`READING_SCHEMA` structs, in document order.

    Variants sort their keys, so category order is recovered from the raw payload. They also round very long
    integers, so an envelope that uses one as an id or path is reparsed with those values quoted.
    """
    text = replace_lone_surrogates(payload)
    ordered_keys = F.array_distinct(
        F.map_keys(F.from_json(text, f"{CATEGORIES_FIELD} {OBJECT}")[CATEGORIES_FIELD])
    )
    names = F.when(F.size(categories) > 1, ordered_keys).otherwise(
        F.map_keys(categories)
    )
    reparsed = extract_categories(
        F.try_parse_json(F.regexp_replace(text, _LONG_INTEGER_KEY_PATTERN, '$1"$2"'))
    )
    exact_categories = F.when(
        categories.isNotNull() & payload.rlike("[0-9]{39}"), reparsed
    ).otherwise(categories)

    def parse_category(name: Column, category_pos: Column, readings: Column) -> Column:
        return F.transform(
            readings,
            lambda fields, pos: _parse_reading(fields, name, category_pos, pos),
        )

    # map_zip_with matches keys by hash and preserves the first map's order. A map lookup would scan all keys.
    positions = let(
        names,
        lambda keys: F.map_from_arrays(keys, F.transform(keys, lambda _, pos: pos)),
    )
    return F.flatten(
        F.map_values(F.map_zip_with(positions, exact_categories, parse_category))
    )


def extract_reading_dates(categories: Column) -> Column:
    """Return each reading's ``category``, ``reading_pos`` and ``stated_date`` (null unless a valid YYYY-MM-DD)."""

    def build_date_struct(category: Column, fields: Column, pos: Column) -> Column:
        date_str = F.regexp_extract(
            as_string(fields[READING_DATE_FIELD]),
            r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
            0,
        )
        stated_date = date_str.try_cast("date").alias("stated_date")
        return F.struct(
            category.alias("category"), pos.alias("reading_pos"), stated_date
        )

    def extract_category_dates(entry: Column) -> Column:
        return F.transform(
            entry["value"],
            lambda fields, pos: build_date_struct(entry["key"], fields, pos),
        )

    return F.flatten(F.transform(F.map_entries(categories), extract_category_dates))


def extract_device_photos(categories: Column) -> Column:
    """Map each reading's ``category`` and ``reading_pos`` to its photo field, or to null if that is not a string."""

    def extract_category_photos(entry: Column) -> Column:
        def build_photo_entry(fields: Column, pos: Column) -> Column:
            key = F.struct(entry["key"].alias("category"), pos.alias("reading_pos"))
            return F.struct(key, let(fields[DEVICE_PHOTO_FIELD], as_string))

        return F.transform(entry["value"], build_photo_entry)

    return F.map_from_entries(
        F.flatten(F.transform(F.map_entries(categories), extract_category_photos))
    )


def extract_field_types(categories: Column) -> Column:
    """Return a flat array with the ``field_name`` and ``json_type`` of each top-level field of every reading."""
    readings = F.flatten(F.map_values(categories))
    return F.transform(
        F.flatten(F.transform(readings, lambda fields: F.map_entries(fields))),
        lambda field: F.struct(
            field["key"].alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        ),
    )


def rewrite_reading(fields: Column, url: Column) -> Column:
    """Drop a reading's device photo field and set its image path to ``url``, falling back to the existing path."""
    other_fields = F.map_filter(
        fields, lambda name, _: ~name.isin(DEVICE_PHOTO_FIELD, IMAGE_PATH_FIELD)
    )
    path = F.coalesce(
        url.cast("variant"),
        F.when(is_truthy(fields[IMAGE_PATH_FIELD]), fields[IMAGE_PATH_FIELD]),
    )
    return F.map_concat(other_fields, F.create_map(F.lit(IMAGE_PATH_FIELD), path))


def rewrite_envelope(payload: Column, links: Column) -> Column:
    """Rewrite every reading in a well-formed envelope and return its JSON text, preserving all other content.

    ``links`` has one element per reading, in document order, with ``reading_no``, ``category``, ``reading_pos`` and
    a nullable ``url``. The ``reading_no`` of a category's first reading is that category's offset into ``links``.
    """
    first_links = F.filter(links, lambda link: link["reading_pos"] == 0)
    offsets = F.coalesce(
        F.map_from_arrays(first_links["category"], first_links["reading_no"]),
        F.create_map(),
    )

    def rewrite_category(_name: Column, value: Column, offset: Column) -> Column:
        def apply_link(fields: Column, pos: Column) -> Column:
            return rewrite_reading(fields, links[offset + pos]["url"])

        return F.coalesce(
            F.to_variant_object(
                F.transform(value.try_cast(_READINGS_SCHEMA), apply_link)
            ),
            value,
        )

    def rewrite_field(name: Column, value: Column) -> Column:
        rewritten = F.to_variant_object(
            F.map_zip_with(value.try_cast(OBJECT), offsets, rewrite_category)
        )
        return F.when(name == CATEGORIES_FIELD, rewritten).otherwise(value)

    return edit_json(
        payload,
        lambda document: F.transform_values(document.try_cast(OBJECT), rewrite_field),
    )


def _parse_reading(
    fields: Column, category: Column, category_pos: Column, reading_pos: Column
) -> Column:
    return F.struct(
        category.alias("category"),
        category_pos.alias("category_pos"),
        reading_pos.alias("reading_pos"),
        let(fields[READING_ID_FIELD], printed).alias("reading_id"),
        let(fields[READING_CODE_FIELD], _parse_instrument_code).alias("cd_piezometro"),
        as_number(fields[READING_VALUE_FIELD]).alias("valor"),
        let(
            fields[IMAGE_PATH_FIELD],
            lambda path: F.when(is_truthy(path), as_text(path)),
        ).alias("own_path"),
        is_truthy(fields[DEVICE_PHOTO_FIELD]).alias("has_foto"),
        F.size(fields).alias("n_fields"),
    )


def _parse_instrument_code(value: Column) -> Column:
    """Parse an integer or digit string. Devices send 0 for an unknown instrument, so 0 becomes null."""
    text = value.try_cast("string")
    code = let(
        text,
        lambda digits: F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint")),
    )
    return let(
        F.coalesce(code, as_integer(value)), lambda number: F.when(number != 0, number)
    )
