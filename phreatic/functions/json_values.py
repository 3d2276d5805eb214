"""Expressions for schemaless JSON stored as variants, following the field app's JavaScript semantics.

These expressions take variant columns. A missing field is SQL null, while JSON ``null`` is a variant null.
Variants store numbers of up to 38 digits exactly; longer numbers and those with an exponent become doubles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"

# Matches the start of a number that would lose precision or overflow to infinity in a variant.
_OVERSIZED_NUMBER = r"[0-9]{39}|[0-9][0-9.]*+[eE]\+?0*[1-9][0-9]{2}"
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_UNQUOTED_TOKEN = r"[-+.\w]++"
# Captures the text before the next oversized number outside a string literal, then the number itself.
_NEXT_OVERSIZED_NUMBER = rf"\G((?:{_STRING_LITERAL}|[\s,:\[\]{{}}]|(?!-?(?:{_OVERSIZED_NUMBER})){_UNQUOTED_TOKEN})*+)({_UNQUOTED_TOKEN})"

# Captures the text before the next escaped lone surrogate, which cannot be encoded in UTF-8.
_SURROGATE_PAIR = r"\\u[dD][89abAB]\w\w\\u[dD][c-fC-F]"
_NEXT_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|\\(?!u[dD][89a-fA-F]).)*+)\\u[0-9a-fA-F]{{4}}"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas. Aggregating over an empty array binds the
    initial value at no extra cost.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` into a variant, or return null unless it is exactly one valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is parsed as
    the first element of an array whose second element must equal the hash of the text.
    """
    checksum = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["), replace_lone_surrogates(text), F.lit(","), checksum, F.lit("]")
        )
    )
    return let(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == checksum,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def replace_lone_surrogates(text: Column) -> Column:
    """Replace lone surrogates in JSON text with U+FFFD. If left in keys, they can make Spark fail on the variant."""
    sanitized = F.regexp_replace(
        text, _NEXT_LONE_SURROGATE, "$1\N{REPLACEMENT CHARACTER}"
    )
    return F.when(text.contains("\\u"), sanitized).otherwise(text)


def edit_json(text: Column, edit: Callable[[Column], Column]) -> Column:
    """Parse valid JSON ``text``, apply ``edit`` to the variant, and serialize the result back to JSON.

    Oversized numbers are preserved by passing them through the edit as strings tagged with the hash of the text.
    """
    tag = F.concat(F.lit('"#'), F.xxhash64(text).cast("string"), F.lit("#"))
    tagged = F.regexp_replace(
        text, F.lit(_NEXT_OVERSIZED_NUMBER), F.concat(F.lit("$1"), tag, F.lit('$2"'))
    )
    has_oversized = text.rlike(rf"[:,\[]\s*+-?(?:{_OVERSIZED_NUMBER})")
    edited = F.to_json(
        edit(
            F.try_parse_json(
                replace_lone_surrogates(F.when(has_oversized, tagged).otherwise(text))
            )
        )
    )
    return let(
        edited,
        lambda result: F.when(
            result.contains(tag),
            F.regexp_replace(result, F.concat(tag, F.lit('([^"]*)"')), F.lit("$1")),
        ).otherwise(result),
    )


def get_field(value: Column, name: str) -> Column:
    """Return a field of an object, or null if the field is missing or the value is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type name: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    return let(
        F.schema_of_variant(value),
        lambda schema: F.when(schema == "STRING", "string")
        .when(schema == "VOID", "null")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.isNotNull(), "number"),
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def finite(number: Column) -> Column:
    """Replace NaN and infinite doubles, which JSON cannot represent, with null."""
    return F.when(F.abs(number) < float("inf"), number)


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null if it overflows or is not a number."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        let(value.try_cast("double"), finite),
    )


def as_integer(value: Column) -> Column:
    """Return an integral JSON number in any notation as a bigint, or null if it overflows or is not an integer."""
    number = value.try_cast("double")
    is_integral = let(
        F.schema_of_variant(value),
        lambda schema: (schema == "BIGINT")
        | schema.like("DECIMAL(%,0)")
        | ((schema == "DOUBLE") & (number == F.rint(number)) & (number < 2.0**63)),
    )
    return F.when(is_integral, value.try_cast("bigint"))


def is_truthy(value: Column) -> Column:
    """Return false for a missing value, ``null``, ``false``, zero and ``""``, and true otherwise."""
    return let(
        F.coalesce(value.try_cast("string"), F.lit("")),
        lambda text: F.when(
            text.isin("false", "0", "0.0", "-0.0"),
            F.schema_of_variant(value) == "STRING",
        ).otherwise(text != ""),
    )


def as_text(value: Column) -> Column:
    """Return a string unchanged, and any other value as JSON text."""
    can_cast_directly = let(
        F.schema_of_variant(value),
        lambda schema: (schema != "DOUBLE")
        & (~schema.startswith("DECIMAL") | schema.endswith(",0)")),
    )
    formatted = let(value.try_cast("double"), _format_double)
    return F.when(~can_cast_directly, formatted).otherwise(value.try_cast("string"))


def printed(value: Column) -> Column:
    """Format a value like JavaScript's ``String()``, except that long integers keep full precision."""
    items = value.try_cast(ARRAY)
    return (
        F.when(value.isNull(), "undefined")
        .when(
            F.schema_of_variant(value).isin("BIGINT", "STRING"),
            value.try_cast("string"),
        )
        .when(F.is_variant_null(value), "null")
        .when(items.isNull(), _format_array_item(value))
        .otherwise(
            F.array_join(
                F.transform(_flatten_nested_array(value), _format_array_item), ",", ""
            )
        )
    )


def _flatten_nested_array(array: Column) -> Column:
    """Flatten arrays nested to any depth. An empty array becomes null, since it is formatted as an empty string."""

    def unpack(item: Column) -> Column:
        inner = item.try_cast(ARRAY)
        return F.when(F.size(inner) > 0, inner).otherwise(
            F.array(F.when(inner.isNull(), item))
        )

    levels = F.sequence(F.lit(1), F.regexp_count(F.to_json(array), F.lit(r"\[")))
    return F.aggregate(
        levels, F.array(array), lambda items, _: F.flatten(F.transform(items, unpack))
    )


def _format_array_item(value: Column) -> Column:
    return F.when(value.try_cast(OBJECT).isNull(), as_text(value)).otherwise(
        "[object Object]"
    )


def _format_double(number: Column) -> Column:
    """Return the shortest round-trip representation, using scientific notation only outside 1e-6 to 1e21."""
    candidates = F.array(
        *(F.format_string(f"%.{decimals}e", number) for decimals in (14, 15, 16))
    )
    shortest = F.get(
        F.filter(candidates, lambda text: text.try_cast("double") == number), 0
    )
    magnitude = F.abs(number)
    return let(
        shortest,
        lambda digits: F.when(magnitude == 0, "0")
        .when(magnitude == float("inf"), number.cast("string"))
        .when(
            (magnitude < 1e-6) | (magnitude >= 1e21),
            F.regexp_replace(digits, r"\.?0*e([+-])0?", "e$1"),
        )
        .when(number == F.rint(number), digits.try_cast("decimal(38,0)").cast("string"))
        .otherwise(
            F.rtrim(digits.try_cast("decimal(38,22)").cast("string"), F.lit("0"))
        ),
    )
