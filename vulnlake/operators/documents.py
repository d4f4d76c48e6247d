"""Strict parsing of JSON text that may be blank, truncated or malformed.

Spark's parser rejects some valid JSON: a number of over 1,000 digits, a key of over 50,000
characters, or 1,000 levels of nesting. Such text is parsed again with those parts replaced by
placeholders. Placeholders are strings, and two are equal only if their original values are equal.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from vulnlake.operators.evaluation import with_columns_no_pushdown

_JSON_START_PATTERNS = {"object": r"^\s*\{", "array": r"^\s*\["}
_PARSE_SCHEMAS = {"object": "variant", "array": "array<variant>"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Make Spark's JSON reader follow the standard, and lift its limit on string length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# The reader's other limits. One more nesting level is reserved for the array wrapping a document.
_MAX_DEPTH = 999
_MAX_NUMBER_LENGTH = 1_000
_MAX_KEY_BYTES = 50_000

# Spark's maximum variant size.
MAX_DOCUMENT_BYTES = 128 << 20

# A variant stores a number exactly if it has no exponent and at most this many digits.
_MAX_DECIMAL_PRECISION = 38
_LOSSY_NUMBER_PATTERN = (
    rf"\d(?:[eE][-+]?\d++\s*+(?:[,\]}}]|\z)|[\d.]{{{_MAX_DECIMAL_PRECISION}}})"
)
_NUMBER_PATTERN = r"^(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([-+]?\d++))?\z"

# Prefix for number placeholders. A cast to double treats it as whitespace.
_NUMBER_SENTINEL = "\x1f\x1e\x1d\x1c"


def with_parsed_document(
    df: DataFrame, text: Column, kind: str, *, exact_numbers: bool = False
) -> DataFrame:
    """Parse ``text`` into ``document``, which is null unless it is one complete JSON ``kind``.

    An object becomes a variant. An array becomes an array of variants, so that
    :data:`MAX_DOCUMENT_BYTES` applies per element.

    For duplicate keys, the last value is kept. Spark only supports this through a session config,
    which this function enables. Oversized keys and values nested more than 999 levels deep are
    validated and replaced with a hash.

    Args:
        df: A batch or streaming DataFrame.
        text: The JSON text.
        kind: ``object`` or ``array``.
        exact_numbers: Canonicalize numbers without rounding, at the cost of searching the text
            for those that need it. See :func:`is_number_placeholder`.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = with_columns_no_pushdown(
        df.withColumn("_text", text), _parsed=_parsed(kind, exact_numbers)
    )
    has_end_marker = F.get("_parsed", 1).try_cast("array<bigint>") == F.array(
        F.xxhash64("_text")
    )
    document = F.when((F.size("_parsed") == 2) & has_end_marker, F.get("_parsed", 0))
    return parsed.withColumn("document", document).drop("_text", "_parsed")


def json_kind(type_name: Column) -> Column:
    """Map the :func:`storage_type` of a non-null value to its JSON type."""
    is_non_numeric = type_name.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT")
    return F.when(is_non_numeric, F.lower(type_name)).otherwise("number")


def storage_type(value: Column) -> Column:
    """Return a variant's top-level storage type, such as ``BIGINT`` or ``OBJECT``."""
    return F.substring_index(F.schema_of_variant(value), "<", 1)


def is_number_placeholder(value: Column) -> Column:
    """Check whether a scalar is a placeholder for a number that a variant cannot store exactly."""
    return F.try_variant_get(value, "$", "string").startswith(_NUMBER_SENTINEL)


def scalar_to_json(value: Column) -> Column:
    """Serialize a string, boolean or number to JSON, restoring numbers from their placeholders."""
    number_text = F.substr(value.cast("string"), F.lit(len(_NUMBER_SENTINEL) + 1))
    return F.when(is_number_placeholder(value), number_text).otherwise(F.to_json(value))


def cast_document(document: Column, schema: DataType) -> Column:
    """Cast a document to ``schema``. Unknown fields are dropped; missing or invalid ones are null."""
    return F.try_variant_get(document, "$", schema.simpleString())


def has_value(document: Column, path: str) -> Column:
    """Check whether a JSON path resolves to a non-null value."""
    value = F.try_variant_get(document, path, "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def fingerprint(document: Column) -> Column:
    """Hash a document, ignoring field order, whitespace and null fields.

    If the document was parsed with ``exact_numbers``, number formatting is also ignored.

    Variants serialize with sorted keys. A regex that skips string literals replaces each null field
    with a control character that never appears unescaped in JSON, which is then removed along with
    its comma.
    """
    null_field_pattern = rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}(?!:null))*+)(?:{_JSON_STRING_PATTERN}:null)?'
    text = F.regexp_replace(F.to_json(document), null_field_pattern, "$1\x01")
    for marker in (",\x01", "\x01,", "\x01"):
        text = F.replace(text, F.lit(marker))
    return F.sha2(text, 256)


@cache
def _parsed(kind: str, exact_numbers: bool) -> Column:
    """Parse ``_text`` wrapped in an array, followed by an end marker holding the text's hash.

    Spark's parsers stop after the first value, so trailing content would otherwise go undetected.
    """
    text = F.col("_text")

    def parse_with_marker(json_text: Column) -> Column:
        wrapped = F.concat(
            F.lit("["), json_text, F.lit(",["), F.xxhash64(text), F.lit("]]")
        )
        return F.from_json(
            wrapped, f"array<{_PARSE_SCHEMAS[kind]}>", _STRICT_JSON_OPTIONS
        )

    may_lose_precision = (
        text.rlike(_LOSSY_NUMBER_PATTERN) if exact_numbers else F.lit(False)
    )
    may_need_fallback = may_lose_precision | (F.octet_length(text) > _MAX_NUMBER_LENGTH)
    direct_parse = parse_with_marker(F.when(~may_lose_precision, text))
    fallback_parse = parse_with_marker(
        F.when(may_need_fallback, _limit_nesting_depth(_normalize_tokens(text)))
    )
    return F.when(
        text.rlike(_JSON_START_PATTERNS[kind]), F.coalesce(direct_parse, fallback_parse)
    )


def _normalize_tokens(text: Column) -> Column:
    """Canonicalize numbers that could lose precision and replace oversized keys with hashes."""

    def normalize_token(token: Column) -> Column:
        is_long_key = token.endswith(":") & (F.octet_length(token) > _MAX_KEY_BYTES)
        key = _parse_json_value(F.left(token, F.length(token) - 1))
        return (
            F.when(
                token.startswith('"') & is_long_key,
                F.concat(_hash_placeholder(key), F.lit(":")),
            )
            .when(
                token.rlike(_NUMBER_PATTERN) & token.rlike(_LOSSY_NUMBER_PATTERN),
                _canonicalize_number(token),
            )
            .otherwise(token)
        )

    token_pattern = (
        rf'(?s){_JSON_STRING_PATTERN}(?:[ \t\r\n]*+:)?|[-\d][-+.\deE]*+|[^-"\d]++|.+'
    )
    tokens = F.regexp_extract_all(text, F.lit(token_pattern), 0)
    # An invalid key hashes to null. Substituting "?" keeps the JSON invalid.
    return F.array_join(F.transform(tokens, normalize_token), "", null_replacement="?")


def _canonicalize_number(token: Column) -> Column:
    """Format a number as a canonical decimal, or a placeholder if a variant would lose precision."""
    sign, integer_part, fraction, exponent_text = (
        F.regexp_extract(token, _NUMBER_PATTERN, n) for n in range(1, 5)
    )
    raw_digits = F.concat(integer_part, fraction)
    trailing_zeros = F.length(raw_digits) - F.length(F.rtrim(raw_digits, F.lit("0")))
    exponent = (
        F.when(exponent_text == "", "0")
        .otherwise(exponent_text)
        .try_cast("decimal(30)")
    )
    parts = F.struct(
        F.btrim(raw_digits, F.lit("0")).alias("digits"),
        (exponent + trailing_zeros - F.length(fraction)).alias("power"),
    )

    def format_number(number: Column) -> Column:
        digits = number["digits"]
        power = number["power"]
        num_digits = F.length(number["digits"])
        scale = -power.cast("int")
        padded = F.lpad(digits, F.greatest(num_digits, scale + 1), "0")
        decimal = F.overlay(padded, F.lit("."), F.length(padded) - scale + 1, 0)
        scientific = F.coalesce(F.concat(sign, digits, F.lit("e"), power), token)
        exceeds_precision = (
            F.greatest(num_digits, num_digits + power, -power) > _MAX_DECIMAL_PRECISION
        )
        placeholder = F.concat(
            F.lit(json.dumps(_NUMBER_SENTINEL)[:-1]), scientific, F.lit('"')
        )
        return (
            F.when(digits == "", "0")
            .when(power.isNull() | exceeds_precision, placeholder)
            .when(power < 0, F.concat(sign, decimal))
            .otherwise(F.concat(sign, digits, F.repeat(F.lit("0"), -scale)))
        )

    return _evaluate_once(parts, format_number)


def _limit_nesting_depth(text: Column) -> Column:
    """Replace arrays and objects beyond the depth limit with hashes; return null if one is invalid.

    The text is split into a stack of layers, each at most ``_MAX_DEPTH`` levels deep. When a layer
    closes, it is parsed and its fingerprint is appended to the parent layer. Text is copied only
    at brackets that open or close a layer.
    """

    def build_state(
        offset: Column, depth: Column, copied_offset: Column, layers: Column
    ) -> Column:
        fields = {
            "at": offset,
            "depth": depth,
            "copied": copied_offset,
            "layers": layers,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def collapse_layers(data: Column) -> Column:
        def get_layer_text(state: Column, end_offset: Column) -> Column:
            pending_bytes = data.substr(
                state["copied"] + 1, end_offset - state["copied"]
            )
            return F.concat(state["layers"][0], pending_bytes.cast("string"))

        def update_state(state: Column, chunk: Column) -> Column:
            offset = state["at"] + F.octet_length(chunk)
            layers = state["layers"]
            is_opening = chunk.endswith("[") | chunk.endswith("{")
            depth = state["depth"] + F.when(is_opening, 1).otherwise(-1)
            outer_depth = F.least(depth, state["depth"])
            layers_on_open = F.array(F.lit(""), get_layer_text(state, offset - 1))
            layers_on_close = F.array(
                F.concat(
                    F.get(layers, 1),
                    _hash_placeholder(_parse_json_value(get_layer_text(state, offset))),
                )
            )

            def replace_top_layers(
                copied_offset: Column, top_layers: Column, num_replaced: int
            ) -> Column:
                outer_layers = F.slice(layers, num_replaced + 1, F.size(layers))
                return build_state(
                    offset, depth, copied_offset, F.concat(top_layers, outer_layers)
                )

            is_within_layer = (outer_depth <= 0) | (outer_depth % _MAX_DEPTH != 0)
            return (
                F.when(
                    is_within_layer, build_state(offset, depth, state["copied"], layers)
                )
                .when(is_opening, replace_top_layers(offset - 1, layers_on_open, 1))
                .otherwise(replace_top_layers(offset, layers_on_close, 2))
            )

        def finish(state: Column) -> Column:
            return F.when(state["depth"] == 0, get_layer_text(state, F.length(data)))

        chunk_pattern = rf'\G(?:{_JSON_STRING_PATTERN}|[^"\[\]{{}}]++)*+[\[\]{{}}]'
        chunks = F.regexp_extract_all(data.cast("string"), F.lit(chunk_pattern), 0)
        initial_state = build_state(
            F.lit(0), F.lit(0), F.lit(0), F.lit([""]).cast("array<string>")
        )
        return F.aggregate(chunks, initial_state, update_state, finish)

    return _evaluate_once(text.cast("binary"), collapse_layers)


def _parse_json_value(text: Column) -> Column:
    return F.get(
        F.from_json(
            F.concat(F.lit("["), text, F.lit("]")),
            "array<variant>",
            _STRICT_JSON_OPTIONS,
        ),
        0,
    )


def _hash_placeholder(value: Column) -> Column:
    return F.concat(F.lit('"sha256:'), fingerprint(value), F.lit('"'))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), func)[0]
