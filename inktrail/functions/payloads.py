"""Extract fields from stored JSON records.

A *payload* is a struct with one variant per requested top-level key. Other keys are validated but
skipped, which is much cheaper than deserializing them and works at any size and nesting depth.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from inktrail.functions.text import parse_integer

# JSON paths that clients use for each field, in priority order. Dots denote nested fields.
TITLE_PATHS = ("document.title", "title")
OWNER_PATHS = ("document.owner_user_id", "owner_user_id", "ownerUserId")
COMMENT_PATHS = ("comment.text", "comment_text")
RECIPIENT_PATHS = ("shared_with_user_id", "sharedWithUserId")
CHARS_DELTA_PATHS = ("edit.chars_delta", "edit_chars_delta")

DETAIL_PATHS = (*COMMENT_PATHS, *RECIPIENT_PATHS, *CHARS_DELTA_PATHS)
METADATA_PATHS = (*TITLE_PATHS, *OWNER_PATHS)

# Supported payload field types, each mapped to a regex for the variant types it accepts.
FIELD_TYPES = {
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}

# Maps Spark types to JSON type names. Unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

_NO_LIMIT = str(2**31 - 1)
_UNLIMITED_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
}
# Spark builds variants recursively, so values in deeper records are parsed as strings instead.
_VARIANT_JSON_OPTIONS = _UNLIMITED_JSON_OPTIONS | {"maxNestingDepth": "300"}

# Spark rejects longer keys and rounds integers with more digits.
_MAX_KEY_LENGTH = 50_000
_MAX_DECIMAL_PRECISION = 38

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def _blank_long_keys(text: Column) -> Column:
    """Replace oversized JSON keys with empty strings.

    The regex resumes at the end of the previous match and consumes whole string literals, so a
    match never starts inside a string.
    """
    short_string = rf'"(?:[^"\\]|\\.){{0,{_MAX_KEY_LENGTH // 4}}}+"'
    long_key = rf'\G((?:[^"]++|{short_string}|{_JSON_STRING_PATTERN}(?!\s*+:))*+){_JSON_STRING_PATTERN}'
    blanked = F.regexp_replace(text, long_key, '$1""')
    return F.when(F.octet_length(text) > _MAX_KEY_LENGTH, blanked).otherwise(text)


def _quote_long_integers(text: Column) -> Column:
    """Quote JSON integers that exceed Spark's maximum decimal precision."""
    other_number = (
        rf"-?\d{{1,{_MAX_DECIMAL_PRECISION}}}+(?![\d.eE])|-?\d++[.eE][-+\deE]++"
    )
    long_integer = (
        rf'\G((?:[^-"\d]++|{_JSON_STRING_PATTERN}|{other_number})*+)(-?[1-9]\d++)'
    )
    quoted = F.regexp_replace(text, long_integer, '$1"$2"')
    return F.when(
        text.rlike(rf":\s*+-?\d{{{_MAX_DECIMAL_PRECISION + 1}}}"), quoted
    ).otherwise(text)


def _parse_object(text: Column, schema: str, options: dict[str, str]) -> Column:
    """Parse a single JSON object into a map or a struct with a `_seal` field, else return null.

    Spark ignores trailing content after the first JSON value. To detect it, the text is wrapped in
    an array with a `_seal` sentinel, which is only the second element if the text ended cleanly.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), _blank_long_keys(text), F.lit(',{"_seal":'), sentinel, F.lit("}]")
    )
    parsed = F.from_json(wrapped, f"array<{schema}>", options)
    return _evaluate_once(
        (
            parsed.try_cast("array<map<string, variant>>")
            if schema == "variant"
            else parsed
        ),
        lambda arr: F.when(
            F.get(arr, 1)["_seal"].try_cast("string") == sentinel, F.get(arr, 0)
        ),
    )


def _text_to_variant(value: Column) -> Column:
    """Convert a string to a variant, inferring the type of boolean and integer literals."""
    is_literal = value.rlike(r"\A(true|false|0|-?[1-9]\d{0,18})\z")
    return F.when(is_literal, F.try_parse_json(value)).otherwise(value.cast("variant"))


def parse_fields(text: Column, paths: Sequence[str]) -> Column:
    """Parse a payload pruned to `paths`. Return null unless `text` is exactly one JSON object."""
    field_tree: dict[str, dict] = {"_seal": {}}
    for path in paths:
        reduce(lambda node, key: node.setdefault(key, {}), path.split("."), field_tree)

    def build_string_schema(node: dict) -> str:
        fields = ", ".join(
            f"`{key}`: {build_string_schema(child)}" for key, child in node.items()
        )
        return f"struct<{fields}>" if node else "string"

    def to_variants(parsed: Column, node: dict) -> Column:
        values = [
            (
                F.to_variant_object(to_variants(parsed[key], child))
                if child
                else _text_to_variant(parsed[key])
            )
            for key, child in node.items()
        ]
        return F.when(
            parsed.isNotNull(), F.struct(*[v.alias(k) for v, k in zip(values, node)])
        )

    def parse(json_text: Column) -> Column:
        fields = ", ".join(f"`{key}`: variant" for key in field_tree)
        variants = _parse_object(json_text, f"struct<{fields}>", _VARIANT_JSON_OPTIONS)
        fallback = _parse_object(
            json_text, build_string_schema(field_tree), _UNLIMITED_JSON_OPTIONS
        )
        return F.coalesce(
            variants,
            _evaluate_once(fallback, lambda parsed: to_variants(parsed, field_tree)),
        )

    return _evaluate_once(_quote_long_integers(text), parse)


def get_key_types(text: Column) -> Column:
    """Return each top-level key with the JSON type of its last value, or null for non-objects."""

    def infer_json_type(_: Column, value: Column) -> Column:
        return (
            F.when(value.isNull(), "null")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.rlike(r"\A-?\d+(\.\d+(E-?\d+)?)?\z"), "number")
            .otherwise(_get_json_type(_text_to_variant(value)))
        )

    def deduplicate_keys(entries: Column) -> Column:
        keys = F.reverse(entries["key"])
        return F.filter(
            entries, lambda e, i: F.array_position(keys, e["key"]) + i == F.size(keys)
        )

    variants = _parse_object(text, "variant", _VARIANT_JSON_OPTIONS)
    fallback = _parse_object(text, "map<string, string>", _UNLIMITED_JSON_OPTIONS)
    return F.coalesce(
        F.map_entries(
            F.transform_values(variants, lambda _, value: _get_json_type(value))
        ),
        _evaluate_once(
            F.map_entries(F.transform_values(fallback, infer_json_type)),
            deduplicate_keys,
        ),
    )


def _get_json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.coalesce(
        type_map[F.substring_index(F.schema_of_variant(value), "<", 1)], F.lit("number")
    )


def _extract_value(payload: Column, path: str, data_type: str) -> Column:
    key, dot, subpath = path.partition(".")
    return F.try_variant_get(payload[key], f"${dot}{subpath}", data_type)


def extract_as_text(payload: Column, path: str) -> Column:
    """Return the value at `path` cast to a string, or null if it is missing or null."""
    return _extract_value(payload, path, "string")


def extract_typed_value(payload: Column, path: str, data_type: str) -> Column:
    """Return the value at `path` if it matches `data_type`, otherwise null.

    `data_type` must be a key of `FIELD_TYPES`. Values of other types are not coerced.
    """
    source_type = F.schema_of_variant(_extract_value(payload, path, "variant"))
    return F.when(
        source_type.rlike(FIELD_TYPES[data_type]),
        _extract_value(payload, path, data_type),
    )


def extract_string(payload: Column, key: str) -> Column:
    """Return the value at `key` if it is a JSON string, otherwise null."""
    return extract_typed_value(payload, key, "string")


def is_false_at(payload: Column, key: str) -> Column:
    """Check if the value at `key` is the JSON boolean false (not the string "false" or 0)."""
    return ~extract_typed_value(payload, key, "boolean")


def _coalesce_paths(payload: Column, paths: Sequence[str]) -> Column:
    return F.coalesce(*[extract_as_text(payload, path) for path in paths])


def _coalesce_paths_as_integer(payload: Column, paths: Sequence[str]) -> Column:
    """Parse the first non-null value as an integer. `5.0` yields null, although it casts to "5"."""
    candidates = [
        F.when(
            F.schema_of_variant(_extract_value(payload, path, "variant")).startswith(
                "DECIMAL"
            ),
            "",
        ).otherwise(extract_as_text(payload, path))
        for path in paths
    ]
    return parse_integer(F.coalesce(*candidates))


def extract_details(payload: Column) -> dict[str, Column]:
    """Extract the untrimmed comment, share recipient and edit size, regardless of event type."""
    return {
        "comment_text": _coalesce_paths(payload, COMMENT_PATHS),
        "shared_with_user_id": _coalesce_paths(payload, RECIPIENT_PATHS),
        "edit_chars_delta": _coalesce_paths_as_integer(payload, CHARS_DELTA_PATHS),
    }


def extract_metadata(payload: Column) -> dict[str, Column]:
    """Extract the untrimmed document title and owner from an event payload."""
    return {
        "title": _coalesce_paths(payload, TITLE_PATHS),
        "owner_user_id": _coalesce_paths(payload, OWNER_PATHS),
    }
