"""Strict parsing and lossless rewriting of JSON with no fixed schema.

Keys are case-sensitive, and duplicate keys resolve to the last value. Spark's parsers stop after
the first value and ignore trailing content. Where that matters, the input is wrapped so that the
parser reaches a sentinel only if there is no trailing content, still in a single pass.
"""

import secrets

from latchlog.functions.sql import literal

KEEP_NULLS_OPTION = "'ignoreNullFields', 'false'"

# Randomized, like a MIME multipart boundary, to avoid collisions with record content.
SENTINEL = f"_{secrets.token_hex(8)}"

_STRICT_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_CORRUPT_RECORD_OPTIONS = (
    f"map({_STRICT_OPTIONS}, 'columnNameOfCorruptRecord', '_broken')"
)

# Skips string literals and punctuation to match the next number.
_UP_TO_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Skips plain text and valid escapes to match the next unpaired surrogate escape.
_UP_TO_LONE_SURROGATE = (
    r"(?i)\G((?:[^\\]++|\\ud[89ab]\w\w\\ud[c-f]\w\w|\\(?!ud[89a-f]).)*+)\\u"
)


def leading_object(text: str, fields: str) -> tuple[str, str]:
    """Parse the JSON object at the start of ``text`` into a struct, or null if there is none.

    Returns two expressions: one that parses the text, to be aliased as ``_parsed``, and one that
    extracts the struct from that column. Separating the steps ensures each input is parsed once.
    """
    schema = ", ".join(filter(None, [fields, "_broken string"]))
    parse_expr = f"from_json({text}, {literal(schema)}, {_CORRUPT_RECORD_OPTIONS})"
    return parse_expr, "if(_parsed._broken IS NULL, _parsed, NULL)"


def whole_object(text: str, fields: str | None) -> tuple[str, str]:
    """Parse like ``leading_object``, but require ``text`` to be exactly one JSON object.

    If ``fields`` is None, all members are parsed into a map of variants.
    """
    item_type = "map<string, variant>"
    if fields is not None:
        item_type = f"struct<{', '.join(filter(None, [fields, f'{SENTINEL} string']))}>"
    wrapped = f"""concat('{{"{SENTINEL}":[', {text}, ',{{"{SENTINEL}":""}}]}}')"""
    schema = f"{SENTINEL} array<{item_type}>, _broken string"
    items = f"_parsed.{SENTINEL}"
    is_single_object = (
        f"_parsed._broken IS NULL AND get({items}, 1)['{SENTINEL}'] IS NOT NULL"
    )
    parse_expr = f"from_json({wrapped}, {literal(schema)}, {_CORRUPT_RECORD_OPTIONS})"
    return parse_expr, f"if({is_single_object}, get({items}, 0), NULL)"


def is_valid_json(text: str) -> str:
    """Check whether ``text`` is exactly one JSON value of any type."""
    parse_expr = f"""try_parse_json(concat('[', {text}, ',"{SENTINEL}"]'))"""
    return f"(try_variant_get({parse_expr}, '$[1]', 'string') <=> '{SENTINEL}')"


def get_member(text: str, key: str) -> str:
    """Extract a member of a valid JSON object as a variant, or SQL null if the key is missing."""
    return f"from_json({text}, '`{key}` variant', map({_STRICT_OPTIONS})).`{key}`"


def get_member_json(text: str, key: str) -> str:
    """Extract a non-string member as compact JSON, preserving numeric precision."""
    escaped = f"from_json({_escape_lossy_values(text)}, '`{key}` string', map({_STRICT_OPTIONS})).`{key}`"
    # A scalar number is returned without the quotes that unescaping needs, so strip its sentinel.
    return f"replace({_unescape_lossy_values(escaped)}, '{SENTINEL}')"


def type_name(variant_type: str) -> str:
    """Map a ``schema_of_variant`` base type (the part before any '<') to its JSON type name."""
    return f"""CASE {variant_type}
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""


def elements(array: str) -> str:
    """Return the elements of a valid JSON array, each serialized as JSON."""
    variants = f"from_json({_escape_lossy_values(array)}, 'array<variant>')"
    return f"transform({variants}, element -> {_unescape_lossy_values('to_json(element)')})"


def append_members(text: str, new_members: str) -> str:
    """Insert the members of the JSON object ``new_members`` before the last byte of ``text``."""
    unclosed = f"string(substring(binary({text}), 1, octet_length({text}) - 1))"
    return f"concat({unclosed}, ',', string(substring(binary({new_members}), 2)))"


def merge_objects(text: str, updates: str) -> str:
    """Merge ``updates`` over the leading object of ``text``, as one-line JSON with unique keys."""
    base_map, update_map = (
        f"from_json({obj}, 'map<string, variant>')"
        for obj in (_escape_lossy_values(text), updates)
    )
    return _unescape_lossy_values(f"to_json(map_concat({base_map}, {update_map}))")


def _escape_lossy_values(text: str) -> str:
    """Escape values that a variant would corrupt: high-precision numbers and lone surrogates."""
    escaped = (
        f"regexp_replace({text}, {literal(_UP_TO_LONE_SURROGATE)}, '$1{SENTINEL}u')"
    )
    return (
        f"""regexp_replace({escaped}, {literal(_UP_TO_NUMBER)}, '$1"{SENTINEL}$2"')"""
    )


def _unescape_lossy_values(text: str) -> str:
    surrogates_restored = rf"replace({text}, '{SENTINEL}u', '\\u')"
    return f"""regexp_replace({surrogates_restored}, '"{SENTINEL}([^"]*)"', '$1')"""
