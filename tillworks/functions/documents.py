"""Strict JSON parsing, where a value that doesn't match the schema becomes null without affecting other fields.

Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped in an array and
followed by a random sentinel token, which is the second element only if the input is exactly one JSON value.
Parsing and unwrapping are separate steps because a single expression would parse the input twice.
"""

from uuid import uuid4

_TOKEN = uuid4().hex[:16]
_STANDARD_JSON_ONLY = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_envelope(json_text: str) -> str:
    """Wrap a JSON string in an array with the sentinel token and parse it as a variant."""
    return f"""try_parse_json(concat('[', {json_text}, ',"{_TOKEN}"]'))"""


def unwrap_json_envelope(envelope: str, json_text: str, schema: str) -> str:
    """Extract the value from the parsed envelope of ``json_text`` as ``schema``; null for malformed JSON."""
    return f"""CASE
        WHEN try_variant_get({envelope}, '$[1]', 'STRING') = '{_TOKEN}'
        THEN try_variant_get({envelope}, '$[0]', '{schema}')
        WHEN json_array_length(concat('[', {json_text}, ']')) = 1 THEN {_parse_with_duplicate_keys(json_text, schema)} END"""


def _parse_with_duplicate_keys(json_text: str, schema: str) -> str:
    """Parse JSON with duplicate keys, keeping each key's last value. JSON allows duplicates; variants reject them."""
    envelope = f"""concat('{{"body":', {json_text}, ',"complete":true}}')"""
    is_complete = (
        f"from_json({envelope}, 'complete BOOLEAN', {_STANDARD_JSON_ONLY}).complete"
    )
    return f"IF({is_complete}, from_json({envelope}, 'body {schema}', {_STANDARD_JSON_ONLY}).body, NULL)"
