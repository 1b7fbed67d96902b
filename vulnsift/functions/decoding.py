"""Strict base64 and JSON decoding that runs entirely in the JVM.

Spark's JSON parser stops after the first value, so it accepts trailing text. To detect this, the input is wrapped as
``{"values": [<text>], "seal": <hash of the text>}``, where ``seal`` acts as a checksum. Parsing yields a matching
checksum and a single-element array only if the input is exactly one JSON value.
"""

from vulnsift.functions.sql import let, literal, struct

_UNLIMITED = str(2**31 - 1)
_RFC_8259 = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "columnNameOfCorruptRecord": "trouble",
}
# Building a VARIANT is recursive and converts every number, so only lift these limits for schemas without VARIANT.
_UNLIMITED_PARSER_OPTIONS = {"maxNestingDepth": _UNLIMITED, "maxNumLen": _UNLIMITED}

# The parser rejects keys longer than 50,000 UTF-16 code units, and that limit is not configurable.
MAX_KEY_LENGTH = 25_000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_KEY_TRUNCATION_PATTERN = rf'("{_CHARACTER}{{0,{MAX_KEY_LENGTH}}}+)(?:{_CHARACTER}*+(?="\s*:)|({_CHARACTER}*+))("?)'


def remove_whitespace(text: str) -> str:
    """Remove all ASCII whitespace from ``text``."""
    return rf"regexp_replace({text}, '\\s+', '')"


def decode_base64(text: str) -> str:
    """Decode standard, padded base64 without whitespace to bytes. Any other input returns null."""
    return f"IF(octet_length({text}) % 4 = 0, try_to_binary({text}, 'base64'), NULL)"


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return f"try_validate_utf8(CAST({content} AS STRING))"


def _truncate_keys(text: str) -> str:
    """Truncate oversized JSON keys without changing whether the text is valid JSON."""
    truncated = f"regexp_replace({text}, {literal(_KEY_TRUNCATION_PATTERN)}, {literal('$1$2$3')})"
    return f"IF(octet_length({text}) > {2 * MAX_KEY_LENGTH}, {truncated}, {text})"


def with_empty_strings(text: str) -> str:
    """Empty every string in valid JSON, so that stringified JSON is not mistaken for an object or array."""
    return f"""regexp_replace({text}, {literal(f'"{_CHARACTER}*+"')}, '""')"""


def _parse_with_checksum(text: str, schema: str) -> str:
    wrapped = f"""concat('{{"values":[', {text}, '],"seal":', xxhash64({text}), '}}')"""
    options = literal(
        _RFC_8259 | ({} if "VARIANT" in schema else _UNLIMITED_PARSER_OPTIONS)
    )
    return f"from_json({wrapped}, {literal(f'values ARRAY<{schema}>, seal BIGINT, trouble STRING')}, {options})"


def _is_clean_parse(parsed: str, text: str) -> str:
    return f"({parsed}.trouble IS NULL AND {parsed}.seal <=> xxhash64({text}) AND size({parsed}.values) <=> 1)"


def _has_valid_syntax(text: str) -> str:
    """Check that the text is a single JSON value by skipping it as both an array element and an object value.

    Skipping validates syntax at any depth, whereas reading a value as a string fails beyond 1,000 nesting levels.
    """
    wrapped = f"""concat('{{"a":[', {text}, '],"b":{{"c":', {text}, '}},"seal":', xxhash64({text}), '}}')"""
    parsed = f"from_json({wrapped}, 'seal BIGINT, trouble STRING', {literal(_RFC_8259 | _UNLIMITED_PARSER_OPTIONS)})"
    return let(
        "skipped",
        parsed,
        f"skipped.trouble IS NULL AND skipped.seal <=> xxhash64({text})",
    )


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one JSON value (RFC 8259). Null input returns false."""
    return let("short", _truncate_keys(text), _has_valid_syntax("short"))


def transform_json(
    text: str, schema: str, result_expr: str = "value", default: str = "NULL"
) -> str:
    """Parse ``text`` as exactly one JSON value, bind it to ``value`` and evaluate ``result_expr``.

    Returns ``default`` if the JSON is invalid or the result is null. Most inputs match the schema and are parsed once.
    The rest are reparsed to distinguish syntax errors from type mismatches; a mismatched value becomes null without
    affecting other fields. See `frames.allow_duplicate_json_keys`.
    If nesting is too deep or a number too long for a VARIANT, the VARIANT fields are read as strings.
    """
    as_strings = f"CAST(get({_parse_with_checksum('short', schema.replace('VARIANT', 'STRING'))}.values, 0) AS {schema})"
    lenient_parse = f"coalesce(try_variant_get(try_parse_json(short), '$', {literal(schema)}), {as_strings})"
    fallback = let(
        "short",
        _truncate_keys(text),
        f"IF({_has_valid_syntax('short')}, array({lenient_parse}), NULL)",
    )
    values = f"IF({_is_clean_parse('typed', text)}, typed.values, {fallback})"
    transformed = f"transform({let('typed', _parse_with_checksum(text, schema), values)}, value -> {result_expr})[0]"
    return f"coalesce({transformed}, {default})"


def file_status(content: str) -> str:
    """Classify the bytes of a JSON file as ``valid``, ``bad_utf8`` or ``bad_json``."""
    status = f"CASE WHEN text IS NULL THEN 'bad_utf8' WHEN {is_json('text')} THEN 'valid' ELSE 'bad_json' END"
    return let("text", decode_utf8(content), status)


def parse_json_file(content: str, schema: str, result_expr: str = "value") -> str:
    """Parse a file once into a struct of its `file_status` and ``value``, the `transform_json` result if valid."""
    valid_result = struct(file_status="'valid'", value=result_expr)
    invalid_result = struct(
        file_status="IF(text IS NULL, 'bad_utf8', 'bad_json')", value="NULL"
    )
    return let(
        "text",
        decode_utf8(content),
        transform_json("text", schema, valid_result, invalid_result),
    )


def json_string(variant: str) -> str:
    """Extract a JSON string from a VARIANT, or return null for any other JSON type."""
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS STRING), NULL)"
    )
