"""Composable decoding steps for downloaded payloads: base64, then UTF-8, then JSON.

Every function builds a result struct with the download's error code (``problem``), the extracted ``cve_ids`` and the
numbers of any malformed lines (``broken_lines``). Each step takes the result expression of the remaining steps as
``next_step``, and returns its own error instead if decoding fails.
"""

from vulnsift.functions.decoding import (
    decode_base64,
    transform_json,
    decode_utf8,
    remove_whitespace,
)
from vulnsift.functions.sql import let, struct


def error_result(error_code: str) -> str:
    """Build the result struct for a download with no usable content."""
    return struct(problem=error_code, cve_ids="NULL", broken_lines="NULL")


def parsed_result(
    cve_ids: str, is_sound: str, malformed_lines: str = "CAST(NULL AS ARRAY<INT>)"
) -> str:
    """Build the result struct for a download whose JSON was fully or partially parsed."""
    return struct(
        problem=f"IF({is_sound}, NULL, 'bad_json')",
        cve_ids=cve_ids,
        broken_lines=malformed_lines,
    )


def _decode_step(name: str, value: str, error_if_null: str, next_step: str) -> str:
    return let(
        name, value, f"IF({name} IS NULL, {error_result(error_if_null)}, {next_step})"
    )


def from_base64(content: str, next_step: str) -> str:
    """Decode base64-encoded UTF-8, ignoring whitespace and line breaks, and bind it to ``text`` in ``next_step``."""
    decoded_result = _decode_step(
        "payload",
        decode_base64("packed"),
        "'bad_base64'",
        from_utf8("payload", next_step),
    )
    empty_result = error_result("'no_content'")
    return let(
        "packed",
        remove_whitespace(content),
        f"IF(packed != '', {decoded_result}, {empty_result})",
    )


def from_utf8(payload: str, next_step: str) -> str:
    """Decode UTF-8 bytes and bind the string to ``text`` in ``next_step``."""
    return _decode_step("text", decode_utf8(payload), "'bad_utf8'", next_step)


def from_document(schema: str, cve_ids: str) -> str:
    """Parse ``text`` as a single JSON document with the given schema and bind it to ``value`` in ``cve_ids``."""
    return transform_json(
        "text",
        schema,
        parsed_result(cve_ids, is_sound="value IS NOT NULL"),
        error_result("'bad_json'"),
    )
