"""Locate UTF-8 and JSON syntax errors in input rejected by Spark, whose parser does not report error positions."""

import re
from collections.abc import Iterator

import pyarrow as pa

from vulnsift.tasks.batches import to_record_batches

JSON_ERROR_COLUMNS = "feed STRING, download STRING, line_no BIGINT, column_no BIGINT, reason STRING, message STRING"
_JSON_ERROR_SCHEMA = pa.schema(
    (name, pa.int64() if dtype == "BIGINT" else pa.string())
    for name, dtype in map(str.split, JSON_ERROR_COLUMNS.split(","))
)

# JSON token patterns, as defined in RFC 8259.
_WHITESPACE_RE = re.compile(r"[ \t\n\r]*")
_STRING_PREFIX_RE = re.compile(
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
)
_SCALAR_RE = re.compile(
    r"true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
)
# Tokens are identified by their first character, except that 0 represents any number, true, false or null.
_VALUE_START_TOKENS = '{["0'
_TOKEN_DESCRIPTIONS = {'"': "a string", "0": "a number, true, false or null"}


def _format_expected_tokens(expected_tokens: str) -> str:
    return "expected " + (
        " or ".join(_TOKEN_DESCRIPTIONS.get(token, token) for token in expected_tokens)
        or "nothing more"
    )


def find_first_syntax_error(
    text: str, expected_tokens: str = _VALUE_START_TOKENS
) -> tuple[int, str] | None:
    """Return the position and message of the first syntax error.

    Return None if ``text`` is a single valid JSON value that starts with one of ``expected_tokens``.
    """
    position = 0
    bracket_stack = []
    expects_key = False
    while (position := _WHITESPACE_RE.match(text, position).end()) < len(text):
        scalar_match = _SCALAR_RE.match(text, position)
        token, end = (
            ("0", scalar_match.end())
            if scalar_match
            else (text[position], position + 1)
        )
        if token not in expected_tokens:
            return (
                position,
                f"{_format_expected_tokens(expected_tokens)}, but found {text[position]!a}",
            )
        if token == '"':
            end = _STRING_PREFIX_RE.match(text, position).end() + 1
            if end > len(text):
                return position, "the string is never closed"
            if text[end - 1] != '"':
                return end - 1, (
                    "bad escape"
                    if text[end - 1] == "\\"
                    else "unescaped control character"
                )

        if token in "{[":
            bracket_stack.append("}" if token == "{" else "]")
        if token in "{[,":
            expects_key = bracket_stack[-1] == "}"
            expected_tokens = ('"' if expects_key else _VALUE_START_TOKENS) + (
                "" if token == "," else bracket_stack[-1]
            )
        elif token == ":" or (token == '"' and expects_key):
            expected_tokens = ":" if expects_key else _VALUE_START_TOKENS
            expects_key = False
        else:
            if token in "}]":
                bracket_stack.pop()
            expected_tokens = f",{bracket_stack[-1]}" if bracket_stack else ""
        position = end
    return (
        (position, f"{_format_expected_tokens(expected_tokens)}, but the text ends")
        if expected_tokens
        else None
    )


def _get_line_and_column(prefix: str) -> tuple[int, int]:
    return prefix.count("\n") + 1, len(prefix) - prefix.rfind("\n")


def _iter_json_errors(
    payload: bytes, start_token: str | None, is_json_lines: bool
) -> Iterator[tuple]:
    try:
        text = payload.decode()
    except UnicodeDecodeError as error:
        yield *_get_line_and_column(
            payload[: error.start].decode()
        ), "bad_utf8", error.reason
        return
    if is_json_lines:
        for line_no, line in enumerate(re.split(r"\r?\n", text), 1):
            if line.strip(" \t\r\x0b\x0c") and (
                syntax_error := find_first_syntax_error(line, start_token)
            ):
                yield line_no, syntax_error[0] + 1, "bad_json", syntax_error[1]
    elif syntax_error := find_first_syntax_error(
        text, start_token or _VALUE_START_TOKENS
    ):
        yield *_get_line_and_column(text[: syntax_error[0]]), "bad_json", syntax_error[
            1
        ]


def locate_faults(damaged: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map ``(feed, download, payload, opener, by_line)`` rows to error rows with the `JSON_ERROR_COLUMNS` schema."""
    rows = (
        (row["feed"], row["download"], *error)
        for batch in damaged
        for row in batch.to_pylist()
        for error in _iter_json_errors(row["payload"], row["opener"], row["by_line"])
    )
    return to_record_batches(rows, _JSON_ERROR_SCHEMA)
