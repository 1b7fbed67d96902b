"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date

# The dollar sign is escaped because Spark substitutes ${...} in SQL text.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: object) -> str:
    """Render a Python value as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"{value!r}D"
        case date():
            return f"DATE'{value.isoformat()}'"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
        case dict():
            return f"map({', '.join(literal(part) for entry in value.items() for part in entry)})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(value: str, allowed_values: Iterable[object]) -> str:
    """Build an IN predicate over constants, or ``false`` if there are none."""
    in_list = ", ".join(map(literal, allowed_values))
    return f"{value} IN ({in_list})" if in_list else "false"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` contains a match for the Java regular expression."""
    return f"regexp_like({text}, {literal(pattern)})"


def lookup(key: str, mapping: Mapping) -> str:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return f"element_at({literal(dict(mapping))}, {key})" if mapping else "NULL"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``. The value is evaluated once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def inline_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that emits one row per struct and one column per field."""
    return f"inline(array({', '.join(structs)}))"


def to_flag(value: str) -> str:
    """Return 1 if ``value`` is 1 or true, and 0 for anything else, including null."""
    return f"IF(try_cast({value} AS DOUBLE) = 1, 1, 0)"
