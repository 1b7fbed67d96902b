"""Array and map helpers that handle null arrays, empty arrays and duplicate keys."""

from vulnsift.functions.sql import let, literal


def find_by_field(structs: str, field: str, value: str) -> str:
    """Return the first struct in an array whose ``field`` equals ``value``, or null if none matches."""
    return (
        f"get({structs}, int(array_position({structs}.{field}, {literal(value)})) - 1)"
    )


def explode_once(array_expr: str) -> str:
    """Explode an expensive array expression, evaluating it only once.

    Catalyst adds an empty-array filter below a plain ``explode`` of a column, which evaluates the array twice more.
    """
    return f"explode(coalesce({array_expr}, array()))"


def map_from_entries_keep_last(entries: str) -> str:
    """Build a map from an array of ``(key, value)`` structs, keeping the last value for duplicate keys.

    Sorting makes duplicates adjacent, so deduplication is O(n log n) rather than O(n^2).
    """
    sorted_keys = "sort_array(transform(entries, (entry, i) -> named_struct('key', entry.key, 'position', i)))"
    last_per_key = (
        "filter(sorted, (item, i) -> NOT item.key <=> get(sorted, i + 1).key)"
    )
    deduplicated = let(
        "sorted",
        sorted_keys,
        f"transform({last_per_key}, item -> entries[item.position])",
    )
    has_duplicates = "size(array_distinct(entries.key)) < size(entries)"
    return f"map_from_entries({let('entries', entries, f'IF({has_duplicates}, {deduplicated}, entries)')})"
