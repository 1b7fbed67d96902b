"""Features for the PII classifier: small integers that describe a candidate's format and context."""

from vulnsift.functions.sql import let, literal, matches
from vulnsift.llm.pii.generators import (
    GENERATORS,
    extract_digits,
    has_only_octets,
    passes_luhn,
)

# Context keywords that typically precede PII, and those that precede non-PII codes and numbers.
PII_CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "login from", "server"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "build",
    "ref",
    "id",
    "sku",
    "tracking",
    "total",
)

MAX_VALUE = 63


def _count_matches(pattern: str) -> str:
    return f"regexp_count(one.value, {literal(pattern)})"


def _has_preceding_cue(cues: tuple[str, ...]) -> str:
    return matches(
        "one.before",
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})[^0-9]{{0,16}}$",
    )


FEATURES = {
    **{
        f"generator_{index}": f"one.generator = {index}"
        for index in range(len(GENERATORS))
    },
    "length": "length(one.value)",
    "n_digits": "length(digits)",
    "first_digit": "ascii(concat(digits, ':')) - ascii('0')",
    "n_numbers": _count_matches("[0-9]+"),
    "first_number_length": "length(regexp_extract(one.value, '[0-9]+', 0))",
    "last_number_length": "length(regexp_extract(reverse(one.value), '[0-9]+', 0))",
    "n_dots": _count_matches("[.]"),
    "n_dashes": _count_matches("[-/]"),
    "n_blanks": _count_matches(" "),
    "n_colons": _count_matches(":"),
    "n_brackets": _count_matches(r"[\[({]"),
    "has_double_colon": "contains(one.value, '::')",
    "has_spelled_dot": matches("one.value", r"(?i)[ \[({]dot[ \])}]"),
    "has_common_domain": matches(
        "one.value", r"(?i)[^a-z](?:com|org|net|edu|gov|io|de|fr|es|uk)$"
    ),
    "has_date": matches(
        "one.value",
        r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b",
    ),
    "passes_luhn": f"IF(length(digits) BETWEEN 13 AND 19, {passes_luhn('digits')}, false)",
    "has_only_octets": has_only_octets("one.value"),
    "joined_before": matches("one.before", r"[\p{L}\p{N}][._/:-]?\z"),
    "joined_after": matches("one.after", r"^[._/:-]?[\p{L}\p{N}]"),
    "number_before": matches("one.before", r"[0-9+][ ().-]{0,2}\z"),
    "number_after": matches("one.after", r"^[ ().-]{0,2}[0-9]"),
    "personal_cue": " OR ".join(
        f"one.kind = '{kind}' AND {_has_preceding_cue(cues)}"
        for kind, cues in PII_CUES.items()
    ),
    "harmless_cue": _has_preceding_cue(NON_PII_CUES),
}


def feature_array() -> str:
    """Build SQL for the `FEATURES` vector of the candidate ``one``, with each value from 0 to `MAX_VALUE`."""
    values = ", ".join(
        f"least(int({feature}), {MAX_VALUE})" for feature in FEATURES.values()
    )
    return let("digits", extract_digits("one.value"), f"array({values})")
