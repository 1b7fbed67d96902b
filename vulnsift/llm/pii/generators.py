"""Regex patterns that generate PII candidates, and validation rules that confirm some without the classifier.

Every pattern runs in linear time and constant stack space on any input: unbounded quantifiers are possessive, and a
match may start only at the beginning of a run of its characters.
"""

from collections.abc import Callable
from typing import NamedTuple

from vulnsift.functions.sql import let, literal, matches, struct
from vulnsift.llm.spans import exclusive_scan, slice_utf32, to_utf32

KINDS = ("email", "ip", "card", "phone")
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12


def extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def passes_luhn(digits: str) -> str:
    """Build a SQL predicate that checks the Luhn checksum of a non-empty digit string."""
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
    terms = f"transform(split(reverse({digits}), ''), (one, n) -> IF(n % 2 = 0, int(one), {doubled}[int(one)]))"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"


def has_only_octets(value: str) -> str:
    """Build a SQL predicate that checks that every number in the value is at most 255."""
    return f"forall(regexp_extract_all({value}, '[0-9]+', 0), part -> (try_cast(part AS INT) <= 255) IS TRUE)"


def _is_card_number(value: str) -> str:
    return let(
        "digits",
        extract_digits(value),
        f"IF(length(digits) BETWEEN 16 AND 19, {passes_luhn('digits')}, false)",
    )


def _is_phone_number(value: str) -> str:
    return f"length({extract_digits(value)}) BETWEEN 8 AND 15"


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost, non-overlapping matches of a pattern.

    Attributes:
        gate: A cheap SQL prefilter that is true for every text containing a match.
        rule: Builds a SQL predicate that confirms a matched value as PII regardless of context.
    """

    kind: str
    pattern: str
    gate: str
    rule: Callable[[str], str] = lambda value: "false"


_NAME = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_AT = r"(?: ?[\[({](?:at|AT|@)[\])}] ?| (?:at|AT|@) )"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT|\.)[\])}] ?| (?:dot|DOT) )"
_SPELLED_HOST = rf"{_AT}{_LABEL}{{1,63}}+(?:{_DOT}{_LABEL}{{1,63}}+){{1,6}}+"

GENERATORS = (
    # Standard formats, confirmed by validation rules.
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_NAME})){_NAME}++@{_LABEL}++(?:\.{_LABEL}++)++",
        "has.at",
        lambda value: "true",
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "has.digit", has_only_octets
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", "has.digit", _is_card_number),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "has.digit", _is_phone_number
    ),
    # Obfuscated, national and other formats, which only the classifier can distinguish from non-PII text.
    CandidateGenerator(
        "email", rf"(?<!{_NAME}){_NAME}{{1,64}}+{_SPELLED_HOST}", "has.spelled_host"
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]{0,2}+(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}+){3}(?![0-9])",
        "has.digit",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+",
        "has.colon",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}([ .-]?+)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        "has.digit",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}([ .-]?+)[0-9]{6}\1[0-9]{3,5}+(?![0-9])",
        "has.digit",
    ),
    CandidateGenerator(
        "phone",
        r"[(0-9](?<![0-9+].)[0-9]++(?:(?:\) ?| ?\(|[ ./-])[0-9]++){0,5}+",
        "has.digit",
    ),
)

_PREFILTERS = struct(
    at="contains(text, '@')",
    colon="contains(text, ':')",
    digit=matches("text", "[0-9]"),
    spelled_host=matches(
        "text", rf"[ \[({{](?:at|AT|@)[ \])}}] ?{_LABEL}++{_DOT}{_LABEL}"
    ),
)


def _generate_candidates(generator_index: int, generator: CandidateGenerator) -> str:
    """Build SQL for one generator's candidates in ``text``.

    Spark does not return match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """
    pattern = literal(generator.pattern)
    candidate = struct(
        start="ahead[place] + length(gaps[place])",
        end="ahead[place] + length(gaps[place]) + length(value)",
        kind=literal(generator.kind),
        by_rule=generator.rule("value"),
        generator=str(generator_index),
        value="value",
    )
    offsets = exclusive_scan(
        "transform(found, (value, place) -> length(gaps[place]) + length(value))"
    )
    spans = let("ahead", offsets, f"transform(found, (value, place) -> {candidate})")
    spans = let("gaps", f"split(text, {pattern}, -1)", spans)
    candidates = let(
        "found",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"IF(size(found) > 0, {spans}, array())",
    )
    return f"IF({generator.gate}, {candidates}, array())"


def find_candidates() -> str:
    """Build SQL for all candidates in ``text``, with ``before`` and ``after`` context. Null text has no candidates."""
    candidates = ", ".join(
        _generate_candidates(*indexed_generator)
        for indexed_generator in enumerate(GENERATORS)
    )
    with_context = struct(
        **{
            name: f"one.{name}"
            for name in ("start", "end", "kind", "by_rule", "generator", "value")
        },
        before=slice_utf32(
            "indexed", f"greatest(one.start - {CONTEXT_BEFORE}, 0)", "one.start"
        ),
        after=slice_utf32("indexed", "one.end", f"one.end + {CONTEXT_AFTER}"),
    )
    enriched = let(
        "indexed", to_utf32("text"), f"transform(proposed, one -> {with_context})"
    )
    return let(
        "proposed",
        let("has", _PREFILTERS, f"concat({candidates})"),
        f"IF(size(proposed) > 0, {enriched}, array())",
    )
