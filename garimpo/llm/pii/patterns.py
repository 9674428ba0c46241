"""Strict and candidate PII patterns, and the SQL expressions that match them against a text.

Every pattern runs in linear time: none retries inside a character run it has just rejected.
Repeated groups use possessive quantifiers so that long matches cannot overflow the stack.
"""

from __future__ import annotations

from typing import NamedTuple

from garimpo.functions.sql import literal, format_literals
from garimpo.llm.arrays import let, prefix_scan, total

PII_KINDS = ("email", "ip", "card", "phone", "secret", "taxid", "iban")

# Number of characters on each side of a match used for context features.
_CONTEXT_CHARS = 32


class PiiPattern(NamedTuple):
    """A regex for one PII kind, with two SQL predicates.

    ``needs`` prefilters the texts to search, and ``check`` validates each matched ``value``.
    """

    kind: str
    regex: str
    needs: str = "has_digit"
    check: str = "true"


def extract_digits(value: str) -> str:
    """Return SQL that strips all non-digit characters from a string."""
    return f"regexp_replace({value}, '[^0-9]+', '')"


def passes_luhn(value: str) -> str:
    """Return a SQL predicate that validates the Luhn checksum of the digits in a short string."""
    terms = f"""transform(
        regexp_extract_all(reverse({value}), '[0-9]', 0),
        (digit, place) -> IF(place % 2 = 0, int(digit), 2 * int(digit) % 10 + int(digit) div 5)
    )"""
    return f"{total(terms)} % 10 = 0"


def is_ipv4(value: str) -> str:
    """Return a SQL predicate that checks for four dot-separated octets, each at most 255."""
    octet = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)?"
    return f"{value} RLIKE {literal('^' + '[.]'.join([octet] * 4) + '$')}"


BASE_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(whole, '@')",
    ),
    PiiPattern(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", check=is_ipv4("value")
    ),
    PiiPattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        check=f"length({extract_digits('value')}) BETWEEN 12 AND 19 AND {passes_luhn('value')}",
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="contains(whole, '+')",
        check=f"length({extract_digits('value')}) BETWEEN 9 AND 15",
    ),
)

_AT_PATTERN = r"(?:@| ?[\[(](?i:at)[\])] ?)"
_DOT_PATTERN = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"
_LOCAL_PART_CHAR_PATTERN = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL_PATTERN = r"[\p{L}\p{N}-]++"

CANDIDATE_PATTERNS = (
    # Email addresses in any script, including ones obfuscated with "[at]" or "[dot]" to evade scrapers.
    PiiPattern(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR_PATTERN}){_LOCAL_PART_CHAR_PATTERN}++{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN})++",
        needs=" OR ".join(
            f"contains(whole, '{marker}')" for marker in ("@", "t]", "t)", "T]", "T)")
        ),
    ),
    PiiPattern("ip", r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    PiiPattern(
        "ip",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![0-9A-Za-z])",
        needs="contains(whole, ':')",
    ),
    # Card numbers, contiguous or grouped as printed, even when adjacent to other numbers.
    PiiPattern("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    PiiPattern(
        "card",
        r"(?<![0-9-])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    # North American phone numbers, and any digit groups with a consistent separator.
    PiiPattern(
        "phone",
        r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    PiiPattern(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{1,5}\) ?)?[0-9]{1,12}+"
        r"(?:([ ./-])[0-9]{2,8}+(?:\1[0-9]{2,4}){0,3})?(?![0-9])",
        check=f"length({extract_digits('value')}) BETWEEN 7 AND 15",
    ),
    # Values in key-value assignments, and long tokens that are not plain words.
    PiiPattern(
        "secret",
        r"""(?<=[=:] {0,2}["']?)[^\s"'=:,;<>/][^\s"',;<>]{4,}[^\s"',;<>.)\]}]""",
        needs="contains(whole, '=') OR contains(whole, ':')",
    ),
    PiiPattern(
        "secret",
        r"[A-Za-z0-9_-]{20,}+",
        needs="has_digit OR whole RLIKE '[A-Z][a-z_-]*+[A-Z]'",
        check="value RLIKE '[0-9]|[A-Z].*[A-Z]'",
    ),
    # Personal tax IDs: US SSN and Brazilian CPF.
    PiiPattern(
        "taxid",
        r"(?<![0-9])[0-9]{3}(?:-[0-9]{2}-[0-9]{4}|\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![0-9])",
    ),
    PiiPattern(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
    ),
)


def find_base_spans(text: str) -> str:
    """Return SQL for a text's strict matches, as a sorted array of (``start``, ``kind``, ``end``).

    Offsets are in code points and ``end`` is exclusive. ``kind`` is an index into ``PII_KINDS``.
    """
    return f"sort_array({matches_to_spans(find_matches(text, BASE_PATTERNS))})"


def matches_to_spans(matches: str) -> str:
    """Return SQL that projects each match in an array to its ``start``, ``kind`` and ``end``."""
    span = "named_struct('start', one.start, 'kind', one.kind, 'end', one.end)"
    return f"transform({matches}, one -> {span})"


def find_matches(text: str, patterns: tuple[PiiPattern, ...]) -> str:
    """Return SQL for an array of all matches of the given patterns.

    Each match has its span, its ``value`` and the context ``before`` and ``after`` it.
    """
    match_arrays = ", ".join(
        f"IF({pattern.needs}, {_locate_matches(pattern)}, array())"
        for pattern in patterns
    )
    return let(
        f"concat({match_arrays})",
        whole=f"coalesce({text}, '')",
        has_digit="whole RLIKE '[0-9]'",
    )


def kind_name(span: str) -> str:
    """Return SQL that looks up the name of a span's PII kind."""
    return f"array({format_literals(PII_KINDS)})[{span}.kind]"


def placeholder(span: str) -> str:
    """Return SQL for a span's redaction placeholder, such as ``[EMAIL]``."""
    return f"'[' || upper({kind_name(span)}) || ']'"


def _locate_matches(pattern: PiiPattern) -> str:
    """Return SQL for a pattern's valid matches, with their offsets and context.

    Spark returns matches without offsets, so they are derived from a cumulative sum of match and
    gap lengths.
    """
    regex = literal(pattern.regex)
    matches = f"""transform(
        {prefix_scan("transform(found, (value, n) -> length(gaps[n]) + length(value))", "{} + {}")},
        (stop, n) -> named_struct(
            'start', stop - length(found[n]),
            'kind', {PII_KINDS.index(pattern.kind)},
            'end', stop,
            'value', found[n],
            'before', substring(gaps[n], -{_CONTEXT_CHARS}),
            'after', substring(gaps[n + 1], 1, {_CONTEXT_CHARS})
        )
    )"""
    valid_matches = let(
        f"filter({matches}, (one, n) -> passed[n])", gaps=f"split(whole, {regex})"
    )
    return let(
        f"IF(array_contains(passed, true), {valid_matches}, array())",
        found=f"regexp_extract_all(whole, {regex}, 0)",
        passed=f"transform(found, value -> {pattern.check})",
    )
