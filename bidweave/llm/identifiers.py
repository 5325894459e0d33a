"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A text range in code points (end exclusive) and the string that replaces it on redaction."""

    kind: str
    start: int
    end: int
    replacement: str


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and validator for each identifier kind. The email and IP patterns also match their first part alone,
# which then fails validation. This scans a long run once instead of rescanning it from every character.
IDENTIFIER_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 8 <= len(_extract_digits(found)) <= 15,
    ),
}


def find_identifiers(text: str) -> list[Span]:
    """Return the valid leftmost matches of each kind, ordered by kind and start. Different kinds may overlap."""
    has_at_sign = "@" in text
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (pattern, is_valid) in IDENTIFIER_DETECTORS.items()
        if (has_at_sign if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def replace_spans(text: str, spans: list[Span]) -> str:
    """Replace each span in the text. Overlapping spans are merged and use the earliest, then longest, span's replacement."""
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], span.replacement]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
