"""Detect PII with regex patterns and checksums. Every search runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "ssn", "secret")

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span, given as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits end in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(digits: str) -> bool:
    """Return whether the digits have a valid length and checksum for a payment card number."""
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_ip(text: str) -> bool:
    """Return whether the text is an IPv4 address: four dot-separated numbers, each at most 255."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return bool(_IP.fullmatch(text)) and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain. Matching the local part first would be quadratic on long words."""
    last_end = 0
    for domain_match in _DOMAIN.finditer(text):
        start = domain_match.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain_match.start():
            last_end = domain_match.end()
            yield Span("email", start, last_end)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, sorted by kind and start. Invalid ones are not retried."""
    return [
        *_find_emails(text),
        *(Span("ip", *match.span()) for match in _IP.finditer(text) if is_ip(match[0])),
        *(
            Span("card", *match.span())
            for match in _CARD.finditer(text)
            if is_card(extract_digits(match[0]))
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 9 <= len(extract_digits(match[0])) <= 15
        ),
    ]
