r"""Regex detection of fixed-format PII: email and IPv4 addresses, card and phone numbers.

Each kind yields the leftmost non-overlapping matches of its pattern. A match that fails
validation is dropped, and its substrings are not retried.

    email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    ip     [0-9]+(\.[0-9]+){3}          no octet above 255
    card   [0-9]([ -]?[0-9])+           12 to 19 digits that pass the Luhn check
    phone  \+[0-9][ ().0-9-]+[0-9]      9 to 15 digits

The implementation returns exactly these matches, but runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Every IP, card or phone number lies within one numeric run, so one scan covers all three kinds.
_NUMERIC = re.compile(r"[+0-9][+ ().0-9-]{6,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    spans = list(_find_emails(text))
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for numeric_run in _NUMERIC.finditer(text):
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, *numeric_run.span())
            spans += (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
    return spans


def passes_luhn(digits: str) -> bool:
    undoubled = map(int, digits[::-2])
    doubled = (LUHN_DOUBLED[int(d)] for d in digits[-2::-2])
    return (sum(undoubled) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for its local part, stopping at the previous match."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
