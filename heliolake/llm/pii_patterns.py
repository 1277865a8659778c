"""Regex-based PII detection with validation: emails, IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_A_DIGIT = re.compile("[^0-9]")
# Luhn checksum lookup table: the digit sum of each doubled digit.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation.

    Spans are ordered by kind, as in ``PATTERN_KINDS``, then by start offset.
    """
    spans = [("email", start, end) for start, end in _find_emails(text)]
    if any(digit in text for digit in digits):
        rules = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by scanning outwards from each ``@``.

    A left-to-right search would take quadratic time on long words.
    """
    last_match_end = last_at_sign = 0
    for domain in _AT_DOMAIN.finditer(text):
        min_start = max(last_match_end, last_at_sign)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        last_at_sign = domain.start()
        if start < domain.start():
            last_match_end = domain.end()
            yield start, last_match_end


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    number = _NOT_A_DIGIT.sub("", text)
    if not 16 <= len(number) <= 19:
        return False
    doubled_sum = sum(_LUHN_DOUBLED_DIGITS[int(digit)] for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + doubled_sum) % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_NOT_A_DIGIT.sub("", text)) <= 15
