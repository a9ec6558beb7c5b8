"""Detect standard PII formats with regular expressions and validate the matches."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Standard PII formats. The optional email domain and the IP address lookbehind exist only so that
# a failed search skips the whole run of characters, which keeps matching linear on very long runs.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+){3}"),
    "card": re.compile(r"[0-9]([ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_PREFILTER_PATTERN = re.compile(r"[0-9@]")
_NON_DIGIT = re.compile(r"[^0-9]")


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``kind, start, end`` for each kind's valid leftmost, non-overlapping matches."""
    offset = 0
    for line in text.split("\n"):
        if _PREFILTER_PATTERN.search(line):
            for kind, pattern in PATTERNS.items():
                for match in pattern.finditer(line):
                    if _VALIDATORS[kind](match[0]):
                        yield kind, offset + match.start(), offset + match.end()
        offset += len(line) + 1


def is_plausible(kind: str, value: str) -> bool:
    """Check if a value in any format is plausible for its kind; word shapes ignore checksums."""
    digits = _extract_digits(value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    if kind == "ip" and ":" not in value:
        return bool(PATTERNS["ip"].fullmatch(value)) and _has_valid_octets(value)
    return True


def _extract_digits(value: str) -> str:
    return _NON_DIGIT.sub("", value)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


_VALIDATORS = {
    "email": lambda value: "@" in value,
    "ip": _has_valid_octets,
    "card": lambda value: 16 <= len(digits := _extract_digits(value)) <= 19
    and _passes_luhn(digits),
    "phone": lambda value: 8 <= len(_extract_digits(value)) <= 15,
}
