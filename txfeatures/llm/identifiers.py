"""Detect rule-based PII matches and candidate identifiers in a single text."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Patterns for the four PII kinds. The lookbehinds only serve to keep search linear on long runs.
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_RE = re.compile(_EMAIL_PATTERN)
_EMAIL_AT_BOUNDARY_RE = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN}")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_RE = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Any other token containing a digit or an at sign, plus any digit groups that follow it.
_CANDIDATE_RE = re.compile(
    r"(?<![\w@+./-])(?=(?:[^\W0-9]|[+./-])*[0-9@])"
    r"[\w@+]+(?:[./-][\w@+]+|(?<=[0-9])\)? \(?[0-9]\w*)*"
)
_MIN_CANDIDATE_LENGTH = 6
_TRIGGER_CHARACTERS = "0123456789@"
_CONTEXT_CHARACTERS = 80
_DIGITS_TO_ZERO = str.maketrans("123456789", "000000000")


class Mention(NamedTuple):
    """A span in code points, end exclusive. ``kind`` is None unless a rule matched it."""

    start: int
    end: int
    kind: str | None


def find_mentions(text: str) -> list[Mention]:
    """Return all rule matches, plus the candidates that do not overlap any of them."""
    if not any(char in text for char in _TRIGGER_CHARACTERS):
        return []
    rule_matches = sorted(_find_rule_matches(text))
    starts = [mention.start for mention in rule_matches]
    max_ends = [0, *accumulate((mention.end for mention in rule_matches), max)]
    return rule_matches + [
        Mention(*match.span(), None)
        for match in _CANDIDATE_RE.finditer(text)
        if len(match[0]) >= _MIN_CANDIDATE_LENGTH
        and max_ends[bisect_left(starts, match.end())] <= match.start()
    ]


def patterns(text: str, mention: Mention) -> list[str]:
    """Return the lowercase context patterns around a mention, with ``<>`` as its placeholder."""
    contexts = (
        text[max(mention.start - _CONTEXT_CHARACTERS, 0) : mention.start],
        text[mention.end : mention.end + _CONTEXT_CHARACTERS],
    )
    before, after = (
        context.lower().translate(_DIGITS_TO_ZERO).split() for context in contexts
    )
    return [
        " ".join([*before[len(before) - num_before :], "<>", *after[:num_after]])
        for num_before, num_after in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if num_before <= len(before) and num_after <= len(after)
    ]


def _find_rule_matches(text: str) -> Iterator[Mention]:
    """Yield each kind's leftmost matches that pass validation. Invalid spans are not rescanned."""
    position = 0 if "@" in text else len(text)
    while match := _EMAIL_RE.match(text, position) or _EMAIL_AT_BOUNDARY_RE.search(
        text, position
    ):
        yield Mention(*match.span(), "email")
        position = match.end()
    for kind, regex, is_valid in (
        ("ip", _IP_RE, _is_ipv4_address),
        ("card", _CARD_RE, _is_card_number),
        ("phone", _PHONE_RE, lambda found: 10 <= len(_extract_digits(found)) <= 15),
    ):
        yield from (
            Mention(*m.span(), kind) for m in regex.finditer(text) if is_valid(m[0])
        )


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_ipv4_address(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card_number(found: str) -> bool:
    """Return whether the string has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
