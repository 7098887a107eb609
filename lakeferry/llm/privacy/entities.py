"""Regex patterns for PII detection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import regex


@dataclass(frozen=True)
class EntityPattern:
    """A detector for one type of protected entity. Matches are leftmost and non-overlapping.

    Attributes:
        hint: An RE2 pattern used to prefilter batches. Must match every text `pattern` matches.
        identity: Normalizes a match to its canonical value, or returns None if it is invalid.
            Invalid matches are dropped and their text is not rescanned.
    """

    kind: str
    pattern: str
    hint: str
    identity: Callable[[str], str | None]

    def find(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield the start offset, end offset and canonical key of each entity in the text."""
        for match in regex.finditer(self.pattern, text):
            if (normalized := self.identity(match[0])) is not None:
                yield *match.span(), f"{self.kind}:{normalized}"


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _normalize_ip_address(text: str) -> str | None:
    parts = [part.lstrip("0") or "0" for part in text.split(".")]
    return (
        ".".join(parts)
        if all(len(part) <= 3 and int(part) <= 255 for part in parts)
        else None
    )


def _normalize_card_number(text: str) -> str | None:
    digits = _extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalize_phone_number(text: str) -> str | None:
    digits = _extract_digits(text)
    return digits if 9 <= len(digits) <= 15 else None


# (*SKIP) avoids retrying inside a run that failed to match, giving the same matches in linear time.
PII_PATTERNS = (
    EntityPattern(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        str.lower,
    ),
    EntityPattern(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]+\.[0-9]",
        _normalize_ip_address,
    ),
    EntityPattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"(?:[0-9][ -]?){12}",
        _normalize_card_number,
    ),
    EntityPattern(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _normalize_phone_number
    ),
)


def build_terms_pattern(terms: Iterable[str], kind: str = "protected") -> EntityPattern:
    """Build a case-insensitive pattern for whole words or phrases, such as names or diagnoses."""
    longest_first = sorted(terms, key=len, reverse=True)
    alternation = "|".join(
        regex.escape(term, literal_spaces=True) for term in longest_first
    )
    return EntityPattern(
        kind, rf"(?i)(?<!\w)(?:{alternation})(?!\w)", f"(?i){alternation}", str.lower
    )
