"""Detect PII in text with regular expressions and checksums, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.expressions import find_matches, let

_MENTIONS_TYPE = "array<struct<kind: string, start: long, end: long, entity: long>>"


@dataclass(frozen=True)
class PiiType:
    """A type of PII, defined by a Java regex and an `is_valid` check on each match.

    Matches with the same `canonical` form refer to the same entity. `hint` is a prefilter regex: texts that don't
    match it are skipped.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower
    hint: str = ""

    def mentions(self, text: Column) -> Column:
        def to_mention(match: Column) -> Column:
            entity_hash = xxhash64(lit(self.name), self.canonical(match["value"]))
            return struct(lit(self.name), match["start"], match["end"], entity_hash)

        valid_matches = F.filter(
            find_matches(text, self.pattern),
            lambda match: self.is_valid(match["value"]),
        )
        mentions = transform(valid_matches, to_mention).cast(_MENTIONS_TYPE)
        return when(text.rlike(self.hint), mentions).otherwise(
            array().cast(_MENTIONS_TYPE)
        )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), apply_luhn_weight),
            lit(0),
            lambda acc, x: acc + x,
        )
        return length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def _is_valid_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers don't change what matches. They keep matching linear-time and prevent
# stack overflows on long runs of letters or digits.
EMAIL = PiiType(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    hint="@",
)
IP = PiiType(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    _is_valid_ipv4,
    hint=r"\.[0-9]",
)
CARD = PiiType(
    "card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card, _extract_digits, hint="[0-9]"
)
PHONE = PiiType(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    _is_valid_phone,
    _extract_digits,
    hint=r"\+[0-9]",
)
PII_TYPES = (EMAIL, IP, CARD, PHONE)


def find_pii_mentions(text: Column, pii_types: Sequence[PiiType] = PII_TYPES) -> Column:
    """Return an array of (kind, start, end, entity) in `pii_types` order, then by start. It is empty for null text.

    Each type finds its leftmost non-overlapping matches and drops the invalid ones, so spans of different types may
    overlap. Offsets are zero-based code point positions, and `end` is exclusive. `entity` hashes the canonical form.
    """
    return concat(*(pii_type.mentions(text) for pii_type in pii_types))
