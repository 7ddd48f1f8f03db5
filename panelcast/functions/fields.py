"""Strict CSV field parsers. Each returns null unless the entire field is valid for its type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, length, lit, substring, when

from panelcast.functions.values import finite_or_null

WHITESPACE = " \t\r"
MISSING_MARKERS = ("", "NA", "NaN")

# Possessive quantifiers keep matching linear on very long fields.
_IDENTIFIER_PATTERN = r"[0-9]{1,18}"
_INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def unquote(field: Column) -> Column:
    """Trim surrounding whitespace, then remove one pair of enclosing double quotes."""
    text = strip(field)
    is_quoted = text.startswith('"') & text.endswith('"') & (text != '"')
    return when(is_quoted, substring(text, 2, length(text) - 2)).otherwise(text)


def is_missing(field: Column) -> Column:
    return field.isin(*MISSING_MARKERS)


def parse_identifier(field: Column) -> Column:
    return _null_unless_matches(field, _IDENTIFIER_PATTERN).try_cast("bigint")


def parse_integer(field: Column) -> Column:
    return _null_unless_matches(field, _INTEGER_PATTERN).try_cast("bigint")


def parse_decimal(field: Column) -> Column:
    return finite_or_null(
        _null_unless_matches(field, _DECIMAL_PATTERN).try_cast("double")
    )


def parse_date(field: Column) -> Column:
    return _null_unless_matches(field, _DATE_PATTERN).try_cast("date")


def _null_unless_matches(field: Column, pattern: str) -> Column:
    return when(field.rlike(rf"\A{pattern}\z"), field)
