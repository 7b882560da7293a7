"""Text helpers: names, byte decoding, case-insensitive matching, digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Paging clause of the application's first-page fetches; runs carrying it are
# left out of the saved-query reports.
FIRST_PAGE_FETCH = "limit 0, 101"
# Backup statements are tagged with this hint; `_` is a LIKE wildcard here.
NO_CACHE_PATTERN = "%SQL_NO_CACHE%"

# A single-quoted SQL string; a doubled '' inside stays part of it.
# Possessive, so that a literal of any length is matched without backtracking.
_QUOTED_STRING = r"(?:'[^']*+')++"
# A number not glued to the end of an identifier: digits with an optional fraction.
_NUMBER = r"(?<![\p{L}0-9_])[0-9]+(?:\.[0-9]+)?"


def full_name(first: Column, last: Column) -> Column:
    """``first + ' ' + last`` as stored; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def decode_utf8(data: Column) -> Column:
    """Bytes to text; each maximal ill-formed byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_well_formed_utf8(data: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (4-byte characters included)."""
    return F.is_valid_utf8(data.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def contains_ignoring_ascii_case(text: Column, needle: str) -> Column:
    """Whether ``text`` contains ``needle``, ignoring ASCII case; NULL for NULL."""
    return ascii_lower(text).contains(needle.lower())


def statement_digest(query: Column) -> Column:
    """Normalise a SQL statement to its shape.

    Quoted strings and numbers become ``?``, white space runs become one space,
    and the result is trimmed and lower-cased, so statements that differ only in
    literals share one digest.
    """
    masked = F.regexp_replace(query, _QUOTED_STRING, "?")
    masked = F.regexp_replace(masked, _NUMBER, "?")
    masked = F.regexp_replace(masked, r"\s+", " ")
    return F.lower(F.trim(masked))
