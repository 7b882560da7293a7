"""Shared DuckDB expressions for the statements that test the Spark plans."""

from __future__ import annotations

# One byte as two upper-case hex digits, and a UTF-8 continuation byte.
_B = "[0-9A-F]{2}"
_C = "[89AB][0-9A-F]"
# Well-formed UTF-8 sequences (Unicode Table 3-7) written over hex digits.
_WELL_FORMED = (
    f"[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F]){_C}|E0[AB][0-9A-F]{_C}|(?:E[1-9A-CEF]){_C}{_C}|ED[89][0-9A-F]{_C}"
    f"|F0(?:9[0-9A-F]|[AB][0-9A-F]){_C}{_C}|F[1-3]{_C}{_C}{_C}|F48[0-9A-F]{_C}{_C}"
)
# Maximal subparts: the longest incomplete prefix of a well-formed sequence.
_PREFIX = (
    f"E0[AB][0-9A-F]|(?:E[1-9A-CEF]){_C}|ED[89][0-9A-F]"
    f"|F0(?:9[0-9A-F]|[AB][0-9A-F]){_C}|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3]{_C}{_C}|F[1-3]{_C}|F48[0-9A-F]{_C}|F48[0-9A-F]"
)
_TOKEN = f"{_WELL_FORMED}|{_PREFIX}|{_B}"


def utf8_decode_sql(blob: str) -> str:
    """DuckDB expression decoding ``blob`` as UTF-8 with U+FFFD for each maximal
    ill-formed subsequence (DuckDB's own decode would fail or use '?')."""
    return (
        f"decode(unhex(array_to_string(list_transform(regexp_extract_all(hex({blob}), '{_TOKEN}'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_WELL_FORMED}') THEN t ELSE 'EFBFBD' END), '')))"
    )


def utf8_valid_sql(blob: str) -> str:
    """DuckDB expression: whether ``blob`` is well-formed UTF-8."""
    return f"regexp_full_match(hex({blob}), '(?:{_WELL_FORMED})*')"


UTF8_DECODE_SQL_TEXT = utf8_decode_sql("sql_text")

# Masks of the statement digest: quoted strings, then numbers not glued to a word.
_DIGEST_QUOTED = r"'[^']*(?:''[^']*)*'"
_DIGEST_NUMBER = r"(^|[^\p{L}0-9_])[0-9]+(\.[0-9]+)?"


def digest_sql(query: str) -> str:
    """DuckDB expression computing the statement digest of ``query``."""
    masked = f"regexp_replace({query}, '{_DIGEST_QUOTED.replace(chr(39), chr(39) * 2)}', '?', 'g')"
    masked = f"regexp_replace({masked}, '{_DIGEST_NUMBER}', '\\1?', 'g')"
    masked = f"regexp_replace({masked}, '\\s+', ' ', 'g')"
    return f"lower(trim({masked}))"


ASCII_LOWER_QUERY_SQL = "translate(query_sql, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
