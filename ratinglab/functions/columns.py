"""Scalar column expressions: validity, parsing, hashing and time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Last "<white space>(<digits>)" in a title; everything before it is the clean title.
# Greedy and unanchored at the end, so text after the year is dropped.
TITLE_YEAR_PATTERN = r"(?sU)^(.*)\s\(([0-9]+)\)"

# Whole decimal number, optional sign, nothing else.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# Plain decimal number such as 4, 4.5, .5 or 4. (no exponent, no comma).
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Largest epoch second accepted for a delivered rating: 2099-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 4102444799


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: str | Column) -> Column:
    """True when the rating is one of the half-star values 0.5 .. 5 (never NULL)."""
    return F.coalesce(col(rating).isin(VALID_RATINGS), F.lit(False))


# Unicode White_Space characters: tab to carriage return, space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_SPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def strip_unicode_space(text: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces included).

    A character-set trim, linear in the text length even for very long lines.
    """
    return F.btrim(col(text), F.lit(UNICODE_SPACE))


def clean_line(line: str | Column, *, strip_bom: bool, trim: bool) -> Column:
    """Drop a leading byte-order mark, a trailing carriage return and, optionally, outer space."""
    out = col(line)
    if strip_bom:
        out = F.regexp_replace(out, r"^\uFEFF", "")
    out = F.regexp_replace(out, r"\r\z", "")
    if trim:
        out = strip_unicode_space(out)
    return out


def is_whole_number(text: str | Column) -> Column:
    """True when the text is a whole decimal number that fits in a 64-bit integer."""
    t = col(text)
    return F.coalesce(t.rlike(WHOLE_NUMBER_PATTERN) & t.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_number(text: str | Column) -> Column:
    """True when the text is a finite plain decimal number."""
    t = col(text)
    return F.coalesce(t.rlike(DECIMAL_NUMBER_PATTERN) & (F.abs(t.try_cast("double")) < float("inf")), F.lit(False))


def title_and_year(title: str | Column) -> tuple[Column, Column]:
    """Split a catalogue title into (clean title, premiere year).

    The title is trimmed of Unicode white space first. The last
    ``<space>(<digits>)`` decides: the clean title is the text before that
    space, the year its digits. Without a match both are NULL; a year too
    large for an int is NULL.
    """
    trimmed = strip_unicode_space(title)
    matched = trimmed.rlike(TITLE_YEAR_PATTERN)
    clean = F.when(matched, F.regexp_extract(trimmed, TITLE_YEAR_PATTERN, 1))
    year = F.when(matched, F.regexp_extract(trimmed, TITLE_YEAR_PATTERN, 2).try_cast("int"))
    return clean, year


def epoch_year(seconds: str | Column) -> Column:
    """Calendar year in UTC of an epoch-second count, independent of the session time zone."""
    s = col(seconds)
    days = (s - F.pmod(s, F.lit(86400))) / F.lit(86400)
    return F.year(F.date_from_unix_date(days.try_cast("int")))


def hex_digest(*parts: str | Column, seed: int = 1) -> Column:
    """Lower-case hex md5 of ``'<seed>:' + parts joined by ':'`` (plain decimals)."""
    pieces = [F.lit(str(seed))] + [col(p).cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *pieces))
