"""Text cleaning and number extraction, written as Spark regular expressions."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: ASCII controls \t \n \v \f \r,
# the separators U+001C..U+001F, NEL U+0085, and the categories Zs, Zl, Zp.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]"
# Everything that is not a Unicode letter, a Unicode number or '_'.
NOT_WORD_CLASS = r"[^\p{L}\p{N}_]"


def clean_name(c: Column) -> Column:
    """Folder-safe form of free text.

    Strips outer white space, turns each inner white-space character into '_'
    and deletes everything that is not a letter, a number or '_' (combining
    marks and symbols go; accented and non-Latin letters stay; case is kept).
    Idempotent: clean_name(clean_name(s)) == clean_name(s).
    """
    stripped = F.regexp_replace(c, "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + r"+\z", "")
    underscored = F.regexp_replace(stripped, WHITESPACE_CLASS, "_")
    return F.regexp_replace(underscored, NOT_WORD_CLASS, "")


def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit paired with its ASCII value, built from the
    Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if ch.isdecimal() and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_map()


def ascii_digits(c: Column) -> Column:
    """Replace every Unicode decimal digit by its ASCII digit."""
    return F.translate(c, UNICODE_DIGITS, ASCII_DIGITS)


def number_after(c: Column, word: str) -> Column:
    """Whole number right after the first ``word`` that is directly followed by
    a decimal digit (case-sensitive); NULL if none or above 2^63-1."""
    digits = F.regexp_extract(c, word + r"(\p{Nd}+)", 1)
    return F.when(digits != "", ascii_digits(digits).try_cast("bigint"))


# A finite decimal number as written in the project's CSV files: optional
# sign, digits with an optional fraction (or a leading-dot fraction), optional
# exponent. 'nan', 'inf', empty fields and tokens like '1.2.3' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_decimal(c: Column) -> Column:
    """DOUBLE of a finite decimal token, NULL for anything else."""
    v = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_positive_int(c: Column) -> Column:
    """INT of a positive whole-number token, NULL for anything else."""
    v = F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))
    return F.when(v > 0, v)


def strip_line(c: Column) -> Column:
    """Remove a trailing carriage return and outer white space of a text line."""
    no_cr = F.regexp_replace(c, r"\r\z", "")
    return F.regexp_replace(no_cr, "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + r"+\z", "")
