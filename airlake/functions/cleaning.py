"""Text cleaners for the agency's measurement export.

All cleaners are native Column expressions, so they run inside whole-stage codegen and never
leave the JVM. Two families exist because the export is read two ways:

* lenient cleaners (``clean_*``) used by the row-preserving loader: comma is a decimal mark,
  stray characters are deleted, textual null markers become NULL;
* strict parsers (``strict_*``, ``parse_grouped_number``) used by the typed projection: the text
  must already be a number, and commas are thousands separators that are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Textual null markers of the export, matched case-sensitively after trimming.
NULL_MARKERS = ["nan", "NaN", "None", "NULL", ""]

# A plain decimal literal: optional sign, digits with an optional fraction, optional exponent.
# Spark's own string->double cast also accepts 'NaN', 'Infinity' and a trailing 'd'/'f'; the
# export never means those, so numbers are checked against this pattern first.
_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER_RE = r"^[+-]?[0-9]+$"
# What the lenient cleaner accepts once stray characters are gone.
_LENIENT_RE = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Unicode white space (the White_Space property): tabs and line breaks, space, next line,
# no-break space, ogham space, the en quad to hair space range, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space. F.trim removes only
# the plain space; btrim with this set strips all of them without a regular expression.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(_c(c), F.lit(WHITE_SPACE))


def clean_string(c: Column | str) -> Column:
    """Trim; turn ``nan``, ``NaN``, ``None``, ``NULL`` and empty text into NULL."""
    return without_markers(strip_ws(c))


def without_markers(trimmed: Column | str) -> Column:
    """Trimmed text, with textual null markers as NULL."""
    return F.when(~_c(trimmed).isin(*NULL_MARKERS), _c(trimmed))


def strict_decimal(c: Column | str) -> Column:
    """Text that is already a decimal number with a point (white space around allowed), else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(_DECIMAL_RE), s.try_cast("double"))


def strict_integer(c: Column | str) -> Column:
    """Text that is already a whole number (white space around allowed, '05' -> 5), else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(_INTEGER_RE), s.try_cast("int"))


def parse_grouped_number(c: Column | str) -> Column:
    """Delete every comma (thousands separator), then read as a decimal number, else NULL.

    '1,591.66' -> 1591.66, '12,5' -> 125.0, 'ND' -> NULL.
    """
    return strict_decimal(F.replace(_c(c), F.lit(","), F.lit("")))


def number_digits(c: Column | str) -> Column:
    """The digits, points and minus signs of a text, with commas as points."""
    return F.regexp_replace(F.translate(_c(c), ",", "."), r"[^0-9.\-]", "")


def clean_decimal(c: Column | str, digits_only: bool = False) -> Column:
    """Lenient decimal: comma becomes a point, every character but digits, '.' and '-' is deleted.

    What is left must be an optional leading '-' and digits with at most one point.
    '3,14' -> 3.14, '-7.5 ppb' -> -7.5, '1e3' -> 13.0, '24.17 µg/m3' -> 24.173 (digits of the
    unit are kept), '1,234.5' -> NULL (two points), 'ND' -> NULL.
    ``digits_only`` is for text that already went through ``number_digits``.
    """
    s = _c(c) if digits_only else number_digits(c)
    return F.when(s.rlike(_LENIENT_RE), s.try_cast("double"))


def clean_integer(c: Column | str, digits_only: bool = False) -> Column:
    """Lenient integer: ``clean_decimal`` then round half to even into a 64-bit integer."""
    return F.bround(clean_decimal(c, digits_only), 0).try_cast("long")
