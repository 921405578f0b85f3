"""Numeric readings of text, guarded so that ANSI casts never throw."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction, or a bare
# fraction. No spaces, exponents, NaN or infinity. \A and \z anchor the whole
# text, so a trailing line break does not pass.
NUMBER_PATTERN = "\\A[+-]?(?:[0-9]+(?:\\.[0-9]+)?|\\.[0-9]+)\\z"
CODE_NUMBER_PATTERN = "\\A[+-]?[0-9]+(?:\\.[0-9]+)?\\z"
INT_TEXT_PATTERN = "\\A-?[0-9]+\\z"
_WHOLE_WITH_ZEROS = "\\A([+-]?[0-9]+)\\.0+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number (null for null)."""
    return _col(c).rlike(NUMBER_PATTERN)


def to_number(c: Column | str, pattern: str = NUMBER_PATTERN) -> Column:
    """The text as a double when it is a plain decimal, else null."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("double"))


def is_whole_number(c: Column | str) -> Column:
    """True for plain decimals without a nonzero fraction (``-12.0``)."""
    c = _col(c)
    return is_number(c) & (F.regexp_extract(c, "\\.([0-9]*)\\z", 1).rlike("\\A0*\\z"))


def is_int_text(c: Column | str) -> Column:
    """True for an optional minus sign followed by digits only."""
    return _col(c).rlike(INT_TEXT_PATTERN)


def canonical_int_code(c: Column | str) -> Column:
    """Shorten a whole number written with a zero fraction: ``3.0`` reads ``3``.
    Other text is returned unchanged."""
    c = _col(c)
    whole = F.regexp_extract(c, _WHOLE_WITH_ZEROS, 1).try_cast("long")
    return F.when(c.rlike(_WHOLE_WITH_ZEROS) & whole.isNotNull(), whole.cast("string")).otherwise(c)
