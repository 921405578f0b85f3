"""Text expressions: ASCII scrubbing, missing markers, labels and globs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" in uploaded sheets and count files: the
# empty string, the usual NA spellings of spreadsheet exports, and 9999.
MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
    "None", ".", "9999", "9999.0",
)

_NON_ASCII = "[^\\x00-\\x7F]"
SPACE_CLASS = "[\\t\\n\\x0B\\f\\r \\x1c-\\x1f]"
_EDGE_SPACE = f"^{SPACE_CLASS}+|{SPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scrub_ascii(c: Column | str) -> Column:
    """Delete every character above U+007F; null stays null."""
    return F.regexp_replace(_col(c), _NON_ASCII, "")


def scrub_cells(c: Column | str) -> Column:
    """Scrub every cell of an array of strings, keeping length and order."""
    return F.transform(_col(c), lambda x: F.regexp_replace(x, _NON_ASCII, ""))


def null_if_marker(c: Column | str) -> Column:
    """Null when the whole, untrimmed text is a missing marker."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_MARKERS), c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when null or only white space."""
    c = _col(c)
    return c.isNull() | (strip_space(c) == "")


def default_label(field_name: Column | str) -> Column:
    """Default display label of a field: underscores become spaces, each run
    of letters gets an upper-case first letter and lower-case rest, trimmed.
    ``PI_IN_CHARGE`` reads ``Pi In Charge``."""
    chars = F.split(F.regexp_replace(_col(field_name), "_", " "), "")

    def letter(ch: Column) -> Column:
        return ch.rlike("^[A-Za-z]$")

    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            letter(ch) & ~letter(F.coalesce(F.get(chars, i - 1), F.lit(" "))),
            F.upper(ch),
        ).otherwise(F.lower(ch)),
    )
    return strip_space(F.array_join(titled, ""))


def glob_regex(glob: Column | str) -> Column:
    """Regex for a whole-name glob where ``*`` is any run and every other
    character is literal (``*SPEC`` matches ``LABSPEC``)."""
    return F.concat(
        F.lit("^\\Q"),
        F.replace(_col(glob), F.lit("*"), F.lit("\\E.*\\Q")),
        F.lit("\\E$"),
    )
