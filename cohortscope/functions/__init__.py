"""Column expressions shared by the operators; all run inside the JVM."""

from cohortscope.functions.numbers import (
    canonical_int_code,
    is_int_text,
    is_number,
    is_whole_number,
    to_number,
)
from cohortscope.functions.text import (
    MISSING_MARKERS,
    default_label,
    glob_regex,
    is_blank,
    null_if_marker,
    scrub_ascii,
    scrub_cells,
    strip_space,
)

__all__ = [
    "MISSING_MARKERS",
    "canonical_int_code",
    "default_label",
    "glob_regex",
    "is_blank",
    "is_int_text",
    "is_number",
    "is_whole_number",
    "null_if_marker",
    "scrub_ascii",
    "scrub_cells",
    "strip_space",
    "to_number",
]
