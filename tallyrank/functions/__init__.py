"""Column-level helpers; every function returns a Spark ``Column``."""

from tallyrank.functions.text import (
    DECIMAL_PATTERN,
    WHITESPACE,
    epoch_label,
    escape_breaks,
    first_field,
    is_ascii_decimal,
    key_count_line,
    marker_index,
    marker_slice,
    path_segment,
    second_field,
    strip_ws,
    unescape_breaks,
    utc_day,
)

__all__ = [
    "DECIMAL_PATTERN",
    "WHITESPACE",
    "epoch_label",
    "escape_breaks",
    "first_field",
    "is_ascii_decimal",
    "key_count_line",
    "marker_index",
    "marker_slice",
    "path_segment",
    "second_field",
    "strip_ws",
    "unescape_breaks",
    "utc_day",
]
