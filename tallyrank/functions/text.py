"""Scalar text functions shared by the batch and streaming jobs.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that count as surrounding white space when a line, a value or
# a headline is trimmed: the set Python's str.strip() removes.  U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F, U+3000.  Spark's plain trim() only drops spaces, so every trim in
# this package goes through this set.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# An ASCII decimal number: optional sign, digits, optional fraction, optional
# exponent ("40", "-3.10", "1.5e2").  Digits are [0-9] only, so full-width
# digits, "nan" and "inf" are rejected.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Optional sign and ASCII digits, leading zeros allowed: a K header.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (the ``WHITESPACE`` set)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_ascii_decimal(c: Column | str) -> Column:
    """True when the (already trimmed) text is an ASCII decimal number."""
    return _col(c).rlike(DECIMAL_PATTERN)


def is_ascii_integer(c: Column | str) -> Column:
    """True when the (already trimmed) text is a sign and ASCII digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def first_field(c: Column | str, sep: str = ",") -> Column:
    """Text before the first ``sep``, exactly as written (no trimming)."""
    return F.substring_index(_col(c), sep, 1)


def second_field(c: Column | str, sep: str = ",") -> Column:
    """Text between the first and second ``sep``; null when ``sep`` is absent.

    Later fields are ignored.  ``sep`` is matched literally.
    """
    c = _col(c)
    return F.when(
        F.instr(c, sep) > 0,
        F.substring_index(F.substring_index(c, sep, 2), sep, -1),
    )


def marker_index(text: Column | str, marker: str = "省") -> Column:
    """Zero-based code-point index of the first ``marker``; -1 when absent,
    null when the text is null."""
    return (F.instr(_col(text), marker) - 1).cast("bigint")


def marker_slice(text: Column | str, marker: str = "省", width: int = 2) -> Column:
    """The marker with the ``width`` characters before it, taken at the first
    marker only; null when the marker is missing or has fewer than ``width``
    characters before it.

    This is a fixed-width slice, not a place-name lookup: for the marker 省
    a four-character name loses its first character and a word such as 节省
    yields a false match.
    """
    text = _col(text)
    p = F.instr(text, marker)
    return F.when(p > width, F.substring(text, p - width, width + len(marker)))


def key_count_line(key: Column | str, count: Column | str, sep: str = ":") -> Column:
    """Render ``key:count`` with no escaping."""
    return F.concat(_col(key), F.lit(sep), _col(count).cast("string"))


def epoch_label(ts: Column | str, prefix: str = "head", suffix: str = ".log") -> Column:
    """Label such as ``head1773155531.log``: whole seconds since the epoch
    (fraction dropped) of a timestamp."""
    return F.concat(
        F.lit(prefix), F.unix_seconds(_col(ts)).cast("string"), F.lit(suffix)
    )


def path_segment(path: Column | str, index: int, sep: str = "/") -> Column:
    """Zero-based ``index``-th segment of a ``sep``-separated path; null when
    the path has fewer segments."""
    return F.try_element_at(F.split(_col(path), F.lit(sep), -1), F.lit(index + 1))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def escape_breaks(text: Column | str) -> Column:
    r"""``text`` on one line: line feeds and carriage returns become ``\n`` and
    ``\r``, and a backslash becomes two."""
    doubled = F.replace(_col(text), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def unescape_breaks(line: Column | str) -> Column:
    """The text that ``escape_breaks`` put on a line."""

    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    # Between doubled backslashes, a single one can only mark a break.
    return F.array_join(F.transform(F.split(_col(line), r"\\\\"), breaks), "\\")
