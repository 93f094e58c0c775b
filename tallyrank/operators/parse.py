"""Parsing of headerless ``key,value`` text lines.

A line splits at its first comma.  The key is the text before it, exactly as
written (case, leading spaces and tabs make different keys; ``''`` is a key).
The value is the second comma-separated field with surrounding white space
removed; it must be an ASCII decimal number.  Later fields are ignored.

Every line gets a ``reason``: null for a valid line, else ``no_comma``,
``empty_value`` or ``bad_value``.  Valid lines carry the value twice: as a
double and as an exact ``DECIMAL(38,18)`` (null when the number does not fit),
so sums can be exact and independent of how rows fall into partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.text import (
    first_field,
    is_ascii_decimal,
    second_field,
    strip_ws,
)

NO_COMMA = "no_comma"
EMPTY_VALUE = "empty_value"
BAD_VALUE = "bad_value"

EXACT_TYPE = "decimal(38,18)"


def value_text(line: Column, sep: str = ",") -> Column:
    """Trimmed second field of ``line``; null when ``sep`` is absent."""
    return strip_ws(second_field(line, sep))


def line_reason(line: Column, sep: str = ",") -> Column:
    """Why a line is malformed, or null when it is a valid key,value line."""
    text = value_text(line, sep)
    return (
        F.when(line.isNull() | (F.instr(line, sep) == 0), F.lit(NO_COMMA))
        .when(text == "", F.lit(EMPTY_VALUE))
        .when(~is_ascii_decimal(text), F.lit(BAD_VALUE))
    )


def parse_key_value(df: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """Add ``key``, ``value`` (double), ``amount`` (exact decimal) and
    ``reason`` to every row of ``df``.

    Malformed lines keep their key when they have a comma; value and amount
    are null for them.
    """
    line = F.col(line_col)
    text = value_text(line, sep)
    reason = line_reason(line, sep)
    ok = reason.isNull()
    return df.select(
        "*",
        F.when(F.instr(line, sep) > 0, first_field(line, sep)).alias("key"),
        F.when(ok, text.try_cast("double")).alias("value"),
        F.when(ok, text.try_cast(EXACT_TYPE)).alias("amount"),
        reason.alias("reason"),
    )


def valid_key_values(df: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """Only the valid lines of ``df`` with ``key``, ``value`` and ``amount``."""
    line = F.col(line_col)
    text = value_text(line, sep)
    return df.where(
        (F.instr(line, sep) > 0) & is_ascii_decimal(text)
    ).select(
        "*",
        first_field(line, sep).alias("key"),
        text.try_cast("double").alias("value"),
        text.try_cast(EXACT_TYPE).alias("amount"),
    )
