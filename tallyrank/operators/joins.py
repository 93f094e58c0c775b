"""Broadcast behind a size check.

A join side is broadcast only when a count proves it small: its row count
times an estimated row width (from the schema) must stay under
``BROADCAST_MAX_BYTES``.  Otherwise the join is left to a shuffle, where
adaptive execution can still pick a broadcast from runtime sizes or split a
skewed partition.  The counted side is kept in memory so the join does not
compute it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_MAX_BYTES = 64 * 1024 * 1024

_WIDTHS = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
    T.StringType: 48,
}


def row_width(schema: T.StructType) -> int:
    """Rough bytes per row: fixed sizes for scalars, a generous guess for
    strings and 64 bytes for nested values."""
    width = 16
    for field in schema.fields:
        width += next(
            (w for t, w in _WIDTHS.items() if isinstance(field.dataType, t)), 64
        )
    return width


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its counted size is under
    ``max_bytes``; otherwise ``df`` unchanged (a shuffle join)."""
    kept = df.persist()
    if kept.count() * row_width(kept.schema) <= max_bytes:
        return F.broadcast(kept)
    return kept
