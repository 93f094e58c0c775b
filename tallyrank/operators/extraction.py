"""Province extraction from news headlines.

The headline is ``head.text``, trimmed of surrounding white space.  ``p`` is
the zero-based code-point index of the first marker 省.  When ``p >= 2`` the
row is accepted and the province is the three code points ending with that
marker; later markers are never tried and no place-name check is made, so
黑龙江省 gives 龙江省 and 为了节省 gives 了节省.  Other rows are rejected
with a reason: ``null_text`` (null head or text), ``no_marker`` (no 省,
empty text included) or ``short_prefix`` (``p < 2``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.text import marker_index, marker_slice, strip_ws

MARKER = "省"
WIDTH = 2

ACCEPTED = "accepted"
NULL_TEXT = "null_text"
NO_MARKER = "no_marker"
SHORT_PREFIX = "short_prefix"


def headline(col: str = "head.text") -> Column:
    """The trimmed headline text (null when head or text is null)."""
    return strip_ws(F.col(col))


def outcome(text: Column, marker: str = MARKER, width: int = WIDTH) -> Column:
    p = marker_index(text, marker)
    return (
        F.when(text.isNull(), F.lit(NULL_TEXT))
        .when(p < 0, F.lit(NO_MARKER))
        .when(p < width, F.lit(SHORT_PREFIX))
        .otherwise(F.lit(ACCEPTED))
    )


def classify_headlines(
    docs: DataFrame,
    keep: list[str] | tuple[str, ...] = ("_id",),
    text_col: str = "head.text",
    marker: str = MARKER,
    width: int = WIDTH,
) -> DataFrame:
    """Every document with ``text`` (trimmed), ``marker_index``,
    ``province`` (null unless accepted) and ``outcome``."""
    text = headline(text_col)
    return docs.select(*keep, text.alias("text")).select(
        *keep,
        "text",
        marker_index(F.col("text"), marker).alias("marker_index"),
        marker_slice(F.col("text"), marker, width).alias("province"),
        outcome(F.col("text"), marker, width).alias("outcome"),
    )


def accepted_provinces(
    docs: DataFrame, keep: list[str] | tuple[str, ...] = ("_id",), text_col: str = "head.text"
) -> DataFrame:
    """Only accepted rows: ``keep`` columns and ``province``.  One row per
    input row, repeats included."""
    text = headline(text_col)
    slice_ = marker_slice(text, MARKER, WIDTH)
    return docs.select(*keep, slice_.alias("province")).where(F.col("province").isNotNull())


def rejected_rows(docs: DataFrame, keep: list[str] | tuple[str, ...] = ("_id",)) -> DataFrame:
    """The complement of ``accepted_provinces``: ``keep`` columns, the
    headline ``text`` as stored, and the ``reason``."""
    text = headline()
    return docs.select(
        *keep, F.col("head.text").alias("text"), outcome(text).alias("reason")
    ).where(F.col("reason") != ACCEPTED)
