"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space between words: space, tab, line feed, vertical tab, form
#: feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"


def whole_text(column: str = "text") -> Column:
    """The text of a row; a null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text``: its longest runs of characters outside SPACES."""
    spaced = F.translate(text, SPACES[1:], " " * (len(SPACES) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body
    reads it (also inside lambdas, where Spark would otherwise evaluate it
    again for every element)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def batches(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` in frames of at most ``rows`` rows, so that what
    is made of them needs little memory at a time."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start : start + rows]
