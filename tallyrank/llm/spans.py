"""Where a pattern matches in a text, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrank.llm.common import let

#: Values added up together by ``running_total``.
BLOCK = 500


def running_total(values: Column) -> Column:
    """For each element of an int array, the sum of the elements before it.

    Sums are built in blocks, since appending to one long array would take
    time in the square of its length.
    """

    def append(start: Column, part: Column) -> Column:
        return F.aggregate(
            part, F.array(start), lambda sums, v: F.array_append(sums, F.element_at(sums, -1) + v)
        )

    def by_block(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda s, v: s + v))
        return let(
            append(F.lit(0), totals),
            lambda starts: F.flatten(
                F.transform(blocks, lambda b, k: F.slice(append(F.get(starts, k), b), 1, F.size(b)))
            ),
        )

    last = F.greatest(F.ceil(F.size(values) / F.lit(BLOCK)).cast("int") - 1, F.lit(0))
    blocks = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * BLOCK + 1, BLOCK))
    return let(blocks, by_block)


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """All matches of a Java pattern, leftmost first and not overlapping:
    array of (start, end, value[, before, after]) with positions in code
    points, the end exclusive, and up to ``context`` characters of the text
    between the match and its neighbours.

    The text between the matches comes from splitting by the same pattern, so
    the lengths of both give the positions.
    """

    def located(found: Column, gaps: Column) -> Column:
        steps = F.transform(found, lambda v, k: F.length(F.get(gaps, k)) + F.length(v))

        def span(v: Column, k: Column, starts: Column) -> Column:
            start = F.get(starts, k) + F.length(F.get(gaps, k))
            fields = [start.alias("start"), (start + F.length(v)).alias("end"), v.alias("value")]
            if context:
                fields.append(F.right(F.get(gaps, k), F.lit(context)).alias("before"))
                fields.append(F.left(F.get(gaps, k + 1), F.lit(context)).alias("after"))
            return F.struct(*fields)

        return let(running_total(steps), lambda starts: F.transform(found, lambda v, k: span(v, k, starts)))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda f: let(F.split(text, pattern, -1), lambda gaps: located(f, gaps)))
