"""Keyed aggregations: sums, counts, count merges and tuple concatenation.

All of them are plain ``groupBy().agg()`` plans, so Spark runs a partial
aggregate before the shuffle and a final one after it; a key holding a large
share of the rows costs one partial row per map task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_total(amount: str = "amount", value: str = "value") -> Column:
    """Sum of a measure, exact where possible.

    ``amount`` is the measure as a decimal (null where it did not fit) and
    ``value`` the same measure as a double.  When every value of the group has
    an exact decimal and the decimal sum does not overflow, the result is the
    exact sum rounded once to a double, so it does not depend on partitioning
    or row order.  Otherwise it falls back to the floating-point sum.
    """
    exact = F.when(F.count(amount) == F.count(value), F.try_sum(amount))
    return F.coalesce(exact.cast("double"), F.sum(value))


def exact_subtotal(amount: str = "amount", value: str = "value") -> list[Column]:
    """The two partial columns ``amount``/``value`` of a sum that a later
    ``exact_total`` can combine again (for two-level aggregations)."""
    return [
        F.when(F.count(amount) == F.count(value), F.try_sum(amount)).alias(amount),
        F.sum(value).alias(value),
    ]


def sum_by_key(df: DataFrame, key: str = "key", total: str = "total") -> DataFrame:
    """One row per key: the exact-where-possible sum of its values."""
    return df.groupBy(key).agg(exact_total().alias(total))


def count_by_key(df: DataFrame, key: str = "key", count: str = "count") -> DataFrame:
    """One row per key: how many rows carry it."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count))


def sum_count_by_key(
    df: DataFrame, key: str = "key", total: str = "total", count: str = "n_lines"
) -> DataFrame:
    """Sum and count per key in a single aggregation pass."""
    return df.groupBy(key).agg(
        exact_total().alias(total), F.count(F.lit(1)).alias(count)
    )


def merge_counts(
    totals: DataFrame, delta: DataFrame, key: str = "key", count: str = "count"
) -> DataFrame:
    """Add a table of new counts to earlier totals; keys seen on either side
    are kept, a missing side counts 0.  Stacking and re-aggregating avoids a
    full outer join and works for any number of inputs."""
    both = totals.select(key, count).unionByName(delta.select(key, count))
    return both.groupBy(key).agg(F.sum(count).cast("bigint").alias(count))


def concat_by_key(
    df: DataFrame,
    key: str = "key",
    vals: str = "vals",
    order: str = "row_id",
    extra: Sequence[Column] = (),
    block_rows: int = 4096,
) -> DataFrame:
    """Join each key's arrays end to end in ascending ``order`` (a numeric
    column); null arrays add nothing, null elements stay.  Not an
    element-wise sum.

    Two levels keep every sort small even for a key holding a large share of
    the rows: arrays are first joined within blocks of ``block_rows``
    consecutive ``order`` values, then the block results are joined in block
    order.  ``extra`` aggregates (counts, ...) are computed in the first level
    and must be re-combinable by ``sum``; they are named by their alias.
    """
    block = F.floor(F.col(order) / F.lit(block_rows)).cast("bigint")
    pairs = F.sort_array(
        F.collect_list(F.when(F.col(vals).isNotNull(), F.struct(F.col(order), F.col(vals))))
    )
    level1 = df.groupBy(key, block.alias("_block")).agg(
        F.flatten(F.transform(pairs, lambda p: p[vals])).alias(vals), *extra
    )
    extra_names = [c for c in level1.columns if c not in (key, "_block", vals)]
    blocks = F.sort_array(F.collect_list(F.struct(F.col("_block"), F.col(vals))))
    empty = F.array().cast(df.schema[vals].dataType)
    return level1.groupBy(key).agg(
        F.coalesce(F.flatten(F.transform(blocks, lambda p: p[vals])), empty).alias(vals),
        *[F.sum(c).cast("bigint").alias(c) for c in extra_names],
    )
