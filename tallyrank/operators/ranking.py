"""Ranking: global top-K, top-K per group, full ranks within skewed groups,
suffix maxima and rank-by-rank comparison.

Three strategies, picked by what the result needs:

* ``top_k`` -- a global top-K with a small constant K.  ``orderBy().limit()``
  plans as ``TakeOrderedAndProject``: each task keeps K rows, so no range
  shuffle and no full sort.  Ranks are numbered on the K survivors only.
* ``top_k_per_group`` -- a constant K per group.  ``row_number() <= K``
  makes Spark insert a partial ``WindowGroupLimit`` before the shuffle, so a
  hot group reaches its reducer as at most K rows per map task.
* ``rank_rows`` -- dense 1..n positions within groups whose size is
  unbounded (a full ranking, or a per-group K held in a column).  Rows are
  range-partitioned on (group, order), which splits a hot group across many
  tasks; positions are partition-local offsets plus the counts of earlier
  partitions, the way ``zipWithIndex`` numbers rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.joins import broadcast_if_small
from tallyrank.session import work_dir

# Above this K a per-group limit no longer pays off as a partial limit before
# the shuffle (it is Spark's own threshold for inserting WindowGroupLimit).
GROUP_LIMIT_MAX_K = 1000

# Above this K a global top-K is no longer gathered in one task: every row is
# ranked by the distributed numbering instead.
TOP_K_GATHER_MAX = 100_000


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def check_k(k: int) -> int:
    k = int(k)
    if k < 0:
        raise ValueError(f"K must be 0 or more, got {k}")
    return k


def top_k(
    df: DataFrame, k: int, order: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``; ties at the
    cut are not extended.  ``order`` should end in a unique tie-break.

    For a report-sized K each task keeps its best K rows and one task merges
    them; a larger K ranks every row with ``rank_rows`` instead, so no task
    ever holds more than its share."""
    k = check_k(k)
    order_cols = _cols(order)
    if k == 0:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(None).cast("bigint"))
    if k > TOP_K_GATHER_MAX:
        return rank_rows(df, [], order_cols, rank_col).where(F.col(rank_col) <= F.lit(k))
    head = df.orderBy(*order_cols).limit(k)
    ranked = head.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order_cols)).cast("bigint")
    )
    return ranked


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """For each group, the first ``k`` rows by ``order`` ranked from 1.

    Up to ``GROUP_LIMIT_MAX_K`` a partial per-group limit runs before the
    shuffle; a larger K ranks with ``rank_rows``, which splits large groups."""
    k = check_k(k)
    if k > GROUP_LIMIT_MAX_K:
        ranked = rank_rows(df, group, order, rank_col)
        return ranked.where(F.col(rank_col) <= F.lit(k))
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= F.lit(k))
        .withColumn(rank_col, F.col(rank_col).cast("bigint"))
    )


def rank_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Number the rows of every group 1..n by ``order`` (which must end in a
    column unique within the group), for groups of any size.

    Plan: one range shuffle on (group, order) and a partition-local sort; each
    row's position inside its partition comes from
    ``monotonically_increasing_id``; the placed rows are written once as a
    Parquet table in the session's checkpoint folder, which fixes those ids
    and cuts the lineage; a small table of
    (group, partition) counts gives each partition's starting offset per
    group.  That table has at most (groups + partitions) rows and is
    broadcast when a size check shows it small, joined by a shuffle
    otherwise.
    """
    spark = df.sparkSession
    order_cols = _cols(order)
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + order_cols
    path = work_dir(spark, "ranked")
    # Without an explicit count, adaptive execution may merge neighbouring
    # small ranges; merged partitions are still contiguous ranges, which is
    # all the offsets below rely on.
    if buckets:
        placed = df.repartitionByRange(buckets, *sort_cols)
    else:
        placed = df.repartitionByRange(*sort_cols)
    (
        placed
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    placed = spark.read.parquet(path)
    stats = placed.groupBy(*group, "_part").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.select(
        *group,
        "_part",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    # Group values may be null; they are matched null-safely.
    keyed = offsets.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.col("_part").alias("_opart"),
        "_first",
        "_before",
    )
    condition = F.col("_part") == F.col("_opart")
    for i, g in enumerate(group):
        condition = condition & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = placed.join(broadcast_if_small(keyed), on=condition, how="inner")
    return joined.withColumn(
        rank_col, (F.col("_mid") - F.col("_first") + F.col("_before") + 1).cast("bigint")
    ).drop("_part", "_opart", "_mid", "_first", "_before", *[f"_g{i}" for i in range(len(group))])


def top_k_by_column(
    df: DataFrame,
    group: Sequence[str],
    k_col: str,
    order: Sequence[Column | str],
    rank_col: str = "rank",
    k_max: int | None = None,
) -> DataFrame:
    """For each group, its first ``k_col`` rows by ``order`` (K differs per
    group and is carried on every row).

    When the largest K is small, a per-group limit of that K runs before the
    shuffle and the per-row K is applied afterwards; otherwise every row is
    ranked with ``rank_rows``, which is safe for groups of any size.  Pass
    ``k_max`` when it is known from a smaller table; otherwise it is read
    from ``df``.
    """
    if k_max is None:
        k_max = df.agg(F.max(k_col)).first()[0]
    if k_max is None or k_max <= 0:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(None).cast("bigint"))
    if k_max <= GROUP_LIMIT_MAX_K:
        ranked = top_k_per_group(df, group, int(k_max), order, rank_col)
    else:
        ranked = rank_rows(df, group, order, rank_col)
    return ranked.where(F.col(rank_col) <= F.col(k_col))


def suffix_max(
    df: DataFrame,
    group: Sequence[str],
    pos: str,
    value: str,
    k_col: str,
    out: str = "value",
    block_rows: int = 4096,
) -> DataFrame:
    """For each group and each position ``p < min(K, n)`` (``pos`` is 0-based
    and dense), the greatest ``value`` among positions ``p..n-1``.

    Positions at or after ``K-1`` only matter through their maximum, so they
    fold into one row first.  The running maximum from the end is then taken
    in blocks of ``block_rows`` positions: a window inside each block and a
    window over per-block maxima, so no single window sees a whole long list.
    """
    g = F.least(F.col(pos), F.col(k_col) - 1)
    folded = (
        df.where(F.col(k_col) > 0)
        .groupBy(*group, g.alias(pos))
        .agg(F.max(value).alias("_m"))
        .withColumn("_blk", F.floor(F.col(pos) / F.lit(block_rows)).cast("bigint"))
    )
    inside = Window.partitionBy(*group, "_blk").orderBy(F.desc(pos)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = folded.withColumn("_local", F.max("_m").over(inside))
    blocks = folded.groupBy(*group, "_blk").agg(F.max("_m").alias("_bm"))
    later = Window.partitionBy(*group).orderBy(F.desc("_blk")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tails = blocks.select(
        *[F.col(g).alias(f"_t{i}") for i, g in enumerate(group)],
        F.col("_blk").alias("_tblk"),
        F.max("_bm").over(later).alias("_after"),
    )
    condition = F.col("_blk") == F.col("_tblk")
    for i, g in enumerate(group):
        condition = condition & F.col(g).eqNullSafe(F.col(f"_t{i}"))
    joined = local.join(tails, on=condition, how="inner")
    best = F.when(
        F.col("_after").isNull() | (F.col("_local") >= F.col("_after")), F.col("_local")
    ).otherwise(F.col("_after"))
    return joined.select(*group, F.col(pos), best.alias(out))


def compare_rankings(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    expected_col: str = "expected",
    actual_col: str = "actual",
) -> DataFrame:
    """Position-by-position comparison of two rankings joined on ``keys``;
    ``matches`` is null-safe equality, and a position present on one side
    only is kept with a null on the other."""
    joined = expected.join(actual, on=list(keys), how="full")
    return joined.withColumn(
        "matches", F.col(expected_col).eqNullSafe(F.col(actual_col))
    )


def join_ranked(
    df: DataFrame,
    group: Sequence[str],
    rank: str,
    value: str,
    sep: str = ",",
    out: str = "line",
    block_rows: int = 4096,
) -> DataFrame:
    """Join each group's values in ``rank`` order into one ``sep``-separated
    string.  Two levels (blocks of ``block_rows`` ranks, then blocks in
    order) keep each sort small; the final string is inherently one value."""
    blk = F.floor((F.col(rank) - 1) / F.lit(block_rows)).cast("bigint")
    inner = F.sort_array(F.collect_list(F.struct(F.col(rank), F.col(value))))
    level1 = df.groupBy(*group, blk.alias("_blk")).agg(
        F.array_join(F.transform(inner, lambda s: s[value]), sep).alias("_part")
    )
    outer = F.sort_array(F.collect_list(F.struct(F.col("_blk"), F.col("_part"))))
    return level1.groupBy(*group).agg(
        F.array_join(F.transform(outer, lambda s: s["_part"]), sep).alias(out)
    )
