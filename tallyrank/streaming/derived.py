"""Distributed scans over ordered file metadata.

``running_max_before`` gives every row the greatest value among rows before
it in a global order (for example, the latest write time seen before a file
arrived), as a distributed prefix maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.ranking import rank_rows


def running_max_before(
    df: DataFrame, order: list, value: str, out: str, block_rows: int = 4096
) -> DataFrame:
    """For every row, the greatest ``value`` among rows strictly before it in
    ``order`` (null for the first row), over the whole table.

    Rows are numbered with ``rank_rows``; maxima are then taken inside blocks
    of ``block_rows`` consecutive rows and across block maxima, so no window
    sees more than a block or the list of blocks.
    """
    numbered = rank_rows(df, [], order, "_pos").withColumn(
        "_blk", F.floor((F.col("_pos") - 1) / F.lit(block_rows)).cast("bigint")
    )
    inside = Window.partitionBy("_blk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = numbered.withColumn("_local", F.max(value).over(inside))
    blocks = numbered.groupBy("_blk").agg(F.max(value).alias("_bm"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select("_blk", F.max("_bm").over(earlier).alias("_prior"))
    joined = local.join(prior, on="_blk")
    best = F.greatest(F.col("_local"), F.col("_prior"))
    return joined.withColumn(out, best).drop("_pos", "_blk", "_local", "_prior")
