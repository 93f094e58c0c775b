"""Keys of a file stream that rise from one day to the next.

Each line counts for its key on the day it arrived, and against it on the day
after.  Micro-batches only add such changes up, so their result does not depend
on which files came together or in what order, and a late file corrects both of
its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrank.functions.text import utc_day
from tallyrank.operators.ranking import top_k_per_group
from tallyrank.sources.versions import MergedTable, read_batches
from tallyrank.streaming.jobs import run


def _added_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("arrival_day", "key").agg(F.sum("count").alias("count"), F.sum("rise").alias("rise"))


def daily_changes(lines: DataFrame) -> DataFrame:
    """``arrival_day, key, count, rise`` of some lines (value, arrived_at):
    what they add to the key's count on that day and to its rise."""
    counts = lines.groupBy(utc_day("arrived_at").alias("day"), F.col("value").alias("key")).agg(
        F.count(F.lit(1)).alias("n")
    )
    none = F.lit(0).cast("bigint")
    today = F.struct(F.col("day").alias("arrival_day"), F.col("n").alias("count"), F.col("n").alias("rise"))
    tomorrow = F.struct(F.date_add("day", 1).alias("arrival_day"), none.alias("count"), (-F.col("n")).alias("rise"))
    return counts.select("key", F.inline(F.array(today, tomorrow)))


def daily_changes_job(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the daily counts and rises of all keys of a stream of lines
    (value, arrived_at)."""
    table = MergedTable(out_dir, _added_up)
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: table.add(daily_changes(batch), batch_id)
    )
    return run(writer, trigger_seconds, timeout_seconds, available_now)


def trending_keys(spark: SparkSession, changes_dir: str, k: int = 5) -> DataFrame:
    """For each day after the first, the ``k`` keys whose count rose most
    against the calendar day before: arrival_day, rank, key, count, rise."""
    changes = read_batches(spark, changes_dir)
    if changes is None:
        schema = "arrival_day date, rank bigint, key string, count bigint, rise bigint"
        return spark.createDataFrame([], schema)
    first = changes.filter("count > 0").select(F.min("arrival_day")).scalar()
    rising = _added_up(changes).filter((F.col("rise") > 0) & (F.col("arrival_day") > first))
    ranked = top_k_per_group(rising, ["arrival_day"], k, [F.desc("rise"), F.asc("key")])
    return ranked.select("arrival_day", "rank", "key", "count", "rise")
