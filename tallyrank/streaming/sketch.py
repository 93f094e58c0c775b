"""Approximate running counts of streamed lines in a summary of fixed size.

The summary is a count-min sketch: DEPTH rows of WIDTH counters.  A line adds
one to a counter of each row, chosen by a hash.  A key's estimate is the least
of its counters, which is never below its true count, and above it only by what
other keys add to all of them.  Counting the counters is an ordinary streaming
aggregation, so the query's state holds DEPTH * WIDTH rows at most, however many
keys there are, and lines are added up before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrank.sources.versions import read_version
from tallyrank.streaming.jobs import run
from tallyrank.streaming.sinks import TableSink

#: An estimate exceeds the true count by over a thousandth of all lines only if
#: that much falls on the key's counter in every row: less than once in a
#: billion keys with these sizes.
WIDTH = 1 << 16
DEPTH = 5


def counters(key: Column | str, width: int = WIDTH, depth: int = DEPTH) -> Column:
    """The numbers of the counters of ``key``, one in each row."""
    return F.array(*(F.pmod(F.xxhash64(F.lit(row), key), F.lit(width)) + row * width for row in range(depth)))


def sketch_counts_job(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    width: int = WIDTH,
    depth: int = DEPTH,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the summary of all lines as a table (counter, n), replaced after
    every batch."""
    hit = lines.select(F.explode(counters("value", width, depth)).alias("counter"))
    writer = (
        hit.groupBy("counter").agg(F.count(F.lit(1)).alias("n"))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(TableSink(out_dir))
    )
    return run(writer, trigger_seconds, timeout_seconds, available_now, state_partitions)


def estimated_counts(
    spark: SparkSession, sketch_dir: str, keys: DataFrame, width: int = WIDTH, depth: int = DEPTH
) -> DataFrame:
    """``key, count_estimate`` for the distinct ``keys`` (key).  The sketch
    must have been made with the same sizes; a key that was never counted may
    get an estimate above 0."""
    sketch = read_version(spark, sketch_dir)
    if sketch is None:
        return keys.distinct().select("key", F.lit(0).cast("bigint").alias("count_estimate"))
    asked = keys.select("key").distinct().select("key", F.explode(counters("key", width, depth)).alias("counter"))
    # width * depth rows, whatever was counted.
    found = asked.join(F.broadcast(sketch), "counter", "left")
    return found.groupBy("key").agg(F.min(F.coalesce("n", F.lit(0))).alias("count_estimate"))
