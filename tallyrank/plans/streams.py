"""Stream queries that build their own input from the tables: the
end-to-end province count and event-time window counts.

``province_count_end_to_end`` runs the whole chain: extraction from the
document collection, export as 50-line files into a watched folder, and the
streaming count of that folder into a sorted ``province:count`` snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.text import unescape_breaks
from tallyrank.plans.news import export_provinces_job, news_docs
from tallyrank.plans.spool import spool_files, spool_lines
from tallyrank.session import work_dir
from tallyrank.streaming import jobs
from tallyrank.streaming.derived import running_max_before
from tallyrank.streaming.files import line_stream
from tallyrank.streaming.sinks import read_snapshot

HOUR_MICROS = 3_600_000_000


def province_count_end_to_end_job(
    spark: SparkSession,
    docs: DataFrame,
    watch_dir: str,
    snapshot_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Documents to a running ``province:count`` snapshot; returns the final
    snapshot as ``province``, ``count``, ``line``."""
    export_provinces_job(docs, watch_dir)
    lines = line_stream(spark, watch_dir, ["chunk"], max_files_per_trigger=max_files_per_trigger)
    lines = lines.withColumn("value", unescape_breaks("value"))
    jobs.province_stream_count_job(
        lines, snapshot_dir, checkpoint_dir, preview_rows=0,
        state_partitions=max(spark.sparkContext.defaultParallelism, 1),
    )
    return read_snapshot(spark, snapshot_dir, key="province")


def province_count_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """The end-to-end chain over ``news_docs`` in fresh folders."""
    out = work_dir(spark, "province-e2e")
    return province_count_end_to_end_job(
        spark, news_docs(spark, base_dir), f"{out}/watch", f"{out}/snapshot", f"{out}/checkpoint",
        max_files_per_trigger=20_000,
    )


def event_time_window_counts(
    spark: SparkSession, base_dir: str, lateness_hours: float = 1.0
) -> DataFrame:
    """Hourly counts by file write time, dropping files whose window had
    closed when they arrived.

    Files are taken in arrival order (ties by name).  When a file arrives,
    the watermark is the greatest write time among files that arrived
    before it, minus the lateness; the file is dropped when its hour window
    ends at or before that watermark.  This is the per-file form of a
    streaming watermark; the prefix maximum is computed over the whole file
    list as a distributed scan.
    """
    files = spool_files(spark, base_dir).select(
        "file_name", "arrived_at", F.unix_micros("written_at").alias("_w")
    )
    marked = running_max_before(files, [F.asc("arrived_at"), F.asc("file_name")], "_w", "_seen")
    lateness = int(lateness_hours * HOUR_MICROS)
    window_end = (F.floor(F.col("_w") / HOUR_MICROS) + 1) * HOUR_MICROS
    kept = marked.where(
        F.col("_seen").isNull() | (window_end > F.col("_seen") - F.lit(lateness))
    ).select(
        "file_name",
        F.timestamp_micros(F.floor(F.col("_w") / HOUR_MICROS) * HOUR_MICROS).alias("window_start"),
    )
    lines = spool_lines(spark, base_dir).select("file_name", "value")
    return (
        lines.join(kept, on="file_name")
        .groupBy("window_start", F.col("value").alias("key"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


EVENT_TIME_WINDOW_COUNTS_SQL = """
WITH f AS (
  SELECT file_name, epoch_us(written_at) AS w,
         max(epoch_us(written_at)) OVER (ORDER BY arrived_at, file_name
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM spool_files
),
kept AS (
  SELECT file_name, make_timestamp(CAST(floor(w / 3600000000) * 3600000000 AS BIGINT)) AS window_start
  FROM f WHERE seen IS NULL OR (floor(w / 3600000000) + 1) * 3600000000 > seen - 3600000000
)
SELECT window_start, value AS key, count(*) AS count
FROM spool_lines JOIN kept USING (file_name) GROUP BY 1, 2
"""
