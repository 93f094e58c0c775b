"""Event-time window counts over a file stream with a per-file watermark.

Files arrive in order.  When a file arrives, the watermark is the greatest
write time among files that arrived before it, minus a lateness; the file is
dropped when its window ends at or before that watermark, otherwise its
lines count in the window of its write time.  Spark's built-in watermark
moves only between micro-batches; this operator applies the rule file by
file, inside and across micro-batches:

* per micro-batch, files are ordered by (arrival, name) and each file's
  watermark is the prefix maximum of earlier write times (one window over
  the batch's files when they are few, a distributed prefix maximum when a
  batch holds many) combined with the greatest write time of earlier
  batches;
* counts of windows still open are kept as state in ``state_dir``, versioned
  by batch, so a replayed batch starts from the same state;
* a window is emitted to ``out_dir/batch_id=<n>`` in the batch that closes
  it, and dropped from the state.

A stream has no rows of empty files, yet these move the watermark too; they are
taken from a listing of the folder (``arrivals``).

``read_window_counts`` gives the emitted windows plus those still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrank.streaming.derived import running_max_before
from tallyrank.sources.versions import VersionedTable, read_version

HOUR_MICROS = 3_600_000_000

# Up to this many files per micro-batch the prefix maximum is one window;
# larger batches use the distributed prefix maximum.
WINDOW_FILES_MAX = 100_000


def saved_state(spark: SparkSession, state_dir: str, before: int | None = None):
    """(greatest write time, last arrival, counts of open windows) after the
    newest batch, or after the newest one with a number under ``before``."""
    meta = read_version(spark, f"{state_dir}/meta", before)
    if meta is None:
        return None, None, None
    last = meta.first()
    return last["seen"], last["arrived"], read_version(spark, f"{state_dir}/open", last["batch_id"] + 1)


class PerFileWatermarkSink:
    """``foreachBatch`` operator for the per-file watermark (see module)."""

    def __init__(
        self,
        out_dir: str,
        state_dir: str,
        lateness_micros: int = HOUR_MICROS,
        window_micros: int = HOUR_MICROS,
        arrivals: DataFrame | None = None,
    ):
        self.out_dir = out_dir
        self.state_dir = state_dir
        self.open = VersionedTable(f"{state_dir}/open")
        self.meta = VersionedTable(f"{state_dir}/meta")
        self.lateness = int(lateness_micros)
        self.window = int(window_micros)
        self.arrivals = arrivals

    def _with_empty_files(self, files: DataFrame, since: int | None) -> DataFrame:
        """``files`` and the listed ones without lines that arrived between the
        last file of the batch before (``since``) and the last of this one."""
        place = F.struct("arrived_at", "file_name")
        newest = files.agg(F.max(place).alias("newest"))
        listed = self.arrivals.select("file_name", F.unix_micros("written_at").alias("_w"), F.unix_micros("arrived_at").alias("arrived_at"))
        if since is not None:
            listed = listed.where(F.col("arrived_at") >= since)
        listed = listed.join(F.broadcast(newest), place <= F.col("newest")).drop("newest")
        return files.unionByName(listed.join(files.select("file_name"), "file_name", "left_anti"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, arrived, open_prev = saved_state(spark, self.state_dir, batch_id)
        batch = batch.select(
            "file_name", "value",
            F.unix_micros("written_at").alias("_w"),
            F.unix_micros("arrived_at").alias("arrived_at"),
        ).persist()
        try:
            file_rows = batch.groupBy("file_name").agg(
                F.first("_w").alias("_w"), F.first("arrived_at").alias("arrived_at")
            )
            if self.arrivals is not None:
                file_rows = self._with_empty_files(file_rows, arrived)
            file_rows = file_rows.persist()
            order = [F.asc("arrived_at"), F.asc("file_name")]
            if file_rows.count() <= WINDOW_FILES_MAX:
                earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
                files = file_rows.withColumn("_before", F.max("_w").over(earlier))
            else:
                files = running_max_before(file_rows, order, "_w", "_before")
            prior = F.col("_before")
            if seen is not None:
                prior = F.greatest(prior, F.lit(seen))
            start = F.floor(F.col("_w") / self.window) * self.window
            files = files.select(
                "file_name", "_w", start.alias("_start"), prior.alias("_prior")
            ).persist()
            kept = files.where(
                F.col("_prior").isNull()
                | (F.col("_start") + self.window > F.col("_prior") - self.lateness)
            ).select("file_name", "_start")
            counts = (
                batch.join(kept, on="file_name")
                .groupBy("_start", F.col("value").alias("key"))
                .agg(F.count(F.lit(1)).alias("count"))
            )
            if open_prev is not None:
                counts = (
                    counts.unionByName(open_prev)
                    .groupBy("_start", "key")
                    .agg(F.sum("count").cast("bigint").alias("count"))
                )
            batch_max, newest = file_rows.agg(F.max("_w"), F.max("arrived_at")).first()
            arrived = max((v for v in (arrived, newest) if v is not None), default=None)
            new_seen = max(v for v in (seen, batch_max) if v is not None) if (
                seen is not None or batch_max is not None
            ) else None
            counts = counts.persist()
            if new_seen is not None:
                closed = F.col("_start") + self.window <= F.lit(new_seen - self.lateness)
                emitted = counts.where(closed)
                still_open = counts.where(~closed)
            else:
                emitted = counts.where(F.lit(False))
                still_open = counts
            (
                emitted.select(F.timestamp_micros("_start").alias("window_start"), "key", "count")
                .write.mode("overwrite")
                .parquet(f"{self.out_dir}/batch_id={batch_id}")
            )
            self.open.write(still_open, batch_id)
            meta = spark.createDataFrame([(batch_id, new_seen, arrived)], "batch_id bigint, seen bigint, arrived bigint")
            self.meta.write(meta, batch_id)
            counts.unpersist()
            files.unpersist()
            file_rows.unpersist()
        finally:
            batch.unpersist()


def event_time_count_job(
    lines: DataFrame,
    out_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    lateness_micros: int = HOUR_MICROS,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
    arrivals: DataFrame | None = None,
) -> StreamingQuery:
    """Run the per-file watermark counts over ``lines`` (a stream with
    ``file_name``, ``value``, ``written_at``, ``arrived_at``).  ``arrivals``
    lists all files with their times, those without lines included."""
    from tallyrank.streaming.jobs import run

    sink = PerFileWatermarkSink(out_dir, state_dir, lateness_micros, arrivals=arrivals)
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    return run(writer, trigger_seconds, timeout_seconds, available_now)


def read_window_counts(spark: SparkSession, out_dir: str, state_dir: str) -> DataFrame:
    """Emitted windows plus the windows still open in the latest state."""
    emitted = spark.read.parquet(out_dir).select("window_start", "key", "count")
    _, _, opened = saved_state(spark, state_dir)
    if opened is None:
        return emitted
    return emitted.unionByName(opened.select(F.timestamp_micros("_start").alias("window_start"), "key", "count"))
