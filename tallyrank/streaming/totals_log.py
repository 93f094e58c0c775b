"""A running ``key:total`` log appended after every arrival interval.

Files arrive in order and each belongs to the interval (aligned to the epoch)
holding its arrival time; intervals that received only empty files count
too.  After each interval the log gets one row per key counted so far:
``batch_start, key, total, line``.  Keys never expire.

Runs as a ``foreachBatch`` operator over a line stream joined with arrival
times.  Spark's file sources skip zero-byte files, so intervals holding only
empty files are taken from the folder listing (``arrivals``, one row per
file with ``arrived_at``): every listed interval up to the newest one the
stream has reached is logged.
Intervals are in arrival order, but one may continue in the next micro-batch,
so the newest interval of a batch stays pending (with its counts) until a
later interval shows it complete; every other interval of the batch is
appended to ``out_dir/batch_id=<n>``.  State is kept under ``state_dir`` by
batch number, so a replayed batch rewrites the same rows: the counts that each
batch adds to the running totals, merged as they add up, and the pending
interval, of which older versions are removed.  ``read_totals_log`` adds the
pending interval to what was appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrank.functions.text import key_count_line
from tallyrank.operators.joins import broadcast_if_small
from tallyrank.sources.versions import MergedTable, VersionedTable, read_batches, read_version

TOTALS = "totals"
PENDING = "pending"
META = "meta"


def interval_starts(arrivals: DataFrame, step: int) -> DataFrame:
    """Distinct interval starts (epoch microseconds) of listed arrivals."""
    return arrivals.select(
        (F.floor(F.unix_micros("arrived_at") / step) * step).alias("iv")
    ).distinct()


def summed_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("key").agg(F.sum("total").cast("bigint").alias("total"))


def _one_row(spark: SparkSession, **values: int) -> DataFrame:
    return spark.range(1).select(*(F.lit(value).cast("bigint").alias(name) for name, value in values.items()))


def saved_state(spark: SparkSession, state_dir: str, before: int | None = None):
    """(totals, pending counts, pending interval) after the newest batch, or
    after the newest one with a number under ``before``."""
    meta = read_version(spark, f"{state_dir}/{META}", before)
    if meta is None:
        return None, None, None
    last = meta.first()
    totals = read_batches(spark, f"{state_dir}/{TOTALS}", last["batch_id"] + 1)
    pending = read_version(spark, f"{state_dir}/{PENDING}", last["batch_id"] + 1)
    return summed_totals(totals), pending, last["pending"]


class TotalsLogSink:
    def __init__(
        self,
        out_dir: str,
        state_dir: str,
        interval_micros: int = 10_000_000,
        arrivals: DataFrame | None = None,
    ):
        self.out_dir = out_dir
        self.state_dir = state_dir
        self.totals = MergedTable(f"{state_dir}/{TOTALS}", summed_totals)
        self.pending = VersionedTable(f"{state_dir}/{PENDING}")
        self.meta = VersionedTable(f"{state_dir}/{META}")
        self.step = int(interval_micros)
        self.listed = interval_starts(arrivals, self.step) if arrivals is not None else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals, pending, pending_iv = saved_state(spark, self.state_dir, batch_id)
        iv = (F.floor(F.unix_micros("arrived_at") / self.step) * self.step).alias("iv")
        counts = batch.groupBy(iv, F.col("value").alias("key")).agg(F.count(F.lit(1)).alias("count"))
        if pending is not None:
            counts = counts.unionByName(pending).groupBy("iv", "key").agg(
                F.sum("count").cast("bigint").alias("count")
            )
        # The lines are read once; all that follows works on their counts.
        counts = counts.persist()
        try:
            newest = max((v for v in (counts.agg(F.max("iv")).first()[0], pending_iv) if v is not None), default=None)
            if newest is None:
                return
            ivs = counts.select("iv")
            if pending_iv is not None:
                ivs = ivs.unionByName(_one_row(spark, iv=pending_iv))
            if self.listed is not None:
                listed = self.listed
                if pending_iv is not None:
                    listed = listed.where(F.col("iv") > F.lit(pending_iv))
                ivs = ivs.unionByName(listed)
            done = ivs.where(F.col("iv") < F.lit(newest)).distinct()
            known = counts.where(F.col("key").isNotNull())
            emitted_counts = known.where(F.col("iv") < F.lit(newest))
            self._emit(totals, emitted_counts, done, batch_id)
            self.totals.add(emitted_counts.select("key", F.col("count").alias("total")), batch_id)
            self.pending.write(known.where(F.col("iv") == F.lit(newest)), batch_id)
            self.meta.write(_one_row(spark, batch_id=batch_id, pending=newest), batch_id)
        finally:
            counts.unpersist()

    def _emit(self, totals, counts, done, batch_id):
        """Rows for every completed interval of this batch and every key.

        Completed intervals are numbered in time order.  A key's total changes
        only in intervals that have lines of it (keys already in the totals
        start with these in the first one) and is repeated up to the next such
        interval."""
        index = done.select(
            "iv", (F.row_number().over(Window.orderBy("iv")) - 1).cast("int").alias("idx")
        ).persist()
        try:
            n_done = index.count()
            numbered = broadcast_if_small(index)
            changes = counts.join(numbered, on="iv").select("key", "idx", "count")
            if totals is not None and n_done:
                start = totals.select("key", F.lit(0).alias("idx"), F.col("total").alias("count"))
                changes = changes.unionByName(start).groupBy("key", "idx").agg(F.sum("count").alias("count"))
            in_order = Window.partitionBy("key").orderBy("idx")
            until = F.lead("idx", 1, n_done).over(in_order) - 1
            running = changes.select(
                "key", F.sum("count").over(in_order).cast("bigint").alias("total"), F.sequence("idx", until).alias("idx")
            )
            out = running.select("key", "total", F.explode("idx").alias("idx")).join(numbered, on="idx")
            out.select(
                F.timestamp_micros("iv").alias("batch_start"),
                "key",
                "total",
                key_count_line("key", "total").alias("line"),
            ).write.mode("overwrite").parquet(f"{self.out_dir}/batch_id={batch_id}")
        finally:
            index.unpersist()


def totals_log_job(
    lines: DataFrame,
    out_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    arrivals: DataFrame | None = None,
    interval_micros: int = 10_000_000,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append the running ``key:total`` list after every arrival interval."""
    from tallyrank.streaming.jobs import run

    sink = TotalsLogSink(out_dir, state_dir, interval_micros, arrivals)
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    return run(writer, trigger_seconds, timeout_seconds, available_now, state_partitions)


def read_totals_log(
    spark: SparkSession,
    out_dir: str,
    state_dir: str,
    arrivals: DataFrame | None = None,
    interval_micros: int = 10_000_000,
) -> DataFrame:
    """Appended rows plus the pending (newest) interval, and any listed
    intervals after it (empty files only), rendered with the latest totals:
    the full log once the input is drained."""
    appended = spark.read.parquet(out_dir).select("batch_start", "key", "total", "line")
    totals, pending, pending_iv = saved_state(spark, state_dir)
    if totals is None:
        return appended
    merged = (
        totals.select("key", "total")
        .unionByName(pending.select("key", F.col("count").alias("total")))
        .groupBy("key").agg(F.sum("total").cast("bigint").alias("total"))
    )
    tail_ivs = spark.createDataFrame([(pending_iv,)], "iv bigint")
    if arrivals is not None:
        later = interval_starts(arrivals, int(interval_micros))
        later = later.where(F.col("iv") > F.lit(pending_iv))
        tail_ivs = tail_ivs.unionByName(later)
    # Every key appears in every trailing interval: the (short) list of
    # trailing intervals is a scalar subquery, exploded per key.
    tail_list = tail_ivs.select(F.sort_array(F.collect_set("iv"))).scalar()
    tail = merged.select("key", "total", F.explode(tail_list).alias("iv")).select(
        F.timestamp_micros("iv").alias("batch_start"),
        "key",
        "total",
        key_count_line("key", "total").alias("line"),
    )
    return appended.unionByName(tail)
