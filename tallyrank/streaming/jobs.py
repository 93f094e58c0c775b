"""Streaming jobs over watched folders of text files.

Every job takes its folders as arguments: the watched folder, output
folders and a checkpoint folder that keeps progress and state durably, so a
stopped job resumes where it left off and counts every file exactly once.
``run`` starts a query on a trigger interval and stops it after a time limit
or, with ``available_now``, once the input present at start is drained.

Counting keys use each line exactly as stored: not trimmed, not split into
words; a blank line is the key ``''`` and a leading U+FEFF stays in its key.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyrank.functions.text import strip_ws
from tallyrank.session import bound_listing_parallelism
from tallyrank.operators.aggregates import count_by_key, exact_total
from tallyrank.operators.parse import parse_key_value
from tallyrank.operators.ranking import top_k
from tallyrank.streaming.sinks import (
    BatchDirSink,
    PartitionedBatchSink,
    SnapshotSink,
    TableSink,
)

BOM = "\ufeff"  # byte-order mark


def start(writer: DataStreamWriter, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer``.  ``state_partitions`` sets the number of partitions
    of a stateful query's state for its first run (a query keeps that number
    for its whole life, in its checkpoint); the session's own setting is
    restored once the query has started."""
    spark = SparkSession.active()
    bound_listing_parallelism(spark)
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run(
    writer: DataStreamWriter,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``writer`` and wait.

    With ``available_now`` the query reads what is in the folder when it
    starts and stops by itself.  Otherwise it triggers every
    ``trigger_seconds`` and is stopped after ``timeout_seconds`` (it keeps
    running when that is None)."""
    if available_now:
        query = start(writer.trigger(availableNow=True), state_partitions)
        query.awaitTermination()
    else:
        if trigger_seconds:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        query = start(writer, state_partitions)
        if timeout_seconds is not None:
            query.awaitTermination(timeout_seconds)
            query.stop()
            return query
    if query.exception() is not None:
        raise query.exception()
    return query


def run_until_drained(
    writer: DataStreamWriter,
    trigger_seconds: float = 1.0,
    timeout_seconds: float = 600.0,
    idle_triggers: int = 2,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``writer`` on a processing-time trigger and stop it once
    ``idle_triggers`` consecutive triggers found no new input, or after
    ``timeout_seconds``."""
    query = start(writer.trigger(processingTime=f"{trigger_seconds} seconds"), state_partitions)
    deadline = time.monotonic() + timeout_seconds
    idle = 0
    last_batch = -1
    while time.monotonic() < deadline and query.isActive:
        query.awaitTermination(trigger_seconds)
        progress = query.lastProgress
        if progress and progress["batchId"] != last_batch:
            last_batch = progress["batchId"]
            idle = 0 if progress["numInputRows"] > 0 else idle + 1
        elif progress is not None:
            idle += 1
        if idle >= idle_triggers and not query.status["isDataAvailable"]:
            break
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


# ------------------------------------------------------------ running counts

def running_counts(lines: DataFrame, key: str = "key") -> DataFrame:
    """Streaming counts of every line since the query started (state kept
    in the checkpoint; keys never expire)."""
    return count_by_key(lines.select(F.col("value").alias(key)), key)


def batch_counts(batch: DataFrame) -> DataFrame:
    """Counts of the lines of one micro-batch, starting from zero."""
    return count_by_key(batch.select(F.col("value").alias("key")))


def show_counts(batch: DataFrame, batch_id: int, rows: int) -> None:
    """Print the first ``rows`` counts of a micro-batch (in no set order)."""
    print(f"-- batch {batch_id}")
    batch_counts(batch).show(rows, truncate=False)


def count_snapshot_writer(
    lines: DataFrame,
    snapshot_dir: str,
    checkpoint_dir: str,
    preview_rows: int = 5,
) -> DataStreamWriter:
    """Running line counts that rewrite a sorted ``key:count`` snapshot
    after every batch that adds lines."""
    sink = SnapshotSink(snapshot_dir, preview_rows=preview_rows)
    return (
        running_counts(lines)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
    )


def province_stream_count_job(
    lines: DataFrame,
    snapshot_dir: str,
    checkpoint_dir: str,
    trigger_seconds: float = 10.0,
    timeout_seconds: float | None = 1000.0,
    available_now: bool = True,
    preview_rows: int = 5,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count lines arriving in a watched folder and keep the ``key:count``
    snapshot of all totals.  Resumes from ``checkpoint_dir``."""
    writer = count_snapshot_writer(lines, snapshot_dir, checkpoint_dir, preview_rows)
    return run(writer, trigger_seconds, timeout_seconds, available_now, state_partitions)


def preview_writer(lines: DataFrame, checkpoint_dir: str, rows: int = 5) -> DataStreamWriter:
    """Per-micro-batch line counts printed on the console (first ``rows``
    rows of each batch, in no defined order)."""

    def show(batch: DataFrame, batch_id: int) -> None:
        show_counts(batch, batch_id, rows)

    return lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(show)


def stream_preview_job(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    rows: int = 5,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Console preview of each micro-batch's counts; the counts shown are
    also kept per batch under ``out_dir/batch_id=<n>``."""

    keep = BatchDirSink(out_dir, batch_counts)

    def show_and_keep(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            show_counts(batch, batch_id, rows)
            keep(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(show_and_keep)
    )
    return run(writer, trigger_seconds, timeout_seconds, available_now)


# ---------------------------------------------------- arrival-interval counts

def interval_counts(batch: DataFrame, time_col: str, interval: str) -> DataFrame:
    """The lines of one micro-batch counted per (interval of ``time_col``,
    key).  Intervals are aligned to the epoch."""
    return (
        batch.groupBy(F.window(time_col, interval).alias("w"), F.col("value").alias("key"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("batch_start"),
            F.unix_seconds(F.col("w.start")).alias("batch_epoch"),
            "key",
            "count",
        )
    )


def interval_count_job(
    lines: DataFrame,
    time_col: str,
    interval: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-interval line counts, one output folder per interval
    (``batch_epoch=<seconds>``), read back by ``read_interval_counts``.

    Each micro-batch adds its own counts, so files may arrive in any order
    and however late.  Intervals of empty files only get no folder."""
    sink = PartitionedBatchSink(out_dir, "batch_epoch", lambda b: interval_counts(b, time_col, interval))
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    return run(writer, trigger_seconds, timeout_seconds, available_now)


def interval_count_log_job(
    lines: DataFrame,
    time_col: str,
    interval: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
    stop_when_drained: bool = False,
) -> StreamingQuery:
    """The same counts as a log with one folder per micro-batch, for intervals
    too short to have a folder each.  With ``stop_when_drained`` the query
    triggers every ``trigger_seconds`` and stops once triggers find nothing
    new (or at ``timeout_seconds``)."""
    sink = BatchDirSink(out_dir, lambda b: interval_counts(b, time_col, interval))
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    if stop_when_drained:
        return run_until_drained(writer, trigger_seconds or 1.0, timeout_seconds or 3600.0)
    return run(writer, trigger_seconds, timeout_seconds, available_now)


def read_interval_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per interval and key, summed over the micro-batches that wrote
    them: batch_start, key, count."""
    written = spark.read.parquet(out_dir)
    return written.groupBy("batch_start", "key").agg(F.sum("count").alias("count"))


def per_file_count_job(
    lines: DataFrame,
    file_col: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Line counts per (file, key).  The file source never splits a file
    across micro-batches, so each batch's per-file counts are final and need
    no state; each batch is written to its own folder."""
    sink = BatchDirSink(
        out_dir,
        lambda b: b.groupBy(file_col, F.col("value").alias("key")).agg(
            F.count(F.lit(1)).alias("count")
        ),
    )
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    return run(writer, trigger_seconds, timeout_seconds, available_now)


# ------------------------------------------------------------- derived totals

def top_keys_job(
    lines: DataFrame, k: int, out_dir: str, checkpoint_dir: str,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The ``k`` keys with the highest running counts, rewritten after
    every batch."""
    sink = TableSink(
        out_dir,
        lambda b: top_k(b, k, [F.desc("count"), F.asc("key")]).select("rank", "key", "count"),
    )
    writer = (
        running_counts(lines).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
    )
    return run(writer, trigger_seconds, timeout_seconds, available_now, state_partitions)


def clean_line(value: str = "value") -> F.Column:
    """Remove every U+FEFF, then surrounding white space."""
    return strip_ws(F.translate(F.col(value), BOM, ""))


def normalized_count_job(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Counts of cleaned lines (byte-order marks and padding removed, blank
    lines dropped) with the number of distinct raw lines behind each.

    Streaming state is kept per (cleaned, raw) line, which a distinct count
    needs; each batch folds it to one row per cleaned key."""
    cleaned = lines.select(clean_line().alias("key"), "value").where(F.col("key") != "")
    state = cleaned.groupBy("key", "value").agg(F.count(F.lit(1)).alias("_n"))
    sink = TableSink(
        out_dir,
        lambda b: b.groupBy("key").agg(
            F.sum("_n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("variants")
        ),
    )
    writer = (
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
    )
    return run(writer, trigger_seconds, timeout_seconds, available_now, state_partitions)


def totals_table_job(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    count_col: str = "count",
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running counts of every key kept as a table, replaced after every
    batch."""
    sink = TableSink(out_dir, lambda b: b.withColumnRenamed("count", count_col))
    writer = (
        running_counts(lines).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
    )
    return run(writer, trigger_seconds, timeout_seconds, available_now, state_partitions)


def top_keys_by_sum_job(
    lines: DataFrame,
    k: int,
    out_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    extra_cols: tuple[str, ...] = ("file_name",),
    available_now: bool = True,
    trigger_seconds: float | None = None,
    timeout_seconds: float | None = None,
    state_partitions: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """The top-K-by-sum job run continuously: key,value lines are parsed as
    they arrive; malformed lines go to a quarantine table (file sink,
    exactly once) and valid ones into running exact totals, from which the
    top ``k`` is rewritten after every batch.  Both streams run side by side."""
    parsed = parse_key_value(lines.withColumnRenamed("value", "line"), "line")
    bad = parsed.where(F.col("reason").isNotNull()).select(*extra_cols, "line", "reason")
    quarantine = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
    )
    totals = parsed.where(F.col("reason").isNull()).groupBy("key").agg(exact_total().alias("total"))
    sink = TableSink(
        out_dir,
        lambda b: top_k(b, k, [F.desc("total"), F.asc("key")]).select("rank", "key", "total"),
    )
    ranking = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint_dir}/totals")
        .foreachBatch(sink)
    )
    if available_now:
        quarantine = quarantine.trigger(availableNow=True)
    elif trigger_seconds:
        quarantine = quarantine.trigger(processingTime=f"{trigger_seconds} seconds")
    q1 = start(quarantine)
    q2 = run(ranking, trigger_seconds, timeout_seconds, available_now, state_partitions)
    if available_now:
        q1.awaitTermination()
    elif timeout_seconds is not None:
        q1.stop()
    if q1.exception() is not None:
        raise q1.exception()
    return q1, q2

