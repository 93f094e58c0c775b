"""Batch queries over the watched folder's files and lines: ``spool_files``
(one row per file: name, write time, arrival time, listed size) and
``spool_lines`` (the lines inside them).

Lines are counted per file before they meet file metadata wherever the
result allows, so joins see one row per file, not one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.functions.text import path_segment
from tallyrank.operators.aggregates import merge_counts as merge_count_tables
from tallyrank.operators.joins import broadcast_if_small
from tallyrank.operators.ranking import rank_rows
from tallyrank.sources.tables import read_table

LATE_SECONDS = 60.0


def spool_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "spool_files")


def spool_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "spool_lines")


def lag_seconds(arrived: str = "arrived_at", written: str = "written_at") -> Column:
    """Arrival minus write time in seconds, microsecond precision."""
    return (F.unix_micros(F.col(arrived)) - F.unix_micros(F.col(written))) / F.lit(1_000_000.0)


def floor_time(ts: str, micros: int) -> Column:
    """A timestamp truncated to a multiple of ``micros`` since the epoch
    (UTC-aligned whatever the session time zone)."""
    m = F.lit(micros)
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / m) * m)


def writer_of(path: str = "file_name") -> Column:
    """The second path segment: ``spool/<writer>/head<secs>.log``."""
    return path_segment(path, 1)


def files_for_join(files: DataFrame) -> DataFrame:
    """File metadata for a join with lines: broadcast when a size check
    shows it small, otherwise left to a shuffle join."""
    return broadcast_if_small(files)


# ----------------------------------------------------------------- files

def late_file_report(
    spark: SparkSession, base_dir: str, threshold: float = LATE_SECONDS
) -> DataFrame:
    """Files that became visible more than ``threshold`` seconds after they
    were written."""
    f = spool_files(spark, base_dir)
    return f.select(
        "file_name", "written_at", "arrived_at", lag_seconds().alias("lag_seconds"), "n_bytes"
    ).where(F.col("lag_seconds") > F.lit(threshold))


LATE_FILE_REPORT_SQL = """
SELECT file_name, written_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(written_at)) / 1e6 AS lag_seconds, n_bytes
FROM spool_files WHERE (epoch_us(arrived_at) - epoch_us(written_at)) / 1e6 > 60
"""


def arrival_lag_by_writer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per writer: files, late files, lower-median and maximum lag.

    The lower median is the lag at position ceil(n/2); lags are numbered
    with the range-partitioned ``rank_rows`` so a writer with most of the
    files is still split across tasks.
    """
    f = spool_files(spark, base_dir).select(
        writer_of().alias("writer"), "file_name", lag_seconds().alias("lag")
    )
    summary = f.groupBy("writer").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("lag") > F.lit(LATE_SECONDS), 1)).alias("n_late"),
        F.max("lag").alias("max_lag"),
    )
    ranked = rank_rows(f, ["writer"], [F.asc("lag"), F.asc("file_name")], rank_col="_r")
    medians = ranked.join(summary.select("writer", "n_files"), on="writer").where(
        F.col("_r") == F.ceil(F.col("n_files") / 2)
    ).select("writer", F.col("lag").alias("median_lag"))
    return summary.join(medians, on="writer").select(
        "writer", "n_files", "n_late", "median_lag", "max_lag"
    )


ARRIVAL_LAG_BY_WRITER_SQL = """
WITH f AS (
  SELECT split_part(file_name, '/', 2) AS writer,
         (epoch_us(arrived_at) - epoch_us(written_at)) / 1e6 AS lag, file_name
  FROM spool_files
),
r AS (SELECT *, row_number() OVER (PARTITION BY writer ORDER BY lag, file_name) AS rn,
             count(*) OVER (PARTITION BY writer) AS n FROM f)
SELECT writer, count(*) AS n_files, count(*) FILTER (WHERE lag > 60) AS n_late,
       max(lag) FILTER (WHERE rn = CAST(ceil(n / 2) AS BIGINT)) AS median_lag, max(lag) AS max_lag
FROM r GROUP BY writer
"""


# ------------------------------------------------------- files and lines

def lines_per_file(lines: DataFrame) -> DataFrame:
    """Per file present in the lines: line count, UTF-8 bytes with one
    newline each, and line-number range."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("value") + 1).cast("bigint").alias("expected_bytes"),
        F.min("line_no").alias("min_line_no"),
        F.max("line_no").alias("max_line_no"),
        F.count_distinct("line_no").alias("distinct_line_no"),
    )


def arrival_volume_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour of arrival: files, empty files, lines and listed bytes."""
    per_file = lines_per_file(spool_lines(spark, base_dir)).select("file_name", "n_lines")
    files = spool_files(spark, base_dir).select("file_name", "arrived_at", "n_bytes")
    joined = files.join(per_file, on="file_name", how="left")
    return joined.groupBy(floor_time("arrived_at", 3_600_000_000).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("n_lines").isNull(), 1)).alias("n_empty"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes"),
    )


ARRIVAL_VOLUME_HOURLY_SQL = """
WITH per_file AS (SELECT file_name, count(*) AS n_lines FROM spool_lines GROUP BY file_name)
SELECT date_trunc('hour', timezone('UTC', f.arrived_at)) AS hour, count(*) AS n_files,
       count(*) FILTER (WHERE p.n_lines IS NULL) AS n_empty,
       CAST(coalesce(sum(p.n_lines), 0) AS BIGINT) AS n_lines, CAST(sum(f.n_bytes) AS BIGINT) AS n_bytes
FROM spool_files f LEFT JOIN per_file p USING (file_name) GROUP BY 1
"""


def spool_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose listed size disagrees with their lines, files whose line
    numbers are not exactly 0..n-1, and lines of files never listed."""
    per_file = lines_per_file(spool_lines(spark, base_dir))
    files = spool_files(spark, base_dir).select("file_name", "n_bytes")
    both = files.withColumn("_listed", F.lit(True)).join(per_file, on="file_name", how="full")
    expected = F.coalesce(F.col("expected_bytes"), F.lit(0)).cast("bigint")
    n = F.col("n_lines")
    gap = n.isNotNull() & (
        (F.col("min_line_no") != 0)
        | (F.col("max_line_no") != n - 1)
        | (F.col("distinct_line_no") != n)
    )
    listed = F.col("_listed").isNotNull()
    problems = F.filter(
        F.array(
            F.when(listed & (F.col("n_bytes") != expected), F.lit("size_mismatch")),
            F.when(listed & gap, F.lit("line_gap")),
            F.when(~listed, F.lit("unknown_file")),
        ),
        lambda p: p.isNotNull(),
    )
    return both.select(
        "file_name", F.explode(problems).alias("problem"), "n_bytes", expected.alias("expected_bytes")
    )


SPOOL_INTEGRITY_CHECK_SQL = """
WITH per_file AS (
  SELECT file_name, count(*) AS n, sum(octet_length(encode(value)) + 1) AS expected_bytes,
         min(line_no) AS lo, max(line_no) AS hi, count(DISTINCT line_no) AS nd
  FROM spool_lines GROUP BY file_name
),
b AS (
  SELECT coalesce(f.file_name, p.file_name) AS file_name, f.n_bytes, f.file_name IS NOT NULL AS listed,
         CAST(coalesce(p.expected_bytes, 0) AS BIGINT) AS expected_bytes,
         p.n IS NOT NULL AND (p.lo <> 0 OR p.hi <> p.n - 1 OR p.nd <> p.n) AS gap
  FROM spool_files f FULL JOIN per_file p ON f.file_name = p.file_name
)
SELECT file_name, 'size_mismatch' AS problem, n_bytes, expected_bytes FROM b WHERE listed AND n_bytes <> expected_bytes
UNION ALL SELECT file_name, 'line_gap', n_bytes, expected_bytes FROM b WHERE listed AND gap
UNION ALL SELECT file_name, 'unknown_file', n_bytes, expected_bytes FROM b WHERE NOT listed
"""


def writer_province_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per writer and key (line as stored): count and share of the writer's
    lines.  The share window runs over per-(writer, key) aggregates."""
    counts = spool_lines(spark, base_dir).groupBy(
        writer_of().alias("writer"), F.col("value").alias("key")
    ).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("writer"))
    return counts.select("writer", "key", "count", (F.col("count") / total).alias("share"))


WRITER_PROVINCE_COUNTS_SQL = """
WITH c AS (SELECT split_part(file_name, '/', 2) AS writer, value AS key, count(*) AS count
           FROM spool_lines GROUP BY 1, 2)
SELECT writer, key, count, count / sum(count) OVER (PARTITION BY writer) AS share FROM c
"""


def lines_with_times(spark: SparkSession, base_dir: str, how: str = "inner") -> DataFrame:
    """Lines with their file's ``written_at`` and ``arrived_at``."""
    files = files_for_join(spool_files(spark, base_dir).select("file_name", "written_at", "arrived_at"))
    return spool_lines(spark, base_dir).select("file_name", "line_no", "value").join(
        files, on="file_name", how=how
    )


def merge_counts(spark: SparkSession, base_dir: str, cut=None) -> DataFrame:
    """Counts of lines of files arriving before ``cut`` merged with counts
    of the rest (default cut: the approximate median arrival time).  The
    merged table equals a single count, whatever the cut."""
    lines = lines_with_times(spark, base_dir, how="left")
    if cut is None:
        cut_col = spool_files(spark, base_dir).select(
            F.percentile_approx(F.unix_micros("arrived_at"), 0.5, 10_000)
        ).scalar()
        early = F.unix_micros("arrived_at") < cut_col
    else:
        early = F.col("arrived_at") < F.lit(cut)
    # Lines of files missing from the listing have no arrival time; they
    # join the later slice so the merge still covers every line.
    keyed = lines.select(F.col("value").alias("key"), F.coalesce(early, F.lit(False)).alias("_early"))
    earlier = keyed.where("_early").groupBy("key").agg(F.count(F.lit(1)).alias("count"))
    delta = keyed.where("NOT _early").groupBy("key").agg(F.count(F.lit(1)).alias("count"))
    return merge_count_tables(earlier, delta)


MERGE_COUNTS_SQL = """
SELECT value AS key, count(*) AS count FROM spool_lines GROUP BY value
"""


def tumbling_written_counts(
    spark: SparkSession, base_dir: str, duration: str = "10 seconds"
) -> DataFrame:
    """Lines per key in fixed windows of the time each file was written,
    however late the file arrived."""
    lines = lines_with_times(spark, base_dir)
    counts = lines.groupBy(F.window("written_at", duration).alias("w"), F.col("value").alias("key")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key", "count"
    )


TUMBLING_WRITTEN_COUNTS_SQL = """
WITH l AS (
  SELECT to_timestamp(floor(epoch_us(f.written_at) / 10000000) * 10) AS ws, value AS key
  FROM spool_lines JOIN spool_files f USING (file_name)
)
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, key, count(*) AS count
FROM l GROUP BY ws, key
"""


def late_lines_by_key(
    spark: SparkSession, base_dir: str, threshold: float = LATE_SECONDS
) -> DataFrame:
    """Per key (line as stored): its lines, how many arrived in files later
    than ``threshold`` seconds after writing, and that late share.  Shows
    which keys late deliveries hold back.  Lines are counted per (file, key)
    first, so the file metadata meets one row per file and key."""
    per_file = spool_lines(spark, base_dir).groupBy("file_name", F.col("value").alias("key")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    files = files_for_join(
        spool_files(spark, base_dir).select(
            "file_name", (lag_seconds() > F.lit(threshold)).alias("_late")
        )
    )
    joined = per_file.join(files, on="file_name", how="left")
    summary = joined.groupBy("key").agg(
        F.sum("_n").cast("bigint").alias("n_lines"),
        F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(0)).cast("bigint").alias("n_late"),
    )
    return summary.select("key", "n_lines", "n_late", (F.col("n_late") / F.col("n_lines")).alias("late_share"))


LATE_LINES_BY_KEY_SQL = """
WITH j AS (
  SELECT l.value AS key,
         (epoch_us(f.arrived_at) - epoch_us(f.written_at)) / 1e6 > 60 AS late
  FROM spool_lines l LEFT JOIN spool_files f USING (file_name)
)
SELECT key, count(*) AS n_lines, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM j GROUP BY key
"""


def writer_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per writer folder and UTC arrival day: files, lines and distinct
    keys received, to compare producers over time.  Lines are reduced to
    (file, key) counts before they meet file metadata; distinct keys are
    counted by a second aggregation over (writer, day, key)."""
    files = files_for_join(
        spool_files(spark, base_dir).select(
            "file_name",
            writer_of().alias("writer"),
            F.date_from_unix_date(
                F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int")
            ).alias("day"),
        )
    )
    per_file = spool_lines(spark, base_dir).groupBy("file_name", F.col("value").alias("key")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keyed = per_file.join(files, on="file_name").groupBy("writer", "day", "key").agg(
        F.sum("_n").alias("_n")
    )
    lines = keyed.groupBy("writer", "day").agg(
        F.sum("_n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_keys")
    )
    n_files = files.groupBy("writer", "day").agg(F.count(F.lit(1)).alias("n_files"))
    both = n_files.join(lines, on=["writer", "day"], how="left")
    return both.select(
        "writer",
        "day",
        "n_files",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
    )


WRITER_DAILY_VOLUME_SQL = """
WITH f AS (
  SELECT file_name, split_part(file_name, '/', 2) AS writer,
         CAST(timezone('UTC', arrived_at) AS DATE) AS day
  FROM spool_files
),
l AS (
  SELECT f.writer, f.day, count(*) AS n_lines, count(DISTINCT value) AS n_keys
  FROM spool_lines JOIN f USING (file_name) GROUP BY 1, 2
)
SELECT f.writer, f.day, count(*) AS n_files,
       CAST(coalesce(max(l.n_lines), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(max(l.n_keys), 0) AS BIGINT) AS n_keys
FROM f LEFT JOIN l ON f.writer = l.writer AND f.day = l.day
GROUP BY f.writer, f.day
"""
