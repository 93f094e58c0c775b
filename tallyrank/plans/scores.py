"""Queries over ``score_lines``: raw ``key,value`` text lines, one row per
line, with the file each line came from.

Every query takes ``(spark, base_dir)`` where ``base_dir`` holds the tables.
Valid lines and keys follow ``tallyrank.operators.parse``.  The ``*_SQL``
constants are DuckDB statements over the same tables that state each result
independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.functions.text import strip_ws, utc_day
from tallyrank.operators.aggregates import (
    exact_subtotal,
    exact_total,
    sum_by_key,
    sum_count_by_key,
)
from tallyrank.operators.joins import broadcast_if_small
from tallyrank.operators.parse import parse_key_value, valid_key_values
from tallyrank.operators.ranking import rank_rows, top_k, top_k_per_group
from tallyrank.plans.sqlparts import PARSED_SCORES, WS
from tallyrank.session import work_dir
from tallyrank.sources.tables import read_table

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def score_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_lines")


def valid_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines with ``key``, ``value`` and exact ``amount``."""
    return valid_key_values(score_lines(spark, base_dir).select("file_name", "line_no", "line"))


# ---------------------------------------------------------------- totals

def key_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the values of every valid line, per key."""
    return sum_by_key(valid_scores(spark, base_dir))


KEY_TOTALS_SQL = f"""
WITH {PARSED_SCORES}
SELECT key, CAST(sum(amount) AS DOUBLE) AS total FROM valid GROUP BY key
"""


def key_total_and_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the sum of values and the number of valid lines, one pass."""
    return sum_count_by_key(valid_scores(spark, base_dir))


KEY_TOTAL_AND_COUNT_SQL = f"""
WITH {PARSED_SCORES}
SELECT key, CAST(sum(amount) AS DOUBLE) AS total, count(*) AS n_lines FROM valid GROUP BY key
"""


def key_value_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: count, sum, minimum, maximum and mean of its values."""
    stats = valid_scores(spark, base_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        exact_total().alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return stats.select(
        "key", "n_lines", "total", "min_value", "max_value",
        (F.col("total") / F.col("n_lines")).alias("mean_value"),
    )


KEY_VALUE_STATS_SQL = f"""
WITH {PARSED_SCORES}
SELECT key, count(*) AS n_lines, CAST(sum(amount) AS DOUBLE) AS total, min(value) AS min_value,
       max(value) AS max_value, CAST(sum(amount) AS DOUBLE) / count(*) AS mean_value
FROM valid GROUP BY key
"""


def key_totals_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key ranked 1..n by total descending, then key by code point.

    The number of keys grows with the data, so the ranking is a distributed
    range-partitioned numbering rather than a single-task window.
    """
    totals = key_totals(spark, base_dir)
    ranked = rank_rows(totals, [], [F.desc("total"), F.asc("key")])
    return ranked.select("rank", "key", "total")


KEY_TOTALS_RANKED_SQL = f"""
WITH {PARSED_SCORES},
t AS (SELECT key, CAST(sum(amount) AS DOUBLE) AS total FROM valid GROUP BY key)
SELECT row_number() OVER (ORDER BY total DESC, key) AS rank, key, total FROM t
"""


def top_keys_by_line_count(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most valid lines."""
    counts = valid_scores(spark, base_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    return top_k(counts, k, [F.desc("n_lines"), F.asc("key")]).select(
        "rank", "key", "n_lines"
    )


TOP_KEYS_BY_LINE_COUNT_SQL = f"""
WITH {PARSED_SCORES},
c AS (SELECT key, count(*) AS n_lines FROM valid GROUP BY key)
SELECT row_number() OVER (ORDER BY n_lines DESC, key) AS rank, key, n_lines
FROM c ORDER BY n_lines DESC, key LIMIT 10
"""


def top_keys_per_file(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Within each input file, the ``k`` keys with the largest totals.

    Totals are aggregated per (file, key) first; the per-file limit then runs
    partially before the shuffle, so a large file costs at most ``k`` rows
    per task at the final step.
    """
    per_file = valid_scores(spark, base_dir).groupBy("file_name", "key").agg(
        exact_total().alias("total")
    )
    ranked = top_k_per_group(per_file, ["file_name"], k, [F.desc("total"), F.asc("key")])
    return ranked.select("file_name", "rank", "key", "total")


TOP_KEYS_PER_FILE_SQL = f"""
WITH {PARSED_SCORES},
t AS (SELECT file_name, key, CAST(sum(amount) AS DOUBLE) AS total FROM valid GROUP BY file_name, key),
r AS (SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY total DESC, key) AS rank,
             key, total FROM t)
SELECT * FROM r WHERE rank <= 3
"""


# ------------------------------------------------------------- line checks

def parse_score_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line parsed into key and value, or marked malformed with a
    reason (``no_comma``, ``empty_value``, ``bad_value``)."""
    parsed = parse_key_value(score_lines(spark, base_dir).select("line_id", "line"))
    return parsed.select("line_id", "key", "value", "reason")


PARSE_SCORE_LINES_SQL = f"""
WITH {PARSED_SCORES}
SELECT line_id, key, CASE WHEN reason IS NULL THEN CAST(v AS DOUBLE) END AS value, reason
FROM classified
"""


def malformed_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed lines per file and reason, with the first line number."""
    parsed = parse_key_value(score_lines(spark, base_dir).select("file_name", "line_no", "line"))
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


MALFORMED_LINE_REPORT_SQL = f"""
WITH {PARSED_SCORES}
SELECT file_name, reason, count(*) AS n_lines, min(line_no) AS first_line_no
FROM classified WHERE reason IS NOT NULL GROUP BY file_name, reason
"""


def key_variant_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal forms (trimmed, ASCII letters lowered) reached by two or more
    distinct raw keys: inconsistent writers of the same key."""
    per_key = valid_scores(spark, base_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_lines"), *exact_subtotal()
    )
    norm = F.translate(strip_ws("key"), ASCII_UPPER, ASCII_LOWER)
    report = per_key.groupBy(norm.alias("norm_key")).agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        exact_total().alias("total"),
    )
    return report.where(F.col("n_variants") >= 2)


KEY_VARIANT_REPORT_SQL = f"""
WITH {PARSED_SCORES},
n AS (SELECT translate(trim(key, '{WS}'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                       'abcdefghijklmnopqrstuvwxyz') AS norm_key, key, value, amount FROM valid)
SELECT norm_key, count(DISTINCT key) AS n_variants, count(*) AS n_lines, CAST(sum(amount) AS DOUBLE) AS total
FROM n GROUP BY norm_key HAVING count(DISTINCT key) >= 2
"""


def duplicate_score_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose content repeats another file line for line.

    Each file gets a fingerprint: its line count and two order-sensitive
    64-bit hash folds of (line_no, line).  Files sharing a fingerprint are
    candidates; their lines are then compared, place by place, with those of
    the smallest-named file of the group, and only confirmed copies are
    reported.  The lines are read twice: for the fingerprints, which are stored,
    and for the candidates.
    """
    lines = score_lines(spark, base_dir).select("file_name", "line_no", "line")
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("content"), "line", "line_no")).alias("_h2"),
    )
    path = work_dir(spark, "file-prints")
    prints.write.parquet(path)
    prints = spark.read.parquet(path)
    groups = prints.groupBy("n_lines", "_h1", "_h2").agg(
        F.min("file_name").alias("original"), F.count(F.lit(1)).alias("_files")
    ).where(F.col("_files") >= 2)
    candidates = prints.join(groups, on=["n_lines", "_h1", "_h2"]).select("file_name", "original", "n_lines")
    own = F.when(F.col("file_name") == F.col("original"), F.col("line"))
    compared = lines.join(broadcast_if_small(candidates), on="file_name").withColumn(
        "_same", F.col("line").eqNullSafe(F.max(own).over(Window.partitionBy("original", "line_no")))
    )
    files = compared.groupBy("file_name", "original", "n_lines").agg(F.bool_and("_same").alias("_same"))
    confirmed = files.where("_same").withColumn("_files", F.count(F.lit(1)).over(Window.partitionBy("original")))
    return confirmed.where(F.col("_files") >= 2).select("file_name", "original", "n_lines")


DUPLICATE_SCORE_FILES_SQL = """
WITH content AS (
  SELECT file_name, list(line ORDER BY line_no) AS lines, count(*) AS n_lines
  FROM score_lines GROUP BY file_name
),
g AS (
  SELECT file_name, n_lines, min(file_name) OVER (PARTITION BY lines) AS original,
         count(*) OVER (PARTITION BY lines) AS n_files
  FROM content
)
SELECT file_name, original, n_lines FROM g WHERE n_files >= 2
"""


# --------------------------------------------------------------- deliveries

def key_totals_by_delivery_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day on which files were delivered, the sum and number of each
    key's valid lines, to follow totals as files arrive.

    Lines are summed per file before they meet the delivery times.  Lines of
    files that ``score_files`` lacks have a null day.
    """
    n_lines = F.count(F.lit(1)).alias("n_lines")
    per_file = valid_scores(spark, base_dir).groupBy("file_name", "key").agg(*exact_subtotal(), n_lines)
    files = read_table(spark, base_dir, "score_files").select("file_name", utc_day("delivered_at").alias("delivery_day"))
    return (
        per_file.join(broadcast_if_small(files), on="file_name", how="left")
        .groupBy("delivery_day", "key")
        .agg(exact_total().alias("total"), F.sum("n_lines").alias("n_lines"))
    )


KEY_TOTALS_BY_DELIVERY_DAY_SQL = f"""
WITH {PARSED_SCORES}
SELECT CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) AS delivery_day, key,
       CAST(sum(amount) AS DOUBLE) AS total, count(*) AS n_lines
FROM valid LEFT JOIN score_files USING (file_name) GROUP BY 1, 2
"""


# --------------------------------------------------------------- sketches

def approx_distinct_keys(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct keys (relative standard
    deviation ``rsd``) and the exact number of valid lines, in one pass."""
    return valid_scores(spark, base_dir).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("n_keys"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def approx_heavy_hitter_keys(
    spark: SparkSession, base_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Keys holding at least ``min_share`` of the valid lines, with shares.

    Counting per key with a partial aggregate is one pass and needs no
    sketch: the shares are exact, which is within any error bound.  The
    total is a scalar subquery over the (small) per-key counts.
    """
    counts = valid_scores(spark, base_dir).groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    share = F.col("_n") / total
    return counts.select("key", share.alias("share_estimate")).where(
        F.col("share_estimate") >= F.lit(min_share)
    )


def approx_top_keys_by_count(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most valid lines with their counts.  Partial
    aggregation plus a bounded top-K gives exact counts in one pass over the
    lines, which meets any count-error bound."""
    counts = valid_scores(spark, base_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("count_estimate")
    )
    return top_k(counts, k, [F.desc("count_estimate"), F.asc("key")]).select(
        "rank", "key", "count_estimate"
    )


def _quantile_rows(df: DataFrame, col: str, qs: list[float], out: str, accuracy: int) -> DataFrame:
    est = F.percentile_approx(col, qs, accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), est.alias("v"))
    return df.agg(pairs.alias("_p")).select(F.inline("_p")).select(
        F.col("q").cast("double").alias("q"), F.col("v").cast("double").alias(out)
    )


def approx_key_total_quantiles(
    spark: SparkSession, base_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 of the per-key totals (Greenwald-Khanna
    sketch; each estimate is an actual total, rank error about 1/accuracy)."""
    totals = key_totals(spark, base_dir)
    return _quantile_rows(totals, "total", [0.5, 0.9, 0.99], "total_estimate", accuracy)


def approx_amount_quantiles(
    spark: SparkSession, base_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Quantiles 0.01, 0.25, 0.5, 0.75, 0.99 of individual valid values."""
    values = valid_scores(spark, base_dir).select("value")
    return _quantile_rows(
        values, "value", [0.01, 0.25, 0.5, 0.75, 0.99], "value_estimate", accuracy
    )

