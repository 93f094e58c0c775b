"""Amounts that are unusual for their key, such as a slipped decimal point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.joins import broadcast_if_small
from tallyrank.operators.parse import valid_key_values
from tallyrank.operators.ranking import rank_rows
from tallyrank.plans.scores import score_lines
from tallyrank.plans.sqlparts import PARSED_SCORES

#: Scales a median distance so that scores compare with standard deviations.
NORMAL_QUARTILE = 0.6745


def medians(rows: DataFrame, value: str, name: str) -> DataFrame:
    """``key`` and its median ``value``, the lower one of an even number.  Rows
    are ranked over many tasks, so a key may hold any share of them."""
    ranked = rank_rows(rows.select("key", value, "line_id"), ["key"], [F.asc(value), F.asc("line_id")])
    middle = rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / 2).alias("rank"))
    return ranked.join(broadcast_if_small(middle), ["key", "rank"]).select("key", F.col(value).alias(name))


def unusual_rows(rows: DataFrame, least_rows: int, least_score: float) -> DataFrame:
    """The ``rows`` (line_id, key, value above 0) that lie far from their key's
    median, with the median as ``usual`` and the ``score``."""
    often = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_rows).select("key")
    rows = rows.join(broadcast_if_small(often), "key")
    rows = rows.join(broadcast_if_small(medians(rows, "value", "usual")), "key")
    rows = rows.withColumn("off", F.log(F.col("value") / F.col("usual"))).withColumn("distance", F.abs("off"))
    spread = medians(rows, "distance", "spread").filter("spread > 0")
    score = NORMAL_QUARTILE * F.col("off") / F.col("spread")
    scored = rows.join(broadcast_if_small(spread), "key").withColumn("score", score)
    return scored.filter(F.abs("score") > least_score).select("line_id", "key", "value", "usual", "score")


def unusual_amounts(spark: SparkSession, base_dir: str, least_rows: int = 20, least_score: float = 3.5) -> DataFrame:
    """Valid lines whose amount is far above or below what their key usually
    has, in proportion: ten times as much counts like a tenth."""
    valid = valid_key_values(score_lines(spark, base_dir).select("line_id", "line")).filter("value > 0")
    return unusual_rows(valid.select("line_id", "key", "value"), least_rows, least_score)


UNUSUAL_AMOUNTS_SQL = f"""
WITH {PARSED_SCORES},
v AS (SELECT line_id, key, value, count(*) OVER (PARTITION BY key) AS n FROM valid WHERE value > 0),
u AS (SELECT *, quantile_disc(value, 0.5) OVER (PARTITION BY key) AS usual FROM v WHERE n >= 20),
s AS (SELECT *, quantile_disc(abs(ln(value / usual)), 0.5) OVER (PARTITION BY key) AS spread FROM u)
SELECT line_id, key, value, usual, 0.6745 * ln(value / usual) / spread AS score
FROM s WHERE spread > 0 AND abs(0.6745 * ln(value / usual) / spread) > 3.5
"""
