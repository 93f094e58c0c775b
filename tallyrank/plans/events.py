"""Queries over ``events``: the smallest end-to-end slice of the
top-K-by-sum ranking, keyed by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.ranking import top_k
from tallyrank.sources.tables import read_table


def top_users_by_event_value(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest total event value.

    Each value is rounded to two decimals and summed exactly as a decimal,
    so totals do not depend on partitioning; the key is the user id as text,
    so ties break in text order ('128' before '13').
    """
    events = read_table(spark, base_dir, "events").where(
        F.col("user_id").isNotNull() & F.col("value").isNotNull()
    )
    totals = events.groupBy(F.col("user_id").cast("string").alias("key")).agg(
        F.sum(F.col("value").cast("decimal(18,2)")).cast("double").alias("total")
    )
    return top_k(totals, k, [F.desc("total"), F.asc("key")]).select("rank", "key", "total")


TOP_USERS_BY_EVENT_VALUE_SQL = """
WITH t AS (
  SELECT CAST(user_id AS VARCHAR) AS key,
         CAST(sum(CAST(value AS DECIMAL(18,2))) AS DOUBLE) AS total
  FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY total DESC, key) AS rank, key, total
FROM t ORDER BY total DESC, key LIMIT 10
"""
