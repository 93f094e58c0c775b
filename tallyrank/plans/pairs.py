"""Queries over ``pair_rows``: keyed tuples (arrays of longs).

Keys compare exactly.  Tuples of a key are joined end to end in row order;
this is concatenation, not element-wise addition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.aggregates import concat_by_key
from tallyrank.sources.tables import read_table


def pair_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pair_rows").select("row_id", "key", "vals")


def pair_concat_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, its tuples joined in ascending ``row_id``; null tuples add
    nothing and null elements stay in place."""
    return concat_by_key(pair_rows(spark, base_dir), "key", "vals", "row_id").select(
        "key", "vals"
    )


PAIR_CONCAT_BY_KEY_SQL = """
SELECT key,
       coalesce(flatten(list(vals ORDER BY row_id) FILTER (WHERE vals IS NOT NULL)),
                CAST([] AS BIGINT[])) AS vals
FROM pair_rows GROUP BY key
"""


def pair_sum_count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, in one aggregation: the joined tuples, the number of rows
    (null tuples included) and the number of non-null elements."""
    joined = concat_by_key(
        pair_rows(spark, base_dir), "key", "vals", "row_id",
        extra=[F.count(F.lit(1)).alias("n_rows")],
    )
    n_values = F.size(F.filter("vals", lambda x: x.isNotNull())).cast("bigint")
    return joined.select("key", "vals", "n_rows", n_values.alias("n_values"))


PAIR_SUM_COUNT_BY_KEY_SQL = """
WITH j AS (
  SELECT key,
         coalesce(flatten(list(vals ORDER BY row_id) FILTER (WHERE vals IS NOT NULL)),
                  CAST([] AS BIGINT[])) AS vals,
         count(*) AS n_rows
  FROM pair_rows GROUP BY key
)
SELECT key, vals, n_rows, CAST(len(list_filter(vals, lambda x: x IS NOT NULL)) AS BIGINT) AS n_values
FROM j
"""
