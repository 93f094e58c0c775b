"""A table keyed by one column that takes repeated deliveries.

Each merge appends the delivery, deduplicated by key, as its own immutable
folder ``<target>/_delivery=<id>``; delivery ids sort in merge order.  The
table's content is, per key, the row of the latest delivery holding it: a
matching key is updated and a new key inserted.  A delivery replayed under its
own id is already there and changes nothing, however many came after it.  A merge writes only its own delivery (no rewrite of
earlier data), and Spark's commit protocol makes a delivery's files visible
only when its write completes, so a run stopped midway leaves the table as it
was before that merge.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.sources.tables import read_parquet_or_none

DELIVERY_COL = "_delivery"


def new_delivery_id() -> str:
    """An id that sorts after every id made before it (microsecond clock)."""
    return f"d{time.time_ns() // 1000:020d}"


def merge_delivery(
    df: DataFrame, target: str, key: str, delivery_id: str | None = None
) -> str:
    """Merge ``df`` into the keyed table at ``target``; returns the id.  To
    make a replay safe, name the delivery by ``delivery_id``."""
    delivery_id = delivery_id or new_delivery_id()
    path = f"{target.rstrip('/')}/{DELIVERY_COL}={delivery_id}"
    if read_parquet_or_none(df.sparkSession, path) is None:
        df.dropDuplicates([key]).write.mode("append").parquet(path)
    return delivery_id


def read_keyed_table(spark: SparkSession, target: str, key: str) -> DataFrame:
    """The current content: one row per key from its latest delivery."""
    stored = spark.read.parquet(target)
    cols = [c for c in stored.columns if c != DELIVERY_COL]
    latest = stored.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(DELIVERY_COL)).alias("_row")
    )
    return latest.select("_row.*")
