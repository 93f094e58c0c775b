"""The province export run by a schedule: one crawl day at a time.

A run writes the names of one UTC crawl day as 50-line text files into the
folder that the line-count stream watches.  The day's files are written aside
and moved into place together, so the stream never sees half a day.  A day that
is already in place stays as it is: running it again adds nothing.  To export a
day anew, remove its folder first.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.text import unescape_breaks, utc_day
from tallyrank.plans.news import export_provinces_job, news_docs
from tallyrank.plans.sqlparts import HEADLINES
from tallyrank.session import work_dir
from tallyrank.sources.versions import move_folder, path_exists
from tallyrank.streaming.files import split_lines

DAY_MICROS = 86_400_000_000
#: Exports that run side by side where many days are due.
DAYS_AT_ONCE = 8


def export_day_job(docs: DataFrame, day: dt.date, target_dir: str) -> bool:
    """Export the provinces of the documents crawled on ``day`` into
    ``target_dir/crawl_day=<day>/chunk=<n>/``; False if that was done before."""
    spark = docs.sparkSession
    place = f"{target_dir}/crawl_day={day.isoformat()}"
    if path_exists(spark, place):
        return False
    # A range of times, unlike a function of them, reaches the scan as a filter.
    start = (day - dt.date(1970, 1, 1)).days * DAY_MICROS
    crawled = docs.where(
        (F.col("crawled_at") >= F.timestamp_micros(F.lit(start)))
        & (F.col("crawled_at") < F.timestamp_micros(F.lit(start + DAY_MICROS)))
    )
    # Spark passes over folders whose name begins with an underscore.
    unfinished = f"{target_dir}/_export-{uuid.uuid4().hex[:12]}"
    export_provinces_job(crawled, unfinished)
    return move_folder(spark, unfinished, place)


def exported_names(spark: SparkSession, target_dir: str) -> DataFrame:
    """What the exported files hold: crawl_day, file_no, line_no, province."""
    schema = "path string, modificationTime timestamp, length bigint, content binary, crawl_day date, chunk bigint"
    files = spark.read.schema(schema).format("binaryFile").load(target_dir)
    lines = F.posexplode(split_lines(F.decode("content", "UTF-8"))).alias("line_no", "line")
    return files.select("crawl_day", F.col("chunk").alias("file_no"), lines).select(
        "crawl_day", "file_no", F.col("line_no").cast("bigint"), unescape_breaks("line").alias("province")
    )


def scheduled_province_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the export for every crawl day of ``news_docs``, as a schedule would,
    and return the names in the files."""
    docs, target = news_docs(spark, base_dir), work_dir(spark, "daily-export")
    # One row per calendar day.
    days = [row["day"] for row in docs.select(utc_day("crawled_at").alias("day")).distinct().orderBy("day").collect()]
    # The days do not depend on each other, and one alone keeps few cores busy.
    with ThreadPoolExecutor(DAYS_AT_ONCE) as runs:
        list(runs.map(inheritable_thread_target(spark)(lambda day: export_day_job(docs, day, target)), days))
    return exported_names(spark, target)


SCHEDULED_PROVINCE_EXPORT_SQL = f"""
WITH {HEADLINES},
o AS (
  SELECT CAST(crawled_at AT TIME ZONE 'UTC' AS DATE) AS crawl_day, province,
         row_number() OVER (PARTITION BY CAST(crawled_at AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY crawled_at, _id) - 1 AS pos
  FROM outcomes WHERE outcome = 'accepted'
)
SELECT crawl_day, CAST(pos // 50 AS BIGINT) AS file_no, CAST(pos % 50 AS BIGINT) AS line_no, province FROM o
"""
