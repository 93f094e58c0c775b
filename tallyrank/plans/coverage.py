"""What the news of ``news_docs`` covers: provinces named together, and the
topics of each province's news.

Copies of a document (rows with one ``_id``) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.text import marker_slice, strip_ws
from tallyrank.operators.extraction import headline
from tallyrank.plans.news import news_docs
from tallyrank.plans.sqlparts import HEADLINES, WS

# Two characters and the marker, found at every position so that names may
# overlap.  The first one is never the second half of a surrogate pair.
NAME_PATTERN = r"(?s)(?=([^\x{DC00}-\x{DFFF}].省))"


def province_names(text: Column) -> Column:
    """The three characters ending at each marker of ``text``; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(NAME_PATTERN), F.lit(1)), F.array().cast("array<string>"))


def province_comentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of provinces that documents name together, in headline or body,
    and the share of the documents naming either that name both."""
    names = F.array_distinct(F.concat(province_names(headline()), province_names(strip_ws("body"))))
    docs = news_docs(spark, base_dir).select("_id", names.alias("names")).dropDuplicates(["_id"])
    # A name paired with itself counts the documents that name it.
    named = docs.select("names", F.explode("names").alias("province_a"))
    partners = F.filter("names", lambda name: name >= F.col("province_a"))
    pairs = named.select("province_a", F.explode(partners).alias("province_b"))
    counts = pairs.groupBy("province_a", "province_b").agg(F.count(F.lit(1)).alias("n_docs"))
    single = counts.where("province_a = province_b")
    n_a = single.select("province_a", F.col("n_docs").alias("n_a"))
    n_b = single.select("province_b", F.col("n_docs").alias("n_b"))
    both = counts.where("province_a < province_b").join(n_a, "province_a").join(n_b, "province_b")
    overlap = F.col("n_docs") / (F.col("n_a") + F.col("n_b") - F.col("n_docs"))
    return both.select("province_a", "province_b", "n_docs", overlap.alias("overlap"))


PROVINCE_COMENTIONS_SQL = f"""
WITH texts AS (
  SELECT _id, trim(head.text, '{WS}') AS t FROM news_docs
  UNION SELECT _id, trim(body, '{WS}') FROM news_docs
),
places AS (SELECT _id, t, unnest(range(3, length(t) + 1)) AS i FROM texts),
names AS (SELECT DISTINCT _id, substr(t, i - 2, 3) AS name FROM places WHERE substr(t, i, 1) = '省'),
totals AS (SELECT name, count(*) AS n FROM names GROUP BY name),
pairs AS (
  SELECT a.name AS province_a, b.name AS province_b, count(*) AS n_docs
  FROM names a JOIN names b ON a._id = b._id AND a.name < b.name GROUP BY ALL
)
SELECT province_a, province_b, n_docs, n_docs / (x.n + y.n - n_docs) AS overlap
FROM pairs JOIN totals x ON x.name = province_a JOIN totals y ON y.name = province_b
"""


def province_topic_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each province's news has a tag, as a share of its documents
    and relative to the news of all provinces (``lift``)."""
    docs = news_docs(spark, base_dir).select(
        "_id",
        marker_slice(headline()).alias("province"),
        F.array_distinct(F.filter("tags", lambda tag: tag.isNotNull())).alias("tags"),
    )
    docs = docs.where(F.col("province").isNotNull() & (F.size("tags") > 0)).dropDuplicates(["_id"])
    # The row with a null tag counts the province's documents.
    tagged = docs.select("province", F.explode(F.array_append("tags", F.lit(None).cast("string"))).alias("tag"))
    counts = tagged.groupBy("province", "tag").agg(F.count(F.lit(1)).alias("n_docs"))
    provinces = counts.where("tag IS NULL").select("province", F.col("n_docs").alias("n_province"))
    everything = provinces.agg(F.sum("n_province")).scalar()
    pairs = counts.where("tag IS NOT NULL")
    tags = pairs.groupBy("tag").agg(F.sum("n_docs").alias("n_tag"))
    share = F.col("n_docs") / F.col("n_province")
    return pairs.join(provinces, "province").join(tags, "tag").select(
        "province", "tag", "n_docs", share.alias("share"), (share / (F.col("n_tag") / everything)).alias("lift")
    )


PROVINCE_TOPIC_PROFILE_SQL = f"""
WITH {HEADLINES},
docs AS (
  SELECT DISTINCT o._id, o.province, list_sort(list_distinct(n.tags)) AS tags
  FROM outcomes o JOIN news_docs n ON n._id = o._id
  WHERE o.province IS NOT NULL AND len(list_distinct(n.tags)) > 0
),
tagged AS (SELECT province, unnest(tags) AS tag FROM docs),
pairs AS (SELECT province, tag, count(*) AS n_docs FROM tagged GROUP BY ALL),
provinces AS (SELECT province, count(*) AS n_province FROM docs GROUP BY province),
topics AS (SELECT tag, count(*) AS n_tag FROM tagged GROUP BY tag)
SELECT province, tag, n_docs, n_docs / n_province AS share,
       (n_docs / n_province) / (n_tag / (SELECT count(*) FROM docs)) AS lift
FROM pairs JOIN provinces USING (province) JOIN topics USING (tag)
"""
