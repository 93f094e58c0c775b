"""Words and set phrases of the news, found in the text alone.

Chinese is written without spaces.  A string of characters is a phrase where its
parts come together far more often than by chance, while what stands before and
after it varies.  Both follow from how often each string occurs: the characters
after a string are the strings that are one longer, so the text is counted once
and the rest is worked out from the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.plans.news import distinct_documents_df, news_docs
from tallyrank.session import work_dir

#: Most characters in a phrase.
LONGEST = 4
CHARACTER = "[一-鿿]"
#: Unbroken stretches of Chinese characters.
RUN = f"{CHARACTER}+"


def string_counts(texts: DataFrame, longest: int) -> DataFrame:
    """``string, n``: how often each string of up to ``longest`` characters
    occurs in the runs of ``texts`` (text), overlaps included.  Longer strings
    than one character that occur once are left out.

    A string occurs where the longest one that starts there begins with it.  In
    the order of these, those that begin alike are neighbours, so a place gives
    no more strings than it shares with the place before or after it."""
    longest_here = F.regexp_extract_all("text", F.lit(f"(?=({CHARACTER}{{1,{longest}}}))"), F.lit(1))
    near = Window.partitionBy(F.substring("start", 1, 2)).orderBy("start")
    places = texts.select(F.explode(longest_here).alias("start")).select(
        "start", F.lag("start").over(near).alias("before"), F.lead("start").over(near).alias("after")
    )
    shared = F.lit(longest)
    for size in range(longest, 1, -1):
        beginning = F.substring("start", 1, size)
        alike = F.coalesce(F.startswith("before", beginning), F.lit(False)) | F.coalesce(
            F.startswith("after", beginning), F.lit(False)
        )
        shared = F.when((F.length("start") < size) | ~alike, size - 1).otherwise(shared)
    strings = F.array(*(F.when(F.col("shared") >= size, F.substring("start", 1, size)) for size in range(1, longest + 1)))
    found = places.select("start", shared.alias("shared")).select(F.explode(strings).alias("string"))
    return found.filter("string IS NOT NULL").groupBy("string").agg(F.count(F.lit(1)).alias("n"))


def phrases(
    spark: SparkSession, texts: DataFrame, least_count: int = 20, least_cohesion: float = 3.0, least_freedom: float = 1.0
) -> DataFrame:
    """``phrase, count, cohesion, freedom`` for the phrases of ``texts`` (text).

    ``cohesion`` is the least, over all ways to cut the phrase in two, of how
    much more often the parts meet than by chance (a natural logarithm).
    ``freedom`` is the lesser entropy of the characters before and after it;
    the end of a run counts as a character that occurs nowhere else.
    """
    path = work_dir(spark, "string-counts")
    # A longer string that occurs once adds nothing to any sum below.
    string_counts(texts, LONGEST + 1).write.parquet(path)
    counts = spark.read.parquet(path)
    size = F.length("string")
    total = counts.filter(size == 1).select(F.sum("n")).scalar()
    found = counts.filter((F.col("n") >= least_count) & size.between(2, LONGEST)).select(F.col("string").alias("phrase"), "n")

    cut = F.explode(F.sequence(F.lit(1), F.length("phrase") - 1))
    parts = found.select("phrase", "n", cut.alias("at")).select(
        "phrase", "n", F.substring("phrase", F.lit(1), F.col("at")).alias("a"),
        F.substring("phrase", F.col("at") + 1, F.length("phrase")).alias("b"),
    )
    for part in "ab":
        parts = parts.join(counts.select(F.col("string").alias(part), F.col("n").alias(f"n_{part}")), part)
    chance = F.col("n_a").cast("double") * F.col("n_b") / total
    cohesion = parts.groupBy("phrase", "n").agg(F.min(F.log(F.col("n") / chance)).alias("cohesion"))
    cohesion = cohesion.filter(F.col("cohesion") >= least_cohesion)

    # Neighbours that occur c times each of n give the entropy ln n - sum(c ln c) / n.
    longer = counts.filter((size >= 3) & (F.col("n") > 1))
    weight = F.sum(F.col("n") * F.log("n"))
    after = longer.groupBy(F.substring("string", F.lit(1), size - 1).alias("phrase")).agg(weight.alias("after"))
    before = longer.groupBy(F.substring("string", F.lit(2), size).alias("phrase")).agg(weight.alias("before"))
    known = cohesion.join(after, "phrase", "left").join(before, "phrase", "left")
    fixed = F.greatest(F.coalesce("after", F.lit(0.0)), F.coalesce("before", F.lit(0.0)))
    freedom = F.log("n") - fixed / F.col("n")
    return known.select("phrase", F.col("n").alias("count"), "cohesion", freedom.alias("freedom")).filter(
        F.col("freedom") >= least_freedom
    )


def news_phrase_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of the headlines and texts of all news documents."""
    docs = distinct_documents_df(news_docs(spark, base_dir).select("_id", "head", "body"))
    return phrases(spark, docs.select(F.explode(F.array("head.text", "body")).alias("text")))


NEWS_PHRASES_SQL = f"""
WITH docs AS (SELECT DISTINCT ON (_id) * FROM news_docs),
texts AS (SELECT head.text AS t FROM docs UNION ALL SELECT body FROM docs),
runs AS (SELECT unnest(regexp_extract_all(t, '{RUN}')) AS r FROM texts),
starts AS (SELECT r, unnest(range(1, length(r) + 1)) AS i FROM runs),
places AS (SELECT r, i, unnest([1, 2, 3, 4]) AS k FROM starts),
grams AS (
  SELECT substr(r, i, k) AS s, CASE WHEN i > 1 THEN substr(r, i - 1, 1) END AS l,
         CASE WHEN i + k <= length(r) THEN substr(r, i + k, 1) END AS f
  FROM places WHERE i + k - 1 <= length(r)
),
c AS (SELECT s, count(*) AS n FROM grams GROUP BY s),
cuts AS (SELECT s, n, unnest(range(1, length(s))) AS k FROM c WHERE n >= 20 AND length(s) >= 2),
cohesion AS (
  SELECT cuts.s, cuts.n, min(ln(cuts.n * (SELECT sum(n) FROM c WHERE length(s) = 1)::DOUBLE / (a.n::DOUBLE * b.n))) AS cohesion
  FROM cuts JOIN c a ON a.s = substr(cuts.s, 1, k) JOIN c b ON b.s = substr(cuts.s, k + 1) GROUP BY 1, 2
),
sides AS (
  SELECT s, 'l' AS side, l AS x, count(*) AS m FROM grams GROUP BY s, l UNION ALL
  SELECT s, 'f', f, count(*) FROM grams GROUP BY s, f
),
entropy AS (
  SELECT s, side, ln(n) - sum(CASE WHEN x IS NULL THEN 0 ELSE m * ln(m) END) / n AS h
  FROM sides JOIN c USING (s) GROUP BY s, side, n
)
SELECT s AS phrase, n AS count, cohesion, min(h) AS freedom
FROM cohesion JOIN entropy USING (s) WHERE cohesion >= 3 GROUP BY s, n, cohesion HAVING min(h) >= 1
"""
