"""Queries over ``news_docs``: an export of a news document collection with a
nested headline record ``head STRUCT<text, url>``.

Extraction rules are in ``tallyrank.operators.extraction``.  Queries that
write (the extraction job, the chunked export, the deduplicated collection,
appends) write under the session's checkpoint folder and return what they
wrote as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.functions.text import epoch_label, escape_breaks, key_count_line, utc_day
from tallyrank.operators import extraction as X
from tallyrank.operators.ranking import rank_rows, top_k
from tallyrank.plans.sqlparts import HEADLINES, WS
from tallyrank.session import work_dir
from tallyrank.sources.documents import append_documents as append_docs
from tallyrank.sources.documents import read_documents
from tallyrank.sources.tables import read_table
from tallyrank.sources.text import write_chunks

CHUNK_ROWS = 50


def news_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "news_docs")


# ------------------------------------------------------------ projection

def headline_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's headline text, trimmed, with its id."""
    return news_docs(spark, base_dir).select("_id", X.headline().alias("text"))


HEADLINE_TEXTS_SQL = f"""
SELECT _id, trim(head.text, '{WS}') AS text FROM news_docs
"""


def headline_marker_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: index of the first marker, the slice ending there when
    it has two characters before it, and whether the row is accepted."""
    c = X.classify_headlines(news_docs(spark, base_dir))
    return c.select(
        "_id",
        "marker_index",
        F.col("province").alias("slice"),
        F.coalesce(F.col("marker_index") >= 2, F.lit(False)).alias("accepted"),
    )


HEADLINE_MARKER_POSITIONS_SQL = f"""
WITH {HEADLINES}
SELECT _id, CAST(p AS BIGINT) AS marker_index, province AS slice, coalesce(p >= 2, false) AS accepted
FROM outcomes
"""


# ------------------------------------------------------------ extraction

def province_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows only: ``_id`` and ``province``, one per document
    occurrence."""
    return X.accepted_provinces(news_docs(spark, base_dir))


PROVINCE_EXTRACTION_SQL = f"""
WITH {HEADLINES}
SELECT _id, province FROM outcomes WHERE outcome = 'accepted'
"""


def extract_provinces_job(
    spark: SparkSession, docs: DataFrame, accepted_dir: str, rejects_dir: str
) -> DataFrame:
    """Extraction job: write accepted rows (``_id``, ``province``) as a
    Parquet table and rejected rows with their reason as a side table
    (both folders must not exist yet); returns the accepted table as
    written."""
    X.accepted_provinces(docs).write.parquet(accepted_dir)
    X.rejected_rows(docs).write.parquet(rejects_dir)
    return spark.read.parquet(accepted_dir)


def province_extraction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the extraction job over ``news_docs`` into fresh folders."""
    out = work_dir(spark, "province-extraction")
    return extract_provinces_job(
        spark, news_docs(spark, base_dir), f"{out}/accepted", f"{out}/rejected"
    )


def province_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose headline yields no province, with the reason."""
    return X.rejected_rows(news_docs(spark, base_dir))


PROVINCE_REJECTS_SQL = f"""
WITH {HEADLINES}
SELECT _id, raw_text AS text, outcome AS reason FROM outcomes WHERE outcome <> 'accepted'
"""


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows were accepted and how many rejected per reason."""
    c = X.classify_headlines(news_docs(spark, base_dir), keep=())
    return c.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))


REJECT_REASON_COUNTS_SQL = f"""
WITH {HEADLINES}
SELECT outcome, count(*) AS n_rows FROM outcomes GROUP BY outcome
"""


# ---------------------------------------------------------------- counts

def province_counts(docs: DataFrame) -> DataFrame:
    """``province``, ``count`` and ``province:count`` lines, by name."""
    counts = X.accepted_provinces(docs, keep=()).groupBy("province").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(
        "province", "count", key_count_line("province", "count").alias("line")
    ).orderBy("province")


def province_counts_from_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province counts over the whole collection in one batch."""
    return province_counts(news_docs(spark, base_dir))


PROVINCE_COUNTS_FROM_DOCS_SQL = f"""
WITH {HEADLINES}
SELECT province, count(*) AS count, province || ':' || CAST(count(*) AS VARCHAR) AS line
FROM outcomes WHERE outcome = 'accepted' GROUP BY province
"""


def top_provinces_from_docs(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` provinces named most often."""
    counts = X.accepted_provinces(news_docs(spark, base_dir), keep=()).groupBy(
        "province"
    ).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.desc("count"), F.asc("province")]).select(
        "rank", "province", "count"
    )


TOP_PROVINCES_FROM_DOCS_SQL = f"""
WITH {HEADLINES},
c AS (SELECT province, count(*) AS count FROM outcomes WHERE outcome = 'accepted' GROUP BY province)
SELECT row_number() OVER (ORDER BY count DESC, province) AS rank, province, count
FROM c ORDER BY count DESC, province LIMIT 5
"""


def province_counts_by_crawl_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC crawl day and province: count and share of the day's
    accepted rows.  The share window runs over the (small) per-day
    aggregates, not over documents."""
    acc = X.accepted_provinces(news_docs(spark, base_dir), keep=("crawled_at",))
    per_day = acc.groupBy(utc_day("crawled_at").alias("day"), "province").agg(
        F.count(F.lit(1)).alias("count")
    )
    day_total = F.sum("count").over(Window.partitionBy("day"))
    return per_day.select("day", "province", "count", (F.col("count") / day_total).alias("share"))


PROVINCE_COUNTS_BY_CRAWL_DAY_SQL = f"""
WITH {HEADLINES},
c AS (SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS day, province, count(*) AS count
      FROM outcomes WHERE outcome = 'accepted' GROUP BY 1, 2)
SELECT day, province, count, count / sum(count) OVER (PARTITION BY day) AS share FROM c
"""


def province_share_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC crawl day and province: its share of the day's accepted
    headlines, its share over the whole collection, and the difference, to
    spot days where a province is over- or under-reported.

    Both shares come from one per-(day, province) aggregate; the overall
    side is reduced to one row per province before the join."""
    acc = X.accepted_provinces(news_docs(spark, base_dir), keep=("crawled_at",))
    per_day = acc.groupBy(utc_day("crawled_at").alias("day"), "province").agg(
        F.count(F.lit(1)).alias("count")
    )
    day_total = F.sum("count").over(Window.partitionBy("day"))
    daily = per_day.select("day", "province", "count", (F.col("count") / day_total).alias("day_share"))
    overall = per_day.groupBy("province").agg(F.sum("count").alias("_all"))
    grand = overall.select(F.sum("_all")).scalar()
    overall = overall.select("province", (F.col("_all") / grand).alias("overall_share"))
    joined = daily.join(overall, on="province")
    return joined.select(
        "day", "province", "count", "day_share", "overall_share",
        (F.col("day_share") - F.col("overall_share")).alias("drift"),
    )


PROVINCE_SHARE_DRIFT_SQL = f"""
WITH {HEADLINES},
c AS (SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS day, province, count(*) AS count
      FROM outcomes WHERE outcome = 'accepted' GROUP BY 1, 2),
d AS (SELECT day, province, count, count / sum(count) OVER (PARTITION BY day) AS day_share FROM c),
o AS (SELECT province, sum(count) / (SELECT sum(count) FROM c) AS overall_share FROM c GROUP BY province)
SELECT d.day, d.province, d.count, d.day_share, o.overall_share, d.day_share - o.overall_share AS drift
FROM d JOIN o USING (province)
"""


# --------------------------------------------------------- deduplication

def distinct_documents_df(docs: DataFrame) -> DataFrame:
    """One row per ``_id``; rows sharing an id are copies, so any one is
    the document."""
    return docs.dropDuplicates(["_id"])


def distinct_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the collection without repeated documents as a table and
    return it."""
    out = work_dir(spark, "distinct-documents")
    distinct_documents_df(news_docs(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


DISTINCT_DOCUMENTS_SQL = """
SELECT DISTINCT ON (_id) * FROM news_docs
"""


def duplicate_documents_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids occurring two or more times, with how often."""
    return (
        news_docs(spark, base_dir)
        .groupBy("_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("crawled_at").alias("crawled_at"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_DOCUMENTS_REPORT_SQL = """
SELECT _id, count(*) AS copies, min(crawled_at) AS crawled_at
FROM news_docs GROUP BY _id HAVING count(*) >= 2
"""


def distinct_document_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province counts over distinct documents only."""
    docs = distinct_documents_df(news_docs(spark, base_dir).select("_id", "head"))
    return X.accepted_provinces(docs, keep=()).groupBy("province").agg(
        F.count(F.lit(1)).alias("n_docs")
    )


DISTINCT_DOCUMENT_PROVINCES_SQL = f"""
WITH {HEADLINES}
SELECT province, count(DISTINCT _id) AS n_docs FROM outcomes WHERE outcome = 'accepted'
GROUP BY province
"""


# ---------------------------------------------------------------- export

def ordered_provinces(docs: DataFrame) -> DataFrame:
    """Accepted provinces numbered ``pos`` 0.. by (crawled_at, _id), with
    ``chunk`` and ``line_no`` for 50-line files.  Repeated documents are
    identical, so their relative order does not change the output."""
    acc = X.accepted_provinces(docs, keep=("_id", "crawled_at"))
    ranked = rank_rows(acc, [], [F.asc("crawled_at"), F.asc("_id")], rank_col="_r")
    pos = F.col("_r") - 1
    return ranked.select(
        "crawled_at",
        "province",
        pos.alias("pos"),
        F.floor(pos / F.lit(CHUNK_ROWS)).cast("bigint").alias("chunk"),
        (pos % F.lit(CHUNK_ROWS)).cast("bigint").alias("line_no"),
    )


def export_provinces_job(docs: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted provinces in document order as 50-line text files,
    one file per ``chunk=<n>`` folder; returns the written rows.  A line break
    inside a name is written as ``escape_breaks`` does."""
    rows = ordered_provinces(docs)
    write_chunks(rows.withColumn("name", escape_breaks("province")), out_dir, "name")
    return rows.select("chunk", "line_no", "province")


def province_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the chunked export of ``news_docs`` into a fresh folder."""
    return export_provinces_job(news_docs(spark, base_dir), work_dir(spark, "province-export"))


PROVINCE_EXPORT_JOB_SQL = f"""
WITH {HEADLINES},
o AS (SELECT province, row_number() OVER (ORDER BY crawled_at, _id) - 1 AS pos
      FROM outcomes WHERE outcome = 'accepted')
SELECT CAST(pos // 50 AS BIGINT) AS chunk, CAST(pos % 50 AS BIGINT) AS line_no, province FROM o
"""


def chunk_file_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export chunk: its size, the time of its first row and the file
    label ``head<epoch seconds>.log``."""
    rows = ordered_provinces(news_docs(spark, base_dir))
    chunks = rows.groupBy("chunk").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("crawled_at", "pos").alias("first_at"),
    )
    return chunks.select("chunk", "n_lines", "first_at", epoch_label("first_at").alias("label"))


CHUNK_FILE_LABELS_SQL = f"""
WITH {HEADLINES},
o AS (SELECT crawled_at, row_number() OVER (ORDER BY crawled_at, _id) - 1 AS pos
      FROM outcomes WHERE outcome = 'accepted'),
c AS (SELECT CAST(pos // 50 AS BIGINT) AS chunk, count(*) AS n_lines, arg_min(crawled_at, pos) AS first_at
      FROM o GROUP BY 1)
SELECT chunk, n_lines, first_at, 'head' || CAST(CAST(floor(epoch_us(first_at) / 1000000) AS BIGINT) AS VARCHAR) || '.log' AS label
FROM c
"""


# ---------------------------------------------------------------- append

def append_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append ``news_docs`` twice to an empty JSON document collection and
    read it back with the table's schema."""
    docs = news_docs(spark, base_dir)
    target = work_dir(spark, "documents")
    append_docs(docs, target)
    append_docs(docs, target)
    return read_documents(spark, target, schema=docs.schema)


APPEND_DOCUMENTS_SQL = """
SELECT * FROM news_docs UNION ALL SELECT * FROM news_docs
"""
