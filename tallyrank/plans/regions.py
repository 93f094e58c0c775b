"""News documents filed by the province-level region that their headline names.

The marker rule of ``operators.extraction`` cuts three characters before 省; it
misses municipalities, autonomous regions and names without an ending.  Here the
headline is searched for the names themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.plans.news import distinct_documents_df, news_docs
from tallyrank.session import work_dir

#: The province-level regions, without their endings.
REGIONS = (
    "北京", "天津", "河北", "山西", "内蒙古", "辽宁", "吉林", "黑龙江", "上海", "江苏", "浙江", "安徽", "福建", "江西",
    "山东", "河南", "湖北", "湖南", "广东", "广西", "海南", "重庆", "四川", "贵州", "云南", "西藏", "陕西", "甘肃",
    "青海", "宁夏", "新疆", "台湾", "香港", "澳门",
)


def first_region(text: Column | str) -> Column:
    """The region whose name starts earliest in ``text``; null without one."""
    return F.nullif(F.regexp_extract(text, "|".join(REGIONS), 0), F.lit(""))


def file_by_region(docs: DataFrame, out_dir: str) -> None:
    """Write each document once, with all its fields, to ``out_dir/region=<name>/``.
    Documents without a region get a folder of their own."""
    filed = distinct_documents_df(docs).withColumn("region", first_region("head.text"))
    # Ranges split a region that much of the news names, and join the small ones.
    filed.repartitionByRange("region", "_id").write.partitionBy("region").parquet(out_dir)


def region_news_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """File all news by region; returns where each document went."""
    out = work_dir(spark, "news-by-region")
    file_by_region(news_docs(spark, base_dir), out)
    return spark.read.parquet(out).select("_id", "region")


REGION_NEWS_SQL = f"""
SELECT DISTINCT _id, nullif(regexp_extract(head.text, '{"|".join(REGIONS)}'), '') AS region FROM news_docs
"""
