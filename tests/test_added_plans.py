"""Retention, unusual amounts, news by region and phrases, against SQL and on
small made-up rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from tallyrank.plans import amounts, phrases, regions
from tests.conftest import assert_same_rows, data_dir, duck_for

QUERIES = [
    (amounts.unusual_amounts, amounts.UNUSUAL_AMOUNTS_SQL),
    (regions.region_news_job, regions.REGION_NEWS_SQL),
    (phrases.news_phrase_discovery, phrases.NEWS_PHRASES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=lambda q: getattr(q, "__name__", ""))
def test_same_as_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same_rows(query(spark, base), duck_for(base), sql)


def test_slipped_decimal_points_are_found_in_any_unit(spark):
    """Made-up amounts near 10 for one key, in other units for the next; the
    third has one value only, the fourth too few rows."""
    usual = [8 + i / 10 for i in range(40)]
    rows = [("a", v) for v in usual] + [("a", 1000.0), ("a", 0.1)]
    rows += [("b", 7000 * v) for _, v in rows] + [("c", 5.0)] * 30 + [("d", v) for v in usual[:10]] + [("d", 1000.0)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, key string, value double")
    got = {r.line_id: (r.key, r.score) for r in amounts.unusual_rows(df, 20, 3.5).collect()}
    assert sorted(got) == [40, 41, 82, 83]
    assert got[40][1] == pytest.approx(got[82][1]) and got[41][1] < 0 < got[40][1]


def test_documents_are_filed_whole_and_once(spark, scratch_dir):
    heads = [(" 上海和北京 ",), ("内蒙古自治区",), ("上海",), (None,), None, ("nowhere",)]
    rows = [(str(i), h, dt.datetime(2026, 3, 1)) for i, h in enumerate(heads)]
    docs = spark.createDataFrame(rows + rows[:2], "_id string, head struct<text: string>, crawled_at timestamp")
    regions.file_by_region(docs, f"{scratch_dir}/filed")
    filed = spark.read.parquet(f"{scratch_dir}/filed")
    assert {r._id: r.region for r in filed.collect()} == {
        "0": "上海", "1": "内蒙古", "2": "上海", "3": None, "4": None, "5": None
    }
    assert filed.count() == 6 and set(docs.columns) < set(filed.columns)


def test_phrase_needs_varied_neighbours(spark):
    """A made-up text: 甲乙 stands between many characters, 丙丁 only in 戊丙丁己."""
    around = [chr(0x5000 + i) for i in range(60)]
    text = "".join(f"{a}甲乙{b}戊丙丁己" for a, b in zip(around, reversed(around)))
    found = {r.phrase for r in phrases.phrases(spark, spark.createDataFrame([(text,), (None,), ("",)], "text string"), 20, 1.0, 1.0).collect()}
    assert "甲乙" in found and "戊丙丁己" in found
    assert not found & {"丙丁", "戊丙", "丙丁己"}


def test_strings_are_counted_where_they_repeat(spark):
    """Made-up runs, some ending early, against counting every string; longer
    strings that occur once make no rows."""
    texts = ["甲乙甲乙丙", "乙丙，甲", None, "", "x丙丙丙丙y甲乙甲"]
    runs = [run for text in texts if text for run in re.findall(phrases.RUN, text)]
    every = Counter(run[i : i + k] for run in runs for k in range(1, 4) for i in range(len(run) - k + 1))
    counts = phrases.string_counts(spark.createDataFrame([(t,) for t in texts], "text string"), 3)
    want = {s: n for s, n in every.items() if n > 1 or len(s) == 1}
    assert len(want) < len(every) and {r.string: r.n for r in counts.collect()} == want
