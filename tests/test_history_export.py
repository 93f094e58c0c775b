"""The top keys after each delivery day, and the daily province export."""

from __future__ import annotations

import datetime as dt
import os
import random
import threading

import pytest

from tallyrank.__main__ import main
from tallyrank.functions.text import escape_breaks, unescape_breaks
from tallyrank.plans import daily_export
from tallyrank.plans.streams import province_count_end_to_end_job

DOCS = "_id string, head struct<text: string>, crawled_at timestamp"


def test_line_breaks_are_coded_reversibly(spark):
    texts = ["", "a\nb", "\\n", "\\\n", "\r\n\\\\", "\\\\n\\r\r", "省"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", escape_breaks("t").alias("line"), unescape_breaks(escape_breaks("t")).alias("back")).collect():
        assert row.back == row.t and not set(row.line) & set("\r\n")


def test_name_with_a_line_break_is_one_key(spark, scratch_dir):
    rows = [(str(i), ("x\n湖省 news" if i % 2 else "湖北省",), dt.datetime(2026, 3, 1)) for i in range(5)]
    paths = [os.path.join(scratch_dir, name) for name in ("watch", "snap", "ck")]
    counts = province_count_end_to_end_job(spark, spark.createDataFrame(rows, DOCS), *paths)
    assert {r.province: r["count"] for r in counts.collect()} == {"\n湖省": 2, "湖北省": 3}


def test_a_day_is_exported_once(spark, scratch_dir):
    """The command for each of two days, one of them twice."""
    docs, target = os.path.join(scratch_dir, "docs"), os.path.join(scratch_dir, "watch")
    rows = [(f"{i:03}", ("湖北省",), dt.datetime(2026, 3, 1 + i // 60, 23, 59, 59)) for i in range(70)]
    rows.append(("x", None, dt.datetime(2026, 3, 4)))
    spark.createDataFrame(rows, DOCS).write.json(docs)

    def files():
        return sorted(
            (os.path.join(folder, name), os.path.getmtime(os.path.join(folder, name)))
            for folder, _, names in os.walk(target) for name in names if name.endswith(".txt")
        )

    for date in ("2026-03-01", "2026-03-02", "2026-03-04"):
        main(["export-provinces", "--docs", docs, "--format", "json", "--date", date, "--target", target])
    before = files()
    assert len(before) == 3
    main(["export-provinces", "--docs", docs, "--format", "json", "--date", "2026-03-01", "--target", target])
    assert files() == before
    got = daily_export.exported_names(spark, target).groupBy("crawl_day", "file_no").count().collect()
    assert sorted(map(tuple, got)) == [(dt.date(2026, 3, 1), 0, 50), (dt.date(2026, 3, 1), 1, 10), (dt.date(2026, 3, 2), 0, 10)]


def test_days_are_exported_side_by_side(spark, scratch_dir, monkeypatch):
    """Each of two days waits for the other before it is exported."""
    rows = [(f"{i}", ("湖北省",), dt.datetime(2026, 3, 1 + i % 2)) for i in range(6)]
    spark.createDataFrame(rows, DOCS).write.parquet(os.path.join(scratch_dir, "news_docs.parquet"))
    both, export = threading.Barrier(2, timeout=60), daily_export.export_day_job

    def when_both_run(*args):
        both.wait()
        return export(*args)

    monkeypatch.setattr(daily_export, "export_day_job", when_both_run)
    got = daily_export.scheduled_province_export(spark, scratch_dir).groupBy("crawl_day").count().collect()
    assert sorted(map(tuple, got)) == [(dt.date(2026, 3, 1), 3), (dt.date(2026, 3, 2), 3)]
