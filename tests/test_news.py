"""News-document queries against their DuckDB statements of the expected results, the extraction
golden cases, the export round trip and the keyed delivery table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyrank.operators import extraction as X
from tallyrank.operators.keyed_table import merge_delivery, read_keyed_table
from tallyrank.plans import news, streams
from tallyrank.sources.text import read_numbered_lines
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    ("headline_texts", news.headline_texts, news.HEADLINE_TEXTS_SQL),
    ("headline_marker_positions", news.headline_marker_positions, news.HEADLINE_MARKER_POSITIONS_SQL),
    ("province_extraction_job", news.province_extraction_job, news.PROVINCE_EXTRACTION_SQL),
    ("province_rejects", news.province_rejects, news.PROVINCE_REJECTS_SQL),
    ("reject_reason_counts", news.reject_reason_counts, news.REJECT_REASON_COUNTS_SQL),
    ("province_counts_from_docs", news.province_counts_from_docs, news.PROVINCE_COUNTS_FROM_DOCS_SQL),
    ("top_provinces_from_docs", news.top_provinces_from_docs, news.TOP_PROVINCES_FROM_DOCS_SQL),
    ("province_counts_by_crawl_day", news.province_counts_by_crawl_day,
     news.PROVINCE_COUNTS_BY_CRAWL_DAY_SQL),
    ("distinct_documents", news.distinct_documents, news.DISTINCT_DOCUMENTS_SQL),
    ("duplicate_documents_report", news.duplicate_documents_report,
     news.DUPLICATE_DOCUMENTS_REPORT_SQL),
    ("distinct_document_provinces", news.distinct_document_provinces,
     news.DISTINCT_DOCUMENT_PROVINCES_SQL),
    ("province_export_job", news.province_export_job, news.PROVINCE_EXPORT_JOB_SQL),
    ("chunk_file_labels", news.chunk_file_labels, news.CHUNK_FILE_LABELS_SQL),
    ("append_documents", news.append_documents, news.APPEND_DOCUMENTS_SQL),
    ("province_count_end_to_end", streams.province_count_end_to_end,
     news.PROVINCE_COUNTS_FROM_DOCS_SQL),
    ("province_share_drift", news.province_share_drift, news.PROVINCE_SHARE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same_rows(query(spark, base), duck_for(base), sql)


# Headline, province, reject reason.
GOLDEN = [
    ("湖北省武汉市", "湖北省", None),
    (" \t江苏省南京市 ", "江苏省", None),
    ("黑龙江省哈尔滨市", "龙江省", None),
    ("来自广东省和湖南省", "广东省", None),
    ("为了节省开支", "了节省", None),
    ("北京市海淀区", None, "no_marker"),
    ("", None, "no_marker"),
    ("省政府", None, "short_prefix"),
    ("本省和湖南省", None, "short_prefix"),
    ("　　省政府", None, "short_prefix"),
    (" \r\n湖南省长沙市　", "湖南省", None),
    (None, None, "null_text"),
]


def test_extraction_golden_cases(spark):
    rows = [(str(i), (text, None)) for i, (text, _, _) in enumerate(GOLDEN)]
    rows.append((str(len(GOLDEN)), None))
    docs = spark.createDataFrame(rows, "_id string, head struct<text: string, url: string>")
    acc = {r._id: r.province for r in X.accepted_provinces(docs).collect()}
    rej = {r._id: r.reason for r in X.rejected_rows(docs).collect()}
    for i, (_, province, reason) in enumerate(GOLDEN):
        assert acc.get(str(i)) == province, i
        assert rej.get(str(i)) == reason, i
    assert rej[str(len(GOLDEN))] == "null_text"
    assert len(acc) + len(rej) == len(rows)


def test_export_files_read_back_in_order(spark, scratch_dir):
    docs = news.news_docs(spark, data_dir("sf0.01"))
    out = os.path.join(scratch_dir, "export")
    written = news.export_provinces_job(docs, out)
    lines = read_numbered_lines(spark, out).withColumn(
        "chunk", F.regexp_extract("file_path", r"chunk=(\d+)", 1).cast("bigint")
    )
    back = [(r.chunk, r.line_no, r.value) for r in lines.collect()]
    want = [(r.chunk, r.line_no, r.province) for r in written.collect()]
    assert sorted(back) == sorted(want)
    sizes = sorted(r["count"] for r in lines.groupBy("chunk").count().collect())
    assert all(s == 50 for s in sizes[1:]) and 0 < sizes[0] <= 50
    chunk_dirs = [d for d in os.listdir(out) if d.startswith("chunk=")]
    assert len(chunk_dirs) == len(sizes)
    for d in chunk_dirs:
        files = [f for f in os.listdir(os.path.join(out, d)) if f.startswith("part-")]
        assert len(files) == 1


def test_keyed_table_merge_replay_and_update(spark, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    schema = "_id string, province string"
    first = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "y")], schema)
    second = spark.createDataFrame([("b", "z"), ("c", "w")], schema)
    merge_delivery(first, target, "_id")
    merge_delivery(second, target, "_id")
    before = sorted(tuple(r) for r in read_keyed_table(spark, target, "_id").collect())
    assert before == [("a", "x"), ("b", "z"), ("c", "w")]
    merge_delivery(second, target, "_id")
    after = sorted(tuple(r) for r in read_keyed_table(spark, target, "_id").collect())
    assert after == before


def test_keyed_table_ignores_an_uncommitted_delivery(spark, scratch_dir):
    import shutil

    target = os.path.join(scratch_dir, "table")
    schema = "_id string, province string"
    merge_delivery(spark.createDataFrame([("a", "x")], schema), target, "_id")
    # A second delivery stopped before its commit: its data files still sit
    # under the writer's _temporary folder, as a crashed run leaves them.
    staged = os.path.join(scratch_dir, "staged")
    spark.createDataFrame([("a", "changed"), ("b", "y")], schema).write.parquet(staged)
    pending = os.path.join(target, "_delivery=d99999999999999999999", "_temporary", "0")
    os.makedirs(pending)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(staged, name), pending)
    rows = sorted(tuple(r) for r in read_keyed_table(spark, target, "_id").collect())
    assert rows == [("a", "x")]
