"""Physical-plan checks: the strategies the queries rely on show up in
``explain`` output, and no query evaluates Python row by row."""

from __future__ import annotations

import contextlib
import io

import pytest

from tallyrank.plans import events, news, pairs, scores, spool
from tests.conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_k_is_take_ordered(spark):
    plan = plan_of(scores.top_keys_by_line_count(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_per_file_top_k_limits_before_the_shuffle(spark):
    plan = plan_of(scores.top_keys_per_file(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_sums_aggregate_partially_and_read_one_column(spark):
    plan = plan_of(scores.key_totals(spark, data_dir("sf0.01")))
    assert plan.count("HashAggregate") >= 2
    assert "ReadSchema: struct<line:string>" in plan


def test_headlines_read_only_the_nested_text(spark):
    plan = plan_of(news.headline_texts(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<_id:string,head:struct<text:string>>" in plan


@pytest.mark.parametrize(
    "query",
    [
        scores.key_totals, scores.parse_score_lines, scores.key_variant_report,
        scores.duplicate_score_files,
        news.reject_reason_counts, news.province_counts_by_crawl_day, spool.spool_integrity_check,
        spool.writer_province_counts, pairs.pair_concat_by_key, events.top_users_by_event_value,
    ],
)
def test_no_python_evaluation(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
