"""Score-line queries against their DuckDB statements of the expected results, plus laws and
bounds for the approximate ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyrank.plans import scores
from tests.conftest import assert_same_rows, data_dir, duck_for

FOLDERS = ["sf0.01", "odd"]

EXACT = [
    ("key_totals", scores.key_totals, scores.KEY_TOTALS_SQL),
    ("key_total_and_count", scores.key_total_and_count, scores.KEY_TOTAL_AND_COUNT_SQL),
    ("key_value_stats", scores.key_value_stats, scores.KEY_VALUE_STATS_SQL),
    ("key_totals_ranked", scores.key_totals_ranked, scores.KEY_TOTALS_RANKED_SQL),
    ("top_keys_by_line_count", scores.top_keys_by_line_count, scores.TOP_KEYS_BY_LINE_COUNT_SQL),
    ("top_keys_per_file", scores.top_keys_per_file, scores.TOP_KEYS_PER_FILE_SQL),
    ("parse_score_lines", scores.parse_score_lines, scores.PARSE_SCORE_LINES_SQL),
    ("malformed_line_report", scores.malformed_line_report, scores.MALFORMED_LINE_REPORT_SQL),
    ("key_variant_report", scores.key_variant_report, scores.KEY_VARIANT_REPORT_SQL),
    ("duplicate_score_files", scores.duplicate_score_files, scores.DUPLICATE_SCORE_FILES_SQL),
    ("key_totals_by_delivery_day", scores.key_totals_by_delivery_day, scores.KEY_TOTALS_BY_DELIVERY_DAY_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,query,sql", EXACT, ids=[e[0] for e in EXACT])
def test_matches_expected_sql(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same_rows(query(spark, base), duck_for(base), sql)


def test_totals_do_not_depend_on_partitioning(spark):
    from tallyrank.operators.aggregates import sum_by_key
    from tallyrank.operators.parse import valid_key_values

    lines = scores.score_lines(spark, data_dir("sf0.01")).select("line")
    one = {r.key: r.total for r in sum_by_key(valid_key_values(lines.coalesce(1))).collect()}
    many = {r.key: r.total for r in sum_by_key(valid_key_values(lines.repartition(13))).collect()}
    assert one == many


def test_parsed_valid_lines_are_the_summed_lines(spark):
    base = data_dir("odd")
    parsed = scores.parse_score_lines(spark, base)
    n_valid = parsed.where(F.col("reason").isNull()).count()
    counts = scores.key_total_and_count(spark, base)
    assert counts.agg(F.sum("n_lines")).first()[0] == n_valid
    reasons = {r.reason for r in parsed.select("reason").distinct().collect()}
    assert reasons <= {None, "no_comma", "empty_value", "bad_value"}
    assert parsed.count() == scores.score_lines(spark, base).count()


def test_parse_edge_cases(spark):
    from tallyrank.operators.parse import parse_key_value

    # Made-up lines covering each rule.
    rows = [
        ("a,1.5",), ("A,2",), (" a,3",), ("a\t,4",), ("b, 5 ",), ("c,1e2",), ("d,-3.10",),
        ("e,",), ("f,n/a",), ("g,１２",), ("h,nan",), ("i,inf",), ("",), ("noval",),
        ("j,1,2",), (",7",), ("k,.5",), ("l,5.",), ("m,\u30008",),
    ]
    df = spark.createDataFrame(rows, "line string")
    got = {r.line: (r.key, r.value, r.reason) for r in parse_key_value(df).collect()}
    assert got["a,1.5"] == ("a", 1.5, None)
    assert got["A,2"] == ("A", 2.0, None)
    assert got[" a,3"] == (" a", 3.0, None)
    assert got["a\t,4"] == ("a\t", 4.0, None)
    assert got["b, 5 "] == ("b", 5.0, None)
    assert got["c,1e2"] == ("c", 100.0, None)
    assert got["d,-3.10"] == ("d", -3.1, None)
    assert got["e,"] == ("e", None, "empty_value")
    for bad in ("f,n/a", "g,１２", "h,nan", "i,inf", "k,.5", "l,5."):
        assert got[bad][2] == "bad_value", bad
    assert got[""] == (None, None, "no_comma")
    assert got["noval"] == (None, None, "no_comma")
    assert got["j,1,2"] == ("j", 1.0, None)
    assert got[",7"] == ("", 7.0, None)
    assert got["m,\u30008"] == ("m", 8.0, None)
