"""Queries on what the news covers, against their DuckDB statements and
hand-worked rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyrank.plans import coverage
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    ("province_comentions", coverage.province_comentions, coverage.PROVINCE_COMENTIONS_SQL),
    ("province_topic_profile", coverage.province_topic_profile, coverage.PROVINCE_TOPIC_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same_rows(query(spark, base), duck_for(base), sql)


def test_names_end_at_every_marker(spark):
    texts = ["湖北省和湖南省", "省省省省", "\U0001f600x省", "本省", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in rows.select("i", coverage.province_names(F.col("t")).alias("n")).collect()}
    assert got == {0: ["湖北省", "湖南省"], 1: ["省省省", "省省省"], 2: ["\U0001f600x省"], 3: [], 4: [], 5: []}
