"""Tuple concatenation and the event-value ranking against expected-result SQL."""

from __future__ import annotations

import pytest

from tallyrank.plans import events, pairs
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    ("pair_concat_by_key", pairs.pair_concat_by_key, pairs.PAIR_CONCAT_BY_KEY_SQL),
    ("pair_sum_count_by_key", pairs.pair_sum_count_by_key, pairs.PAIR_SUM_COUNT_BY_KEY_SQL),
    ("top_users_by_event_value", events.top_users_by_event_value,
     events.TOP_USERS_BY_EVENT_VALUE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same_rows(query(spark, base), duck_for(base), sql)


def test_concat_keeps_row_order_across_blocks(spark):
    from tallyrank.operators.aggregates import concat_by_key

    rows = [(i, "a" if i % 3 else "b", [i, None] if i % 5 else None) for i in range(50)]
    df = spark.createDataFrame(rows, "row_id long, key string, vals array<long>")
    got = {r.key: r.vals for r in concat_by_key(df, block_rows=4).collect()}
    for key in ("a", "b"):
        want = []
        for i, k, v in rows:
            if k == key and v is not None:
                want.extend(v)
        assert got[key] == want


def test_first_event_ranking_row(spark):
    got = events.top_users_by_event_value(spark, data_dir("sf0.001")).orderBy("rank").first()
    assert (got.key, round(got.total, 2)) == ("9", 3896.32)
