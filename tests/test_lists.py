"""List queries against their DuckDB statements of the expected results, and the ranking
operators on small hand-made lists (including K past the list length)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyrank.operators import ranking


def _lists_df(spark, lists_spec):
    rows = []
    line_id = 0
    for list_id, (header, values) in enumerate(lists_spec):
        for line_no, line in enumerate([header, *values]):
            rows.append((line_id, list_id, line_no, line))
            line_id += 1
    return spark.createDataFrame(rows, "line_id long, list_id long, line_no long, line string")


# (header, values, top-K, suffix maxima), compared as text.
GOLDEN = [
    ("7", list("123456789"), "9,8,7,6,5,4,3", "9,9,9,9,9,9,9"),
    ("0", ["4", "2", "1", "12", "8"], "", ""),
    ("3", ["4", "2", "1", "12", "8"], "8,4,2", "8,8,8"),
    ("3", ["9", "3", "7", "5"], "9,7,5", "9,7,7"),
    ("9", ["9", "3", "7", "5"], "9,7,5,3", "9,7,7,5"),
    ("2", ["5", "5", "3"], "5,5", "5,5"),
    (" 2　", [" 10", "", "9 "], "9,10", "9,9"),
]


def test_rank_rows_splits_a_hot_group(spark):
    # One group of 5,000 rows and many small ones, spread over 16 range buckets.
    rows = [(0, i % 97, i) for i in range(5000)] + [(g, g, 0) for g in range(1, 200)]
    df = spark.createDataFrame(rows, "g long, v long, id long")
    got = ranking.rank_rows(df, ["g"], [F.desc("v"), F.asc("id")], buckets=16)
    mine = sorted((r.g, r.rank, r.v, r.id) for r in got.collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.extend((g, i + 1, r[1], r[2]) for i, r in enumerate(members))
    assert mine == sorted(want)


def test_top_k_by_column_falls_back_to_full_ranking(spark):
    rows = [(0, 2000, f"{i:05d}", i) for i in range(3000)] + [(1, 1, "x", 0)]
    df = spark.createDataFrame(rows, "list_id long, k long, value string, line_no long")
    got = ranking.top_k_by_column(df, ["list_id"], "k", [F.desc("value"), F.asc("line_no")])
    counts = {r.list_id: r["count"] for r in got.groupBy("list_id").count().collect()}
    assert counts == {0: 2000, 1: 1}
    top = got.where("list_id = 0 AND rank = 1").first()
    assert top.value == "02999"


def test_suffix_max_blocks_agree_with_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for list_id, n, k in [(0, 50, 100), (1, 50, 10), (2, 1, 1), (3, 30, 30)]:
        for pos in range(n):
            rows.append((list_id, pos, str(rnd.randint(0, 999)), k))
    df = spark.createDataFrame(rows, "list_id long, pos long, value string, k long")
    got = ranking.suffix_max(df, ["list_id"], "pos", "value", "k", block_rows=4)
    mine = sorted((r.list_id, r.pos, r.value) for r in got.collect())
    want = []
    for list_id in range(4):
        vals = [r for r in rows if r[0] == list_id]
        k = vals[0][3]
        for p in range(min(k, len(vals))):
            want.append((list_id, p, max(v[2] for v in vals[p:])))
    assert mine == sorted(want)


def test_large_k_uses_the_distributed_ranking(spark, monkeypatch):
    rows = [(i % 3, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, v long")
    monkeypatch.setattr(ranking, "TOP_K_GATHER_MAX", 10)
    monkeypatch.setattr(ranking, "GROUP_LIMIT_MAX_K", 10)
    top = ranking.top_k(df, 25, [F.desc("v")]).orderBy("rank").collect()
    assert [r.v for r in top] == list(range(2999, 2974, -1))
    per = ranking.top_k_per_group(df, ["g"], 20, [F.desc("v")])
    got = sorted((r.g, r.rank, r.v) for r in per.collect())
    want = sorted(
        (g, i + 1, v)
        for g in range(3)
        for i, v in enumerate(sorted((v for gg, v in rows if gg == g), reverse=True)[:20])
    )
    assert got == want


def test_rank_rows_keeps_null_groups(spark):
    rows = [(None, 3), (None, 1), ("a", 2), ("a", 5), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = sorted(
        ((r.g or ""), r.rank, r.v) for r in ranking.rank_rows(df, ["g"], [F.asc("v")]).collect()
    )
    assert got == [("", 1, 1), ("", 2, 2), ("", 3, 3), ("a", 1, 2), ("a", 2, 5)]


def test_path_segment_is_null_past_the_end(spark):
    from tallyrank.functions.text import path_segment

    df = spark.createDataFrame([("spool/w1/x.log",), ("flat.log",)], "p string")
    assert [r.s for r in df.select(path_segment("p", 1).alias("s")).collect()] == ["w1", None]
