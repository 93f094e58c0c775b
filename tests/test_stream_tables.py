"""Tables kept by streams: versions, merged batches, the archive, the sketch and
the daily changes, across stops, repeats and odd input."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from tallyrank.streaming.files import line_stream
from tallyrank.streaming.sketch import estimated_counts, sketch_counts_job
from tallyrank.streaming.totals_log import read_totals_log, totals_log_job
from tallyrank.streaming.trends import daily_changes_job, trending_keys


def write_file(folder, name, lines, when=1_000):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(f"{line}\n" for line in lines))
    os.utime(path, (when, when))


def data_files(folder):
    return [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


@pytest.mark.parametrize("width", [64, 1 << 16])
def test_sketch_bounds_counts_in_fixed_room(spark, scratch_dir, width):
    """Counts by a sketch that is far too small, and by one of full size."""
    rng, watch = random.Random(width), os.path.join(scratch_dir, "watch")
    lines = [f"k{int(3000 * rng.random() ** 3)}" for _ in range(20_000)] + ["", "﻿k1"]
    for i in range(4):
        write_file(watch, f"f{i}.log", lines[i::4], 1_000 + i)
    out = os.path.join(scratch_dir, "sketch")
    stream = line_stream(spark, watch, max_files_per_trigger=2, name_col="file_name")
    query = sketch_counts_job(stream, out, os.path.join(scratch_dir, "ck"), width=width)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 5 * width
    keys = spark.createDataFrame([(k,) for k in lines], "key string")
    got = {r.key: r.count_estimate for r in estimated_counts(spark, out, keys, width=width).collect()}
    counts = Counter(lines)
    assert got.keys() == counts.keys()
    assert all(got[k] >= n for k, n in counts.items())
    if width > 64:
        assert all(got[k] <= n + 0.001 * len(lines) for k, n in counts.items())


@pytest.mark.parametrize("per_batch", [1, 100])
def test_trending_keys(spark, scratch_dir, per_batch):
    """The same result for any batch size; one day has no files at all."""
    rng, watch = random.Random(7), os.path.join(scratch_dir, "watch")
    counts, start = Counter(), dt.date(2026, 3, 1)
    for i in range(12):
        day = start + dt.timedelta(days=rng.choice((0, 1, 3, 4)))
        lines = rng.choices(["a", "b", "c", "", "﻿a", "d"], k=30)
        when = dt.datetime(day.year, day.month, day.day, 23, 59, tzinfo=dt.timezone.utc).timestamp()
        write_file(watch, f"f{i}.log", lines, when)
        counts.update((day, line) for line in lines)
    stream = line_stream(spark, watch, max_files_per_trigger=per_batch, name_col="file_name", time_col="arrived_at")
    out = os.path.join(scratch_dir, "changes")
    daily_changes_job(stream, out, os.path.join(scratch_dir, "ck"))
    want = []
    for day in sorted({d for d, _ in counts})[1:]:
        rises = [(counts[day - dt.timedelta(days=1), k] - n, k, n) for (d, k), n in counts.items() if d == day]
        rising = sorted(r for r in rises if r[0] < 0)[:3]
        want += [(day, rank, k, n, -fall) for rank, (fall, k, n) in enumerate(rising, 1)]
    assert sorted(map(tuple, trending_keys(spark, out, 3).collect())) == want


def test_state_of_the_totals_log_stops_growing(spark, scratch_dir):
    watch, state = os.path.join(scratch_dir, "watch"), os.path.join(scratch_dir, "state")
    sizes = []
    for turn in range(2):
        for i in range(8 * turn, 8 * turn + 8):
            write_file(watch, f"f{i}.log", ["x", "y"], 1_000 + 100 * i)
        stream = line_stream(spark, watch, max_files_per_trigger=1, name_col="file_name", time_col="arrived_at")
        out, ck = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ck")
        totals_log_job(stream, out, state, ck)
        sizes.append(len(data_files(state)))
    assert sizes[1] < 2 * sizes[0]


def test_totals_log_shuffles_into_the_given_partitions(spark, scratch_dir):
    watch, out = os.path.join(scratch_dir, "watch"), os.path.join(scratch_dir, "log")
    for i in range(12):
        write_file(watch, f"f{i}.log", [f"k{i % 5}", "x"], 1_000 + 100 * i)
    stream = line_stream(spark, watch, name_col="file_name", time_col="arrived_at")
    state, ck = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck")
    totals_log_job(stream, out, state, ck, state_partitions=2)
    assert len(data_files(out)) <= 2
    rows = read_totals_log(spark, out, state).where("key in ('x', 'k0')").orderBy("batch_start").collect()
    assert [r.total for r in rows if r.key == "x"] == list(range(1, 13))
    assert [r.total for r in rows if r.key == "k0"] == [1] * 5 + [2] * 5 + [3] * 2
