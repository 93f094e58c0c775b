"""Jobs and streams on small inputs built by the tests: the text-folder
top-K job, the list jobs, the chunked export sizes, document appends, and
the watched-folder stream with an empty file and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tallyrank.plans.news import export_provinces_job
from tallyrank.sources.documents import append_documents, read_documents
from tallyrank.sources.text import read_numbered_lines, write_chunks
from tallyrank.streaming import jobs as stream_jobs
from tallyrank.streaming.files import line_stream


def write_file(folder, name, lines, newline_at_end=True):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + ("\n" if newline_at_end and lines else ""))
    return path


# Key,value lines with padding, a third field and exponent notation.
KV_LINES = ["a,1.5", "b,4", "a,3", "c,-2", "d,1e1,ignored", " a,0.25", "e, 4"]


def test_numbered_lines_across_splits(spark, scratch_dir):
    src = os.path.join(scratch_dir, "big")
    lines = [f"line {i}" for i in range(20000)]
    write_file(src, "one.txt", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_numbered_lines(spark, src)
        assert got.rdd.getNumPartitions() > 1
        rows = sorted((r.line_no, r.value) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == list(enumerate(lines))


@pytest.mark.parametrize("n_rows,sizes", [(0, []), (50, [50]), (51, [50, 1]), (120, [50, 50, 20])])
def test_export_chunk_sizes(spark, scratch_dir, n_rows, sizes):
    import datetime as dt

    start = dt.datetime(2026, 3, 1)
    rows = [(f"{i:04d}", ("湖北省武汉市", None), start + dt.timedelta(seconds=i)) for i in range(n_rows)]
    docs = spark.createDataFrame(
        rows, "_id string, head struct<text: string, url: string>, crawled_at timestamp"
    )
    out = os.path.join(scratch_dir, "chunks")
    written = export_provinces_job(docs, out)
    got = sorted(r["count"] for r in written.groupBy("chunk").count().collect())
    assert got == sorted(sizes)
    if n_rows:
        files = read_numbered_lines(spark, out)
        assert files.count() == n_rows


def test_append_documents_twice_keeps_every_row(spark, scratch_dir):
    import datetime as dt

    schema = "_id string, head struct<text: string, url: string>, tags array<string>, crawled_at timestamp"
    ts = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)
    rows = [("x", ("湖北省", None), [], ts), ("y", None, None, ts), ("y", None, None, ts)]
    docs = spark.createDataFrame(rows, schema)
    target = os.path.join(scratch_dir, "coll")
    append_documents(docs, target)
    append_documents(docs, target)
    back = read_documents(spark, target, schema=docs.schema).collect()
    assert len(back) == 6
    assert sorted((r._id, r.crawled_at) for r in back)[0] == ("x", ts)
    assert sum(1 for r in back if r._id == "y") == 4


def test_interval_folders_merge_across_micro_batches(spark, scratch_dir):
    import datetime as dt

    watch = os.path.join(scratch_dir, "watch")
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    files = [
        ("a.log", ["x", "y"], base + dt.timedelta(seconds=1)),
        ("b.log", ["x"], base + dt.timedelta(seconds=5)),
        ("c.log", ["y", "y"], base + dt.timedelta(seconds=12)),
    ]
    for i, (name, lines, _) in enumerate(files):
        path = write_file(watch, name, lines)
        os.utime(path, (1_000 + i, 1_000 + i))
    meta = spark.createDataFrame([(n, t) for n, _, t in files], "file_name string, arrived_at timestamp")
    stream = line_stream(spark, watch, max_files_per_trigger=1, name_col="file_name").join(
        meta, on="file_name"
    )
    out = os.path.join(scratch_dir, "out")
    query = stream_jobs.interval_count_job(stream, "arrived_at", "10 seconds", out, os.path.join(scratch_dir, "ck"))
    assert len(query.recentProgress) >= 3
    got = sorted(
        (r.batch_start, r.key, r["count"]) for r in stream_jobs.read_interval_counts(spark, out).collect()
    )
    first, second = base, base + dt.timedelta(seconds=10)
    assert got == [(first, "x", 2), (first, "y", 1), (second, "y", 2)]
    folders = sorted(d for d in os.listdir(out) if d.startswith("batch_epoch="))
    assert len(folders) == 2


def test_per_file_watermark_matches_brute_force(spark, scratch_dir):
    import datetime as dt
    import random

    from tallyrank.streaming.event_time import event_time_count_job, read_window_counts

    rnd = random.Random(3)
    watch = os.path.join(scratch_dir, "watch")
    t0 = dt.datetime(2026, 3, 1)
    files = []
    for i in range(40):
        arrived = t0 + dt.timedelta(minutes=20 * i)
        late = rnd.random() < 0.25
        written = arrived - dt.timedelta(hours=rnd.choice([3, 5, 9]) if late else 0, seconds=2)
        lines = [rnd.choice(["a", "b", "c"]) for _ in range(rnd.randint(0, 4))]
        files.append((f"f{i:03d}.log", lines, written, arrived))
        path = write_file(watch, f"f{i:03d}.log", lines)
        os.utime(path, (1_000 + i, 1_000 + i))
    meta = spark.createDataFrame(
        [(n, w, a) for n, _, w, a in files], "file_name string, written_at timestamp, arrived_at timestamp"
    )
    stream = line_stream(spark, watch, max_files_per_trigger=7, name_col="file_name").join(meta, "file_name")
    out, state = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "state")
    event_time_count_job(stream, out, state, os.path.join(scratch_dir, "ck"), arrivals=meta)
    got = sorted((r.window_start, r.key, r["count"]) for r in read_window_counts(spark, out, state).collect())

    want: dict = {}
    seen = None
    for _, lines, written, _ in sorted(files, key=lambda f: (f[3], f[0])):
        start = written.replace(minute=0, second=0, microsecond=0)
        end = start + dt.timedelta(hours=1)
        if seen is None or end > seen - dt.timedelta(hours=1):
            for key in lines:
                want[(start, key)] = want.get((start, key), 0) + 1
        seen = written if seen is None else max(seen, written)
    assert got == sorted((s, k, c) for (s, k), c in want.items())


def test_totals_log_across_micro_batches_and_empty_intervals(spark, scratch_dir):
    import datetime as dt

    from tallyrank.streaming.totals_log import read_totals_log, totals_log_job

    watch = os.path.join(scratch_dir, "watch")
    t0 = dt.datetime(2026, 3, 1)
    # (name, lines, seconds after t0); e.log and g.log are empty files.
    spec = [
        ("a.log", ["x"], 1), ("b.log", ["y", "x"], 3), ("c.log", ["x"], 8),
        ("d.log", ["z"], 15), ("e.log", [], 27), ("f.log", ["y"], 41), ("g.log", [], 55),
    ]
    for i, (name, lines, _) in enumerate(spec):
        path = write_file(watch, name, lines)
        os.utime(path, (1_000 + i, 1_000 + i))
    arrivals = spark.createDataFrame(
        [(n, t0 + dt.timedelta(seconds=s)) for n, _, s in spec], "file_name string, arrived_at timestamp"
    )
    stream = line_stream(spark, watch, max_files_per_trigger=2, name_col="file_name").join(
        arrivals, "file_name"
    )
    out, state = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "state")
    totals_log_job(stream, out, state, os.path.join(scratch_dir, "ck"), arrivals=arrivals)
    got = sorted(
        (r.batch_start, r.key, r.total)
        for r in read_totals_log(spark, out, state, arrivals=arrivals).collect()
    )
    want, totals = [], {}
    for start in sorted({s // 10 * 10 for _, _, s in spec}):
        for name, lines, s in spec:
            if s // 10 * 10 == start:
                for key in lines:
                    totals[key] = totals.get(key, 0) + 1
        want.extend((t0 + dt.timedelta(seconds=start), k, v) for k, v in totals.items())
    assert got == sorted(want)


def test_distributed_prefix_max_matches_window(spark):
    import random

    from tallyrank.streaming.derived import running_max_before

    rnd = random.Random(11)
    rows = [(i, rnd.randint(0, 10_000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "pos long, w long")
    got = {r.pos: r.before for r in running_max_before(df, [F.asc("pos")], "w", "before", block_rows=64).collect()}
    best = None
    for pos, w in rows:
        assert got[pos] == best
        best = w if best is None else max(best, w)


def test_command_line_top_keys(spark, scratch_dir):
    from tallyrank.__main__ import main

    src = os.path.join(scratch_dir, "in")
    write_file(src, "p.txt", KV_LINES)
    out = os.path.join(scratch_dir, "out")
    main(["top-keys", "--k", "2", "--input", src, "--output", out,
          "--quarantine", os.path.join(scratch_dir, "bad")])
    assert [r.value for r in spark.read.text(out).collect()] == ["d", "a"]


def test_small_and_large_files_give_the_same_numbered_lines(spark, scratch_dir, monkeypatch):
    import gzip

    from tallyrank.sources import text

    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    contents = {
        "a b.txt": "\ufeff10\r\nx\ry\n\nz", "empty.txt": "", "blank.txt": "\n", "mixed.txt": "q\n\r",
        "mark.txt": "\ufeff", "marks.txt": "\ufeff\ufeffk\n\n", "long.txt": "".join(f"line {i}\n" for i in range(500)),
    }
    for name, content in contents.items():
        with open(os.path.join(src, name), "w", encoding="utf-8", newline="") as f:
            f.write(content)
    with gzip.open(os.path.join(src, "packed.txt.gz"), "wt") as f:
        f.write("un\npacked\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    found = []
    try:
        spark.conf.set(key, "1000")
        for limit in (text.WHOLE_FILE_BYTES, -1):
            monkeypatch.setattr(text, "WHOLE_FILE_BYTES", limit)
            lines = text.stored_lines(spark, src)
            found.append(sorted(map(tuple, text.with_line_numbers(lines, lines).collect())))
            blocks = lines.where("file_path like '%long.txt'").select("_block").distinct().count()
            # Only the line reader takes a file in parts.
            assert (blocks == 1) == (limit > 0)
    finally:
        spark.conf.set(key, before)
    assert found[0] == found[1]


def test_numbered_lines_do_not_depend_on_later_split_sizes(spark, scratch_dir):
    from tallyrank.sources.text import read_numbered_lines

    folder = os.path.join(scratch_dir, "text")
    spark.range(20_000).selectExpr("cast(id as string) AS value").coalesce(1).write.text(folder)
    settings = {"spark.sql.files.openCostInBytes": "1k", "spark.sql.files.minPartitionNum": "3"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        lines = read_numbered_lines(spark, folder)
        spark.conf.set("spark.sql.files.minPartitionNum", "7")
        assert lines.count() == 20_000
        assert lines.filter("line_no != cast(value as bigint)").count() == 0
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_old_files_are_counted(spark, scratch_dir):
    import time

    from tallyrank.streaming.files import line_stream

    folder = os.path.join(scratch_dir, "watched")
    os.makedirs(folder)
    for name, age_days in (("new.log", 0), ("old.log", 30)):
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            f.write("x\n")
        then = time.time() - age_days * 86_400
        os.utime(path, (then, then))
    lines = line_stream(spark, folder, time_col="arrived_at")
    query = lines.writeStream.format("memory").queryName("old_files").trigger(availableNow=True).start()
    query.awaitTermination(60)
    assert spark.table("old_files").where("arrived_at IS NOT NULL").count() == 2


def test_interval_counts_keep_files_read_out_of_order(spark, scratch_dir):
    import datetime as dt

    watch = os.path.join(scratch_dir, "watch")
    t0 = dt.datetime(2026, 3, 1)
    # The file read last arrived a day before the others.
    times = {"a.log": t0 + dt.timedelta(days=1), "b.log": t0 + dt.timedelta(days=1, hours=1), "c.log": t0}
    for i, name in enumerate(times):
        os.utime(write_file(watch, name, ["x"]), (1_000 + i, 1_000 + i))
    meta = spark.createDataFrame(list(times.items()), "file_name string, arrived_at timestamp")
    lines = line_stream(spark, watch, max_files_per_trigger=1, name_col="file_name").join(meta, "file_name")
    for job, out in ((stream_jobs.interval_count_job, "dirs"), (stream_jobs.interval_count_log_job, "log")):
        path = os.path.join(scratch_dir, out)
        job(lines, "arrived_at", "10 seconds", path, os.path.join(scratch_dir, f"{out}-ck"))
        got = {r.batch_start: r["count"] for r in stream_jobs.read_interval_counts(spark, path).collect()}
        assert got == {t: 1 for t in times.values()}


def test_an_empty_file_moves_the_watermark(spark, scratch_dir):
    import datetime as dt

    from tallyrank.streaming.event_time import event_time_count_job, read_window_counts

    watch = os.path.join(scratch_dir, "watch")
    t0 = dt.datetime(2026, 3, 1)
    files = [("a.log", ["x"], 0), ("b.log", [], 9), ("c.log", ["late"], 1)]
    for i, (name, lines, _) in enumerate(files):
        os.utime(write_file(watch, name, lines), (1_000 + i, 1_000 + i))
    meta = spark.createDataFrame(
        [(n, t0 + dt.timedelta(hours=h), t0 + dt.timedelta(hours=10 + i)) for i, (n, _, h) in enumerate(files)],
        "file_name string, written_at timestamp, arrived_at timestamp",
    )
    stream = line_stream(spark, watch, max_files_per_trigger=1, name_col="file_name").join(meta, "file_name")
    out, state = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "state")
    event_time_count_job(stream, out, state, os.path.join(scratch_dir, "ck"), arrivals=meta)
    assert [(r.key, r["count"]) for r in read_window_counts(spark, out, state).collect()] == [("x", 1)]


def test_replaying_an_older_delivery_changes_nothing(spark, scratch_dir):
    from tallyrank.operators.keyed_table import merge_delivery, read_keyed_table

    table = os.path.join(scratch_dir, "keyed")
    old, new = (spark.createDataFrame([("k", v)], "id string, v string") for v in ("old", "new"))
    for delivery, rows in (("d1", old), ("d2", new), ("d1", old)):
        merge_delivery(rows, table, "id", delivery)
    assert [tuple(r) for r in read_keyed_table(spark, table, "id").collect()] == [("k", "new")]


def test_packed_files_read_like_single_ones(spark, scratch_dir):
    single, packed = os.path.join(scratch_dir, "single"), os.path.join(scratch_dir, "packed")
    for name, lines in {"a/x.log": ["\ufeffp", "", " q "], "b.log": ["p", "p"], "c.log": []}.items():
        write_file(single, name, lines)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(single)
    files.withColumn("path", F.replace("path", F.lit(single), F.lit(packed))).write.parquet(packed)
    rows = {}
    for folder in (single, packed):
        lines = line_stream(spark, folder, name_col="file_name", time_col="at", packed=folder == packed).drop("file_path")
        out = os.path.join(scratch_dir, f"out-{folder == packed}")
        writer = lines.writeStream.option("checkpointLocation", f"{out}-ck").option("path", out).format("parquet")
        stream_jobs.run(writer)
        rows[folder] = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert len(rows[single]) == 5 and rows[packed] == rows[single]


def test_small_text_files_are_written_by_many_tasks(spark, scratch_dir):
    rows = spark.range(400).selectExpr("id AS chunk", "0 AS line_no", "'x' AS value")
    write_chunks(rows, scratch_dir + "/out", "value")
    written = spark.read.text(scratch_dir + "/out").select(F.col("_metadata.file_name").alias("f"))
    tasks = written.select(F.regexp_extract("f", "part-([0-9]+)", 1)).distinct().count()
    assert written.count() == 400 and tasks > 1
