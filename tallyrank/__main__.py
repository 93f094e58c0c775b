"""Command-line entry: run a job on folders given as arguments.

    python -m tallyrank top-keys --k 10 --input IN --output OUT --quarantine BAD
    python -m tallyrank top-values --input LISTS --output OUT --quarantine BAD
    python -m tallyrank suffix-max --input LISTS --output OUT --quarantine BAD
    python -m tallyrank count-stream --watch DIR --snapshot SNAP --checkpoint CKPT \\
        [--trigger-seconds 10] [--timeout-seconds 1000] [--available-now]
    python -m tallyrank archive --watch DIR --archive DIR
    python -m tallyrank export-provinces --docs DOCS --date 2026-03-01 --target DIR [--format json]

The session comes from the environment (``spark-submit`` settings or a local
default); ``spark.checkpoint.dir`` should name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tallyrank")
    sub = parser.add_subparsers(dest="job", required=True)

    top = sub.add_parser("top-keys", help="K keys with the largest summed values")
    top.add_argument("--k", type=int, default=10)
    top.add_argument("--input", required=True)
    top.add_argument("--output", required=True)
    top.add_argument("--quarantine")
    top.add_argument("--on-malformed", choices=("quarantine", "fail"), default="quarantine")

    for name, text in (("top-values", "K greatest values per list file"),
                       ("suffix-max", "first K suffix maxima per list file")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--quarantine", required=True)

    stream = sub.add_parser("count-stream", help="running key:count snapshot of a watched folder")
    stream.add_argument("--watch", required=True)
    stream.add_argument("--snapshot", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--trigger-seconds", type=float, default=10.0)
    stream.add_argument("--timeout-seconds", type=float, default=1000.0)
    stream.add_argument("--available-now", action="store_true")
    stream.add_argument("--files-per-trigger", type=int, default=None)
    stream.add_argument("--max-file-age", default=None, help="skip files this much older than the newest, e.g. 7d")
    stream.add_argument("--state-partitions", type=int, default=None)

    archive = sub.add_parser("archive", help="add new files of a watched folder to an archive by arrival day")
    archive.add_argument("--watch", required=True)
    archive.add_argument("--archive", required=True)
    archive.add_argument("--files-per-trigger", type=int, default=None)

    export = sub.add_parser("export-provinces", help="provinces of one crawl day as 50-line files")
    export.add_argument("--docs", required=True, help="document collection: path of a folder or file")
    export.add_argument("--format", default="parquet", help="its format, for example parquet or json")
    export.add_argument("--date", type=date.fromisoformat, required=True, help="UTC crawl day, as 2026-03-01")
    export.add_argument("--target", required=True, help="watched folder that gets the files")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"tallyrank-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.job == "top-keys":
        from tallyrank.plans.jobs import top_keys_job

        top_keys_job(
            spark, args.input, args.k, args.output, args.quarantine, args.on_malformed
        ).show(truncate=False)
    elif args.job in ("top-values", "suffix-max"):
        from tallyrank.plans.jobs import suffix_max_job, top_values_job

        job = top_values_job if args.job == "top-values" else suffix_max_job
        job(spark, args.input, args.output, args.quarantine).show(truncate=False)
    elif args.job == "archive":
        from tallyrank.streaming.archive import archive_job

        archive_job(spark, args.watch, args.archive, args.files_per_trigger)
    elif args.job == "export-provinces":
        from tallyrank.plans.daily_export import export_day_job

        reader = spark.read.format(args.format)
        if args.format == "json":
            # JSON holds no type for the time that the export filters by.
            reader = reader.schema("_id string, head struct<text: string>, crawled_at timestamp")
        done = export_day_job(reader.load(args.docs), args.date, args.target)
        print(f"exported {args.date}" if done else f"{args.date} was exported before")
    else:
        from tallyrank.streaming.files import line_stream
        from tallyrank.streaming.jobs import province_stream_count_job

        lines = line_stream(
            spark, args.watch, max_files_per_trigger=args.files_per_trigger, name_col="file_name",
            max_file_age=args.max_file_age,
        )
        province_stream_count_job(
            lines, args.snapshot, args.checkpoint,
            trigger_seconds=args.trigger_seconds,
            timeout_seconds=args.timeout_seconds,
            available_now=args.available_now,
            state_partitions=args.state_partitions,
        )


if __name__ == "__main__":
    main()
