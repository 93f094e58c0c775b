"""Watched folders as line streams.

New files of a folder become micro-batches of lines.  By default each file is
read whole (as bytes, decoded as UTF-8) and split at newlines, which keeps
every line exactly as stored.  (Hadoop's line
reader drops a byte-order mark at the start of a file, so a leading U+FEFF
would otherwise vanish from the first line's key.)  Reading whole files suits
folders of many small files (such as 50-line chunks); ``whole_files=False``
streams large files line by line instead.  Where small files arrive by the
hundred thousand, opening them costs more than their lines do.  A collector can
deliver them ``packed``: Parquet files with one row per small file and the
columns of Spark's binaryFile source, read in the same way.  The file source takes
files in modification-time order and never splits one file across two
micro-batches.  Folders laid out Hive-style (``<col>=<value>/``) give their
partition values as columns, decoded, so a file's identity (or any other
per-file attribute) travels with its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Age up to which files are read: a hundred years, so that none is skipped.
MAX_FILE_AGE = "36500d"


def line_stream(
    spark: SparkSession,
    folder: str,
    partition_cols: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
    max_file_age: str = MAX_FILE_AGE,
    whole_files: bool = True,
    name_col: str | None = None,
    time_col: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """A streaming DataFrame of ``value`` (one row per line, exactly as
    stored), the folder's partition columns, ``file_path`` and, when files
    are read whole, the zero-based ``line_no``.

    ``recursive`` reads plain nested folders instead of partition folders.
    Spark's file sources skip zero-byte files, so an empty file yields no
    rows; jobs that must see such arrivals take them from a folder listing.
    ``name_col`` adds each file's path relative to ``folder`` (files are
    then looked up recursively), so files keep their own names as keys.
    ``max_file_age`` is how far a file's modification time may lie before
    the newest one and still be read; by default no file is too old.  It also
    bounds the source's memory of files already seen, so an endless stream
    should archive processed files (``cleanSource``) or set a shorter age.
    ``time_col`` adds each file's modification time, which is its arrival time
    where files are moved into the folder as they are finished.
    With ``packed`` the folder holds Parquet files of whole small files (path,
    modificationTime, length, content); names and times are those of the small
    files, while ``max_files_per_trigger`` and ``max_file_age`` go by the packs.
    """
    if packed and not whole_files:
        raise ValueError("packed files are read whole")
    pcols = [f"`{c}` string" for c in partition_cols]
    if whole_files:
        schema = ", ".join(
            ["path string", "modificationTime timestamp", "length bigint", "content binary", *pcols]
        )
        reader = spark.readStream.schema(schema).format("parquet" if packed else "binaryFile")
    else:
        reader = spark.readStream.schema(", ".join(["value string", *pcols])).format("text").option("lineSep", "\n")
    reader = reader.option("maxFileAge", max_file_age or MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if recursive or name_col:
        reader = reader.option("recursiveFileLookup", "true")
    names = [relative_path(F.col("file_path"), folder).alias(name_col)] if name_col else []
    if not whole_files:
        times = [F.col("_metadata.file_modification_time").alias(time_col)] if time_col else []
        rows = reader.load(folder).select(
            "value", *partition_cols, F.col("_metadata.file_path").alias("file_path"), *times
        )
        return rows.select("*", *names)
    files = reader.load(folder)
    times = [F.col("modificationTime").alias(time_col)] if time_col else []
    rows = files.select(
        *partition_cols,
        *times,
        F.col("path").alias("file_path"),
        F.posexplode(split_lines(F.decode("content", "UTF-8"))).alias("line_no", "value"),
    ).select("value", *partition_cols, "file_path", F.col("line_no").cast("bigint"), *([time_col] if time_col else []))
    return rows.select("*", *names)


def split_lines(content: Column) -> Column:
    """The lines of a file's content: split at ``\n``; a final newline ends
    the last line rather than starting an empty one; an empty file has no
    lines."""
    body = F.regexp_replace(content, "\n\\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(
        F.split(body, "\n", -1)
    )


def relative_path(file_path: Column, folder: str) -> Column:
    """The part of a file's path after ``folder`` (scheme and leading
    slashes of ``folder`` do not matter)."""
    anchor = folder.split(":", 1)[1] if folder.startswith("file:") else folder
    anchor = "/" + anchor.strip("/") + "/"
    return F.substring(file_path, F.instr(file_path, anchor) + F.lit(len(anchor)), F.lit(1 << 30))
