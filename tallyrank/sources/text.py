"""Headerless text folders: numbered line scans and chunked text export.

Spark's text source yields lines without their position.  ``read_numbered_lines``
recovers each line's zero-based number within its file from the file split it
was read from: lines of one split are read in order, so a row id that grows
within a task orders them, and the line counts of earlier splits of the same
file give the offset.  The split statistics table has one row per split, so
it is small next to the lines.  Large files stay splittable this way; note
that Hadoop's line reader drops a UTF-8 byte-order mark at the very start of
a file (folders of small files where that mark matters are read whole by
``tallyrank.streaming.files.line_stream``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.operators.joins import broadcast_if_small
from tallyrank.session import work_dir


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every line of every file under ``path``: ``file_path``, ``value``."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), "value"
    )


#: Files up to this size are read whole.  Spark's line reader sets itself up anew
#: for every file, which costs more than reading the lines of a small one.
WHOLE_FILE_BYTES = 1 << 16
OPEN_COST = "spark.sql.files.openCostInBytes"
OPEN_COST_DEFAULT = "4194304b"


def _file_lines(content: Column) -> Column:
    """The lines of a file's content as Spark's line reader gives them: ended by
    ``\\n``, ``\\r`` or both, without a byte-order mark at the start of the file."""
    text = F.regexp_replace(content.cast("string"), "\\A\ufeff", "")
    body = F.regexp_replace(text, "(\r\n|\r|\n)\\z", "")
    return F.when(text != "", F.split(body, "\r\n|\r|\n", -1))


def stored_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every line under ``path``, read once and kept as a table: ``file_path``,
    ``value`` and where the line was found, for ``with_line_numbers``."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    name = F.col("_metadata.file_path")
    # Compressed files are left to the line reader, which unpacks them.
    whole = (F.col("_metadata.file_size") <= WHOLE_FILE_BYTES) & ~name.rlike(r"\.(gz|bz2|deflate|lz4|snappy|zst)$")
    large = reader.text(path).where(~whole).select(
        name.alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        "value",
    )
    small = reader.format("binaryFile").load(path).where(whole).select(
        name.alias("file_path"), F.lit(0).cast("bigint").alias("_block"), F.posexplode(_file_lines(F.col("content")))
    )
    small = small.select("file_path", "_block", F.col("pos").cast("bigint").alias("_mid"), F.col("col").alias("value"))
    copy = work_dir(spark, "numbered-lines")
    # By Spark's default, a task would read some thirty small files only.
    cost = spark.conf.get(OPEN_COST)
    if cost == OPEN_COST_DEFAULT:
        spark.conf.set(OPEN_COST, "256k")
    try:
        large.unionByName(small).write.parquet(copy)
    finally:
        spark.conf.set(OPEN_COST, cost)
    return spark.read.parquet(copy)


def with_line_numbers(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` taken from ``lines`` (``stored_lines``), with the zero-based
    ``line_no`` of each within its file."""
    stats = lines.groupBy("file_path", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.select(
        "file_path", "_block", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    numbered = rows.join(broadcast_if_small(offsets), on=["file_path", "_block"])
    line_no = (F.col("_mid") - F.col("_first") + F.col("_before")).cast("bigint")
    return numbered.withColumn("line_no", line_no).drop("_block", "_mid", "_first", "_before")


def read_numbered_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every line under ``path`` with ``file_path``, zero-based ``line_no``
    within its file, and ``value``.  The text is read once, when this is
    called."""
    lines = stored_lines(spark, path, recursive)
    return with_line_numbers(lines, lines).select("file_path", "line_no", "value")


def write_chunks(
    df: DataFrame, out_dir: str, value_col: str, chunk_col: str = "chunk", line_col: str = "line_no"
) -> None:
    """Write one text file per chunk, lines in ``line_col`` order, into
    ``out_dir/<chunk_col>=<n>/``; the folder name gives the chunk order.
    All rows of a chunk go to one task, so each chunk is exactly one file."""
    # By size alone, one task would write thousands of these small files.
    tasks = 4 * max(df.sparkSession.sparkContext.defaultParallelism, 1)
    (
        df.repartition(tasks, chunk_col)
        .sortWithinPartitions(chunk_col, line_col)
        .select(F.col(value_col).alias("value"), chunk_col)
        .write.partitionBy(chunk_col)
        .text(out_dir)
    )
