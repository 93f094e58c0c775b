"""Document collections: nested records read and appended through any Spark
data source.

A document store connector (for example ``format="mongodb"`` with its
connection options) plugs in through ``fmt`` and ``options``; files in JSON
lines or Parquet serve the same role where no store is deployed.  JSON keeps
nested records and arrays as documents; timestamps are written with
microseconds so they read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _options(fmt: str, options: dict | None) -> dict:
    opts = dict(options or {})
    if fmt == "json":
        opts.setdefault("timestampFormat", JSON_TIMESTAMP)
    return opts


def read_documents(
    spark: SparkSession,
    path: str | None,
    schema: StructType | str | None = None,
    fmt: str = "json",
    options: dict | None = None,
) -> DataFrame:
    """Read a document collection.  With a ``schema`` nothing is inferred;
    without one the source infers it (nested fields included)."""
    reader = spark.read.format(fmt).options(**_options(fmt, options))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def append_documents(
    df: DataFrame, path: str | None, fmt: str = "json", options: dict | None = None
) -> None:
    """Append ``df`` to a collection; existing documents are never replaced
    and nothing is deduplicated.  Each append commits as a whole: files of a
    failed write never become visible to readers."""
    writer = df.write.format(fmt).mode("append").options(**_options(fmt, options))
    if path is not None:
        writer.save(path)
    else:
        writer.save()
