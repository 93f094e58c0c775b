"""Reading the named tables of a data folder.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``.  Column
selection is left to the caller's ``select``: Catalyst prunes the scan to the
columns a plan uses and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is at its path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``; None where nothing has been written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
