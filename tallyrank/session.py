"""Session helpers: where jobs keep durable intermediate data.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private folder, created here and recorded on the session so
later calls agree.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  When neither is set and the master is local, a new
    folder is made and set as the checkpoint directory; on a cluster a
    missing setting is an error, because a machine-local folder would not
    be visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="tallyrank-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a
    job named ``name``.  The folder itself is created by whatever writes
    into it."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_DEFAULT = "10000"


def bound_listing_parallelism(spark: SparkSession) -> None:
    """Cap the task count of Spark's parallel file listing at the cluster's
    default parallelism, when the setting is still at Spark's default.

    A file stream lists the new files of every micro-batch; with the default
    a batch of a few thousand small files becomes a listing job of as many
    tiny tasks, which costs more than reading the files.  An explicit
    setting is left alone.
    """
    if spark.conf.get(LISTING_PARALLELISM, LISTING_DEFAULT) == LISTING_DEFAULT:
        cores = max(spark.sparkContext.defaultParallelism, 1)
        spark.conf.set(LISTING_PARALLELISM, str(cores))
