"""Stored tables, rows told apart, and connected components of a graph held in
DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.session import work_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder and read back: computed once, and
    not again when an executor is lost."""
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def told_apart(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc, row``: every row of ``docs`` with a number of its own.

    That is the doc_id where no two rows share one and none is null.  Otherwise
    the rows are numbered and stored, so that a second read of ``docs`` cannot
    number them differently.
    """
    doc = F.struct("*").alias("doc")
    if docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty():
        return docs.select(doc, F.col("doc_id").cast("long").alias("row"))
    return stored(spark, docs.select(doc, F.monotonically_increasing_id().alias("row")), "numbered-documents")


def component_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b), root being the least
    node of its component.

    Each round points every node at its least neighbour, follows the pointers
    to their ends, and shrinks the graph to those ends.  At least half of the
    nodes that still have a link vanish per round, so the number of rounds
    grows with the logarithm of the graph.
    """
    both = links.filter("a != b").select("a", "b")
    edges = stored(spark, both.union(both.select("b", "a")).distinct(), "edges")
    roots = None
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        parents = parents.select("node", F.least("node", "least").alias("root"))
        parents = stored(spark, parents, "parents")
        while True:
            up = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = (F.col("next") != F.col("root")).alias("moved")
            jumped = stored(spark, parents.join(up, "root").select("node", F.col("next").alias("root"), moved), "parents")
            parents = jumped.select("node", "root")
            if jumped.filter("moved").isEmpty():
                break
        if roots is None:
            roots = parents
        else:
            further = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            roots = stored(spark, roots, "roots")
        a = parents.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        b = parents.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        shrunk = edges.join(a, "a").join(b, "b").filter("ra != rb")
        edges = stored(spark, shrunk.select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "edges")
    return roots if roots is not None else both.select(F.col("a").alias("node"), F.col("b").alias("root"))
