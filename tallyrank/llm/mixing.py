"""Mixing sources to target weights by temperature.

A source with a share p of all tokens gets a weight in proportion to p ** a.
The exponent ``a`` is found by repeated halving: the lowest one (the most even
mix) under which no source is repeated more than ``max_repeats`` times, or the
one whose weights have a wanted entropy.  The weights are then realised within
a token budget: every source is read in passes, each its own permutation, the
last pass cut where the source's share of the budget is used up.  All passes
are laid out over equal blocks, so each block holds the sources in proportion
to their weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyrank.llm.common import whole_text, words
from tallyrank.llm.components import stored, told_apart
from tallyrank.operators.joins import broadcast_if_small
from tallyrank.session import work_dir
from tallyrank.sources.tables import read_table

#: Halvings of the exponent's range evaluated by one pass over the sources.
HALVINGS = 4
PASSES = 6
#: Most times a document may appear in the mix.
MAX_REPEATS = 2.0
#: Tokens in a block of the mix.
BLOCK_TOKENS = 1_000_000
#: Documents of a source in one hash range, on which running totals are built.
RANGE_DOCUMENTS = 10_000


def source_tokens(docs: DataFrame) -> DataFrame:
    """Tokens per source: ``source, tokens, n_docs`` (a null source is one)."""
    return docs.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs"))


def find_exponent(
    sources: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None
) -> float:
    """The exponent in [0, 1] that meets the target.

    ``target_entropy`` (in nats) falls as the exponent grows; it is met as
    nearly as the range allows.  Otherwise ``max_repeats`` bounds how often the
    smallest source is read while the largest relative to its weight is read
    once.  Only sums over the sources reach the caller, never the sources.
    """
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        return 1.0
    share = sources.filter("tokens > 0").select((F.col("tokens") / F.lit(float(total))).alias("p"))
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / 2**HALVINGS
        points = [low + step * i for i in range(2**HALVINGS + 1)]
        sums = []
        for i, a in enumerate(points):
            power = F.pow("p", F.lit(a))
            sums += [F.sum(power).alias(f"z{i}"), F.sum(power * F.log("p")).alias(f"l{i}")]
            sums.append((F.max(F.pow("p", F.lit(a - 1))) / F.min(F.pow("p", F.lit(a - 1)))).alias(f"r{i}"))
        row = share.agg(*sums).first()
        for i, a in enumerate(points):
            entropy = math.log(row[f"z{i}"]) - a * row[f"l{i}"] / row[f"z{i}"]
            met = entropy <= target_entropy if target_entropy is not None else row[f"r{i}"] <= max_repeats
            if met:
                low, high = points[max(i - 1, 0)], a
                break
        else:
            low = high
    return high


def source_weights(sources: DataFrame, exponent: float, budget_tokens: float | None = None) -> DataFrame:
    """``source, tokens, n_docs, weight, repeats``: the normalised weight and
    how often the source is read within the budget.  Without a budget, the
    smallest one that uses every document at least once."""
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    counted = sources.filter("tokens > 0")
    sums = counted.agg(F.sum(power).alias("z"), F.max(F.col("tokens") / power).alias("most")).first()
    if sums["z"] is None:
        return counted.select("*", F.lit(0.0).alias("weight"), F.lit(0.0).alias("repeats"))
    budget = budget_tokens if budget_tokens is not None else sums["most"] * sums["z"]
    weight = power / F.lit(sums["z"])
    # Rounded so that a source meant to be read a whole number of times is.
    repeats = F.round(weight * F.lit(float(budget)) / F.col("tokens"), 9)
    return counted.select("*", weight.alias("weight"), repeats.alias("repeats"))


def _unit(*parts: Column) -> Column:
    """A number in [0, 1) from a hash: the place in a permutation."""
    return F.pmod(F.xxhash64(*parts), F.lit(2**52)) / F.lit(float(2**52))


def mix(
    spark: SparkSession,
    docs: DataFrame,
    max_repeats: float | None = MAX_REPEATS,
    target_entropy: float | None = None,
    budget_tokens: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """The mix, one row per use of a document: doc_id, source, n_tokens,
    pass, block, position (from 1, within the block).

    Tokens are the words of the text.  A null source is a source of its own.
    Documents without words have no share of any budget; they are used once,
    so that nothing is lost.  Repeated rows count each for themselves.  An
    empty table gives an empty mix.  The same seed gives the same mix.
    """
    numbered = docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row"))
    return _mix(spark, numbered, max_repeats, target_entropy, budget_tokens, block_tokens, seed).drop("row")


def _mix(
    spark: SparkSession,
    numbered: DataFrame,
    max_repeats: float | None = MAX_REPEATS,
    target_entropy: float | None = None,
    budget_tokens: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """``mix`` of rows (doc_id, source, text, row), with their ``row``."""
    n_tokens = F.size(words(whole_text())).cast("long").alias("n_tokens")
    sized = stored(spark, numbered.select("doc_id", "source", n_tokens, "row"), "mix-sizes")
    totals_path = work_dir(spark, "mix-sources")
    source_tokens(sized).write.parquet(totals_path)
    sources = spark.read.parquet(totals_path)
    exponent = find_exponent(sources, max_repeats, target_entropy)
    weights = source_weights(sources, exponent, budget_tokens)
    per_source = weights.select(
        F.col("source").alias("of"), "tokens", "repeats",
        F.ceil(F.col("n_docs") / RANGE_DOCUMENTS).alias("n_ranges"),
    )

    # Every use of a document: one row per pass, at its place in that pass.
    used = (
        sized.filter("n_tokens > 0")
        .join(per_source, F.col("source").eqNullSafe(F.col("of")))
        .filter("repeats > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), (F.ceil("repeats") - 1).cast("int"))))
        .withColumn("at", _unit(F.lit(seed), F.col("pass"), F.col("row")))
        .withColumn("range", F.floor(F.col("at") * F.col("n_ranges")))
    )
    # Tokens before a document in its pass: those of earlier ranges, from
    # totals per range, and those before it in its own range.
    ranges = used.groupBy("of", "pass", "range").agg(F.sum("n_tokens").alias("in_range"))
    by_pass = Window.partitionBy("of", "pass").orderBy("range")
    earlier = ranges.select(
        F.col("of").alias("of2"), F.col("pass").alias("pass2"), F.col("range").alias("range2"),
        (F.sum("in_range").over(by_pass) - F.col("in_range")).alias("earlier"),
    )
    own = Window.partitionBy("of", "pass", "range").orderBy("at", "row")
    placed = used.withColumn("own", F.sum("n_tokens").over(own) - F.col("n_tokens")).join(
        earlier,
        F.col("of").eqNullSafe(F.col("of2")) & (F.col("pass") == F.col("pass2")) & (F.col("range") == F.col("range2")),
    )
    # Passes read so far, as a number: 1.25 is a quarter into the second pass.
    read = F.col("pass") + (F.col("earlier") + F.col("own")) / F.col("tokens")
    budget = weights.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 0.0
    n_blocks = max(math.ceil(budget / block_tokens), 1)
    taken = placed.filter(read < F.col("repeats")).select(
        "doc_id", "source", "n_tokens", "pass", "row",
        F.least(F.floor(read / F.col("repeats") * n_blocks), F.lit(n_blocks - 1)).alias("block"),
    )
    wordless = sized.filter("n_tokens = 0").select(
        "doc_id", "source", "n_tokens", F.lit(0).alias("pass"), "row",
        F.floor(_unit(F.lit(seed), F.lit(-1), F.col("row")) * n_blocks).alias("block"),
    )
    order = Window.partitionBy("block").orderBy(_unit(F.lit(seed), F.lit(-2), F.col("pass"), F.col("row")), "row", "pass")
    return taken.unionByName(wordless).select(
        "doc_id", "source", "n_tokens", "pass", "block", F.row_number().over(order).alias("position"), "row"
    )


def mixed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents, no source read more than MAX_REPEATS times."""
    return mix(spark, read_table(spark, base_dir, "documents"))


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents of the mix with their own columns, each as often as the
    mix uses it, in the order of its blocks.

    Rows that share a doc_id are used each for itself.  Texts may be null or
    empty; an empty table stays empty.
    """
    numbered = told_apart(spark, docs)
    places = _mix(spark, numbered.select("doc.doc_id", "doc.source", "doc.text", "row")).groupBy("row").agg(
        F.collect_list(F.struct("block", "position")).alias("uses")
    )
    used = numbered.join(broadcast_if_small(places), "row").select("doc", F.inline("uses"))
    return used.repartitionByRange("block", "position").sortWithinPartitions("block", "position").select("doc.*")
