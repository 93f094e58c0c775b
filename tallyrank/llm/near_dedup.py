"""Near-duplicate documents by b-bit MinHash.

One pass over the texts makes each document's set of word shingles, a hash of
the set, and its MinHash minima.  Bands of minima name the buckets in which
candidates meet; of each minimum only the low bits are kept, packed so that
the matches of two documents are counted with a few bit operations.  The
share of matches, corrected for chance collisions, drops the candidates that
are far below the threshold; the rest are decided on their full sets.

Documents with equal sets are one node.  A bucket never compares all its
members with each other.  Every member meets one centre, then the plainest
member, which has the fewest shingles of its own: among copies of one text with
different edits, a copy that is linked with any other is mostly linked with that
one.  What then still lies in different components is compared only where a link
is possible.
Two such nodes either share a rare shingle, which few nodes have, or all that
they share is frequent; then both must consist almost wholly of frequent
shingles.  So a large group of near copies costs a few comparisons per member,
and no link that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.common import batches, whole_text
from tallyrank.llm.components import component_roots, stored, told_apart
from tallyrank.llm.shingles import mix64, shingle_sets
from tallyrank.operators.joins import broadcast_if_small
from tallyrank.sources.tables import read_table

#: Words in a shingle: in a report of all documents, and where copies are dropped.
REPORTED_WIDTH = 4
DROPPING_WIDTH = 5
#: Least similarity of linked documents, in hundredths.
THRESHOLD = 80
#: Minima per document, and how many form a band.  Two documents at the
#: threshold miss each other in all 32 bands once in 20 million times.
MINIMA = 128
BAND = 4
#: Low bits kept of each minimum.
BITS = 4
#: Candidates this far (in hundredths) below the threshold by their packed
#: minima are dropped; the estimate's standard deviation is under 4.
MARGIN = 20
#: Most nodes that have a rare shingle.
RARE = 16

_FACTORS = np.random.default_rng(11).integers(1, 2**63, MINIMA, dtype=np.uint64) | np.uint64(1)
_BAND_FACTORS = np.random.default_rng(12).integers(1, 2**63, BAND, dtype=np.uint64) | np.uint64(1)
_BANDS = np.arange(MINIMA // BAND, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
#: Shingles multiplied at once.
_CHUNK = 2_048
#: Documents whose sets are in memory together.
BATCH_DOCUMENTS = 256


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of MINIMA hash functions."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), _CHUNK):
        values = _FACTORS[:, None] * shingles[None, start : start + _CHUNK]
        np.minimum(least, values.min(axis=1), out=least)
    return mix64(least)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One bucket key per band of minima."""
    return mix64((least.reshape(-1, BAND) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + _BANDS).view(np.int64)


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima as 64-bit planes: plane ``j`` of a word holds
    bit ``j`` of 64 minima."""
    bits = (least[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    planes = bits.astype(np.uint8).reshape(-1, 64, BITS).transpose(0, 2, 1)
    return np.packbits(planes, axis=2).reshape(-1, 8).view(np.int64).ravel()


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two packed signatures: minima that agree in all kept
    bits, less those expected to agree by chance."""
    matches = F.lit(0)
    for word in range(MINIMA // 64):
        differ = F.lit(0).cast("long")
        for plane in range(BITS):
            k = word * BITS + plane
            differ = differ.bitwiseOR(a[k].bitwiseXOR(b[k]))
        matches = matches + F.lit(64) - F.bit_count(differ)
    chance = 2.0**-BITS
    return (matches / F.lit(float(MINIMA)) - F.lit(chance)) / F.lit(1 - chance)


def _sign(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for frame in batches(frames, BATCH_DOCUMENTS):
        rows = []
        for shingles in shingle_sets(frame["text"].tolist(), width):
            if len(shingles):
                least = minima(shingles)
                total = mix64(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
                name = np.array([shingles.sum(dtype=np.uint64), total]).tobytes()
                rows.append((len(shingles), name, band_keys(least), packed(least)))
            else:
                rows.append((0, None, None, None))
        out = pd.DataFrame(rows, columns=["n_shingles", "same", "bands", "bits"])
        out.insert(0, "doc_id", frame["doc_id"].to_numpy())
        yield out


def _sets(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for frame in batches(frames, BATCH_DOCUMENTS):
        sets = [s.view(np.int64) for s in shingle_sets(frame["text"].tolist(), width)]
        yield pd.DataFrame({"id": frame["doc_id"], "shingles": sets})


def _reaches(common: Column, both: Column) -> Column:
    """Whether sets with ``common`` shared shingles and ``both`` in their two
    sizes together are similar enough."""
    return 100 * common >= THRESHOLD * (both - common)


def _confirmed(spark: SparkSession, pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b, la, lb) whose full sets reach the threshold, as links
    between their labels."""
    bits_a = nodes.select(F.col("id").alias("a"), F.col("bits").alias("bits_a"))
    bits_b = nodes.select(F.col("id").alias("b"), F.col("bits").alias("bits_b"))
    similar = estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= (THRESHOLD - MARGIN) / 100
    near = pairs.join(bits_a, "a").join(bits_b, "b").filter(similar).select("a", "b", "la", "lb")
    near = stored(spark, near, "near-pairs")
    set_a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    set_b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    counted = near.join(set_a, "a").join(set_b, "b").select(
        "la", "lb", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("both")
    )
    linked = counted.filter(_reaches(F.col("common"), F.col("both")))
    return linked.select(F.col("la").alias("a"), F.col("lb").alias("b")).distinct()


def _divided(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows (bucket, id, label) of buckets with several labels."""
    buckets = rows.groupBy("bucket").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    return stored(spark, rows.join(broadcast_if_small(buckets.filter("lo < hi").select("bucket")), "bucket"), "divided")


def _centre_pairs(rows: DataFrame, order: Column) -> DataFrame:
    """Every member of a bucket with the bucket's first member by ``order``."""
    centres = rows.groupBy("bucket").agg(F.min(F.struct(order.alias("order"), "id", "label")).alias("centre"))
    # Rows stay where they are, however many a bucket has.
    pairs = rows.join(broadcast_if_small(centres), "bucket").select(
        F.col("id").alias("a"), F.col("centre.id").alias("b"), F.col("label").alias("la"), F.col("centre.label").alias("lb")
    )
    return pairs.filter("la != lb")


def _measured(spark: SparkSession, rows: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rare shingles (s, id, owners) of the nodes in ``rows``, and per node
    its number of shingles ``n`` and of those that are ``frequent``."""
    owned = sets.join(rows.select("id").distinct(), "id").select("id", F.explode("shingles").alias("s"))
    few = owned.groupBy("s").agg(F.count("*").alias("owners")).filter(F.col("owners") <= RARE)
    rare = stored(spark, owned.join(few, "s"), "rare")
    n_rare = rare.groupBy("id").agg(F.count("*").alias("rare"))
    sized = sets.select("id", F.size("shingles").alias("n")).join(n_rare, "id", "left")
    sized = sized.select("id", "n", (F.col("n") - F.coalesce("rare", F.lit(0))).alias("frequent"))
    return rare.filter("owners > 1").select("s", "id"), stored(spark, sized, "set-sizes")


def _other_pairs(rows: DataFrame, rare: DataFrame, sized: DataFrame) -> DataFrame:
    """The pairs of nodes in different components that may be linked."""
    labelled = rows.select("id", "label").distinct().join(sized, "id")

    def sides(df: DataFrame, key: str, *more: str) -> list[DataFrame]:
        columns = ("id", "label", "n", "frequent", *more)
        return [df.select(key, *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in "ab"]

    # A pair shares its common rare shingles and at most the frequent ones of
    # the poorer node.
    frequent = F.least("frequent_a", "frequent_b")
    both = F.col("n_a") + F.col("n_b")
    a, b = sides(rare.join(labelled, "id"), "s")
    sharing = a.join(b, "s").filter("label_a < label_b").groupBy(*a.columns[1:], *b.columns[1:]).agg(
        F.count("*").alias("rare")
    )
    sharing = sharing.filter(_reaches(F.col("rare") + frequent, both))
    rich = sized.filter(_reaches(F.col("frequent"), F.col("n") + F.col("frequent")))
    # Two nodes that meet in several buckets are a pair in the first one only.
    places = rows.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    a, b = sides(rows.join(rich, "id").join(places, "id"), "bucket", "buckets")
    first = F.col("bucket") == F.array_min(F.array_intersect("buckets_a", "buckets_b"))
    others = a.join(b, "bucket").filter((F.col("label_a") < F.col("label_b")) & _reaches(frequent, both) & first)
    return sharing.select("id_a", "id_b", "label_a", "label_b").union(
        others.select("id_a", "id_b", "label_a", "label_b")
    ).toDF("a", "b", "la", "lb")


def _link_buckets(spark: SparkSession, members: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``id, label`` of all members of buckets (bucket, id), label being the
    least id of the component."""
    rows = members.select("bucket", "id", F.col("id").alias("label"))
    labels = members.select("id", F.col("id").alias("label")).distinct()
    for turn in ("any centre", "plainest centre", "others"):
        rows = _divided(spark, rows)
        if rows.isEmpty():
            break
        if turn == "any centre":
            pairs = _centre_pairs(rows, F.xxhash64("id"))
        elif turn == "plainest centre":
            rare, sized = _measured(spark, rows, sets)
            pairs = _centre_pairs(rows.join(sized, "id"), 1 - F.col("frequent") / F.col("n"))
        else:
            pairs = _other_pairs(rows, rare, sized)
        links = _confirmed(spark, pairs.distinct(), nodes, sets)
        roots = component_roots(spark, links).select(F.col("node").alias("label"), "root")
        label = F.coalesce("root", "label").alias("label")
        rows = rows.join(roots, "label", "left").select("bucket", "id", label)
        labels = stored(spark, labels.join(roots, "label", "left").select("id", label), "labels")
    return labels


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = REPORTED_WIDTH) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of shingles of ``width`` words (A-Z as
    a-z) have a Jaccard similarity of at least 0.8; component_id is the least
    doc_id that links reach, and that document is kept.  A text with fewer
    words is one shingle; a null, empty or blank text has none, is linked with
    nothing and kept.  Rows that share a doc_id are one document, and a null
    doc_id is linked with nothing.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    signed = stored(
        spark,
        texts.mapInPandas(
            partial(_sign, width=width), "doc_id long, n_shingles long, same binary, bands array<long>, bits array<long>"
        ),
        "signatures",
    )
    # One node per set: the least doc_id that has it.
    filled = signed.filter("same IS NOT NULL AND doc_id IS NOT NULL")
    nodes = filled.groupBy("same").agg(F.min(F.struct("doc_id", "bands", "bits")).alias("d"))
    nodes = stored(spark, nodes.select("same", F.col("d.doc_id").alias("id"), "d.bands", "d.bits"), "nodes")
    placed = nodes.select(F.explode("bands").alias("bucket"), "id")
    shared = placed.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).filter("lo < hi")
    members = stored(spark, placed.join(shared.select("bucket"), "bucket"), "buckets")

    candidates = broadcast_if_small(members.select(F.col("id").alias("candidate")).distinct())
    wanted = texts.join(candidates, texts["doc_id"] == candidates["candidate"], "left_semi")
    sets = stored(spark, wanted.mapInPandas(partial(_sets, width=width), "id long, shingles array<long>").dropDuplicates(["id"]), "sets")
    labels = _link_buckets(spark, members, nodes.select("id", "bits"), sets)

    component = nodes.join(labels, "id", "left").select("same", F.coalesce("label", "id").alias("component_id"))
    alone = signed.filter("same IS NULL OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return (
        filled.join(component, "same")
        .select("doc_id", "n_shingles", "component_id")
        .unionByName(alone)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark, read_table(spark, base_dir, "documents"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each near-duplicate group, with its own columns.

    Rows are dropped, not doc_ids: a document with several texts loses only
    those that are copies.  Texts without words all stay; an empty table stays
    empty.
    """
    numbered = told_apart(spark, docs)
    groups = near_duplicates(spark, numbered.select(F.col("row").alias("doc_id"), "doc.text"), DROPPING_WIDTH)
    copies = broadcast_if_small(groups.filter("NOT kept").select(F.col("doc_id").alias("row")))
    return numbered.join(copies, "row", "left_anti").select("doc.*")
