"""Exact deduplication through a minimal perfect hash of known digests.

The digests of texts seen before ("history") are spread over shards by their
hash.  Each shard is a minimal perfect hash: levels of bits in which every
digest owns one bit, so that the number of set bits before it is its slot.  A
slot holds the full 32-byte digest and where the winning row is.  A lookup
finds its slot without searching and then compares all 32 bytes, so a foreign
digest is never taken for a member.  Texts that no slot knows are grouped
among themselves.

Rows of one text are spread over ``SALTS`` sub-groups before they meet, so a
text that holds a third of the corpus is no hot key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.common import whole_text
from tallyrank.llm.components import told_apart
from tallyrank.operators.joins import broadcast_if_small
from tallyrank.session import work_dir
from tallyrank.sources.tables import read_table

#: Sub-groups of the rows of one text.
SALTS = 256
#: Most digests in a shard of the index, on average (about 4 MB).
SHARD_DIGESTS = 65_536
#: Bits per digest still to be placed, at each level of the hash.
LOAD = 1.5

SLOTS = "shard long, bits binary, levels array<long>, digests binary, rows binary, ids binary, copies binary"


def _positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """Where each digest (four 64-bit words) falls among the bits of a level."""
    mixed = keys[:, 0] ^ (keys[:, 1] * np.uint64(2 * level + 1)) ^ (keys[:, 2] >> np.uint64(level % 61))
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(n_bits)).astype(np.int64)


def _words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def build_levels(keys: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The bits of all levels, joined, and the size of each.  A digest alone
    on its bit keeps it; digests that meet go on to the next level."""
    bits, sizes, left = [], [], keys
    while len(left):
        size = max(int(LOAD * len(left)), 8)
        at = _positions(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        bits.append(alone)
        sizes.append(size)
        left = left[~alone[at]]
    return (np.concatenate(bits) if bits else np.zeros(0, bool)), sizes


def find_slots(keys: np.ndarray, bits: np.ndarray, sizes: list[int]) -> np.ndarray:
    """The slot of each digest; -1 where no level has a bit for it."""
    rank = np.cumsum(bits) - 1
    slots, todo, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = start + _positions(keys[todo], level, size)
        hit = bits[at]
        slots[todo[hit]] = rank[at[hit]]
        todo, start = todo[~hit], start + size
    return slots


def _build_shard(group: pd.DataFrame) -> pd.DataFrame:
    keys = _words(group["digest"])
    bits, sizes = build_levels(keys)
    order = np.argsort(find_slots(keys, bits, sizes))
    taken = group.iloc[order]
    return pd.DataFrame(
        {
            "shard": [int(group["shard"].iloc[0])],
            "bits": [np.packbits(bits).tobytes()],
            "levels": [sizes],
            "digests": [b"".join(taken["digest"])],
            "rows": [taken["row"].to_numpy("<i8").tobytes()],
            "ids": [taken["id"].to_numpy("<i8").tobytes()],
            "copies": [taken["copies"].to_numpy("<i8").tobytes()],
        }
    )


def _look_up(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    out = asked[["digest", "salt", "row", "id", "copies"]].assign(known=False)
    if len(asked) == 0 or len(index) == 0:
        return out
    shard = index.iloc[0]
    sizes = [int(n) for n in shard["levels"]]
    bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=sum(sizes)).astype(bool)
    keys, held = _words(asked["digest"]), np.frombuffer(shard["digests"], "<u8").reshape(-1, 4)
    slots = find_slots(keys, bits, sizes)
    known = (slots >= 0) & (held[slots] == keys).all(axis=1)
    for column in ("row", "id", "copies"):
        values = np.frombuffer(shard[f"{column}s" if column != "copies" else column], "<i8")
        out[column] = np.where(known, values[slots], out[column].to_numpy())
    return out.assign(known=known)


def _shard(n_shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard")


def _merged(groups: DataFrame, *keys: str) -> DataFrame:
    """One row per key: the greatest (id, row) and the number of copies."""
    best = F.max(F.struct("id", "row"))
    return groups.groupBy(*keys).agg(best.alias("best"), F.sum("copies").alias("copies")).select(
        *keys, F.col("best.row").alias("row"), F.col("best.id").alias("id"), "copies"
    )


def build_index(history: DataFrame, n_shards: int) -> DataFrame:
    """The sharded hash over ``history`` (distinct digest, row, id, copies)."""
    return history.select(_shard(n_shards), "digest", "row", "id", "copies").groupBy("shard").applyInPandas(
        _build_shard, SLOTS
    )


def look_up(groups: DataFrame, index: DataFrame, n_shards: int) -> DataFrame:
    """``groups`` (digest, salt, row, id, copies) with the winner of their
    slot and ``known``; groups that the index lacks stay as they are."""
    asked = groups.select(_shard(n_shards), "digest", "salt", "row", "id", "copies")
    return asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(
        _look_up, "digest binary, salt long, row long, id long, copies long, known boolean"
    )


def text_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept,
    text_sha256.

    Texts are equal when their UTF-8 bytes are; a null text counts as empty.
    Of equal texts the row with the largest doc_id stays; of rows that also
    share the doc_id, exactly one.  A null doc_id is less than any other.  An
    empty table gives an empty result.

    """
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return _numbered_groups(spark, numbered).drop("row")


def _numbered_groups(spark: SparkSession, numbered: DataFrame) -> DataFrame:
    """``text_groups`` of rows (doc_id, text, row), with their ``row``.

    Digests are written once to the work folder, which fixes the row numbers
    that name winners and spares a second read of the texts.
    """
    path = work_dir(spark, "digests")
    digest = F.unhex(F.sha2(whole_text().cast("binary"), 256)).alias("digest")
    numbered.select("doc_id", digest, "row").write.parquet(path)
    rows = spark.read.parquet(path).withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)))
    # At least one shard per shuffle partition, so that small inputs spread too.
    n_shards = max(rows.count() // SHARD_DIGESTS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    # The smallest long stands for a null doc_id inside the index.
    none = F.lit(-(2**63)).cast("long")
    single = rows.select("digest", "salt", "row", F.coalesce("doc_id", none).alias("id"), F.lit(1).alias("copies"))
    groups = _merged(single, "digest", "salt")
    history = _merged(groups, "digest").filter("copies > 1")
    found = look_up(groups, build_index(history, n_shards), n_shards)

    # What the index lacks is grouped by digest and dealt back to its salts.
    strangers = found.filter("NOT known")
    best = F.max(F.struct("id", "row"))
    regrouped = (
        strangers.groupBy("digest")
        .agg(best.alias("best"), F.sum("copies").alias("copies"), F.collect_list("salt").alias("salts"))
        .select("digest", F.explode("salts").alias("salt"), "best.row", "best.id", "copies")
    )
    winners = found.filter("known").drop("known").unionByName(regrouped)
    winners = winners.select("digest", "salt", F.col("row").alias("winner"), "id", "copies")
    return rows.join(winners, ["digest", "salt"]).select(
        "doc_id",
        F.nullif("id", none).alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("winner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row",
    )


def duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return text_groups(spark, read_table(spark, base_dir, "documents"))


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each text, with its own columns.

    Rows are dropped, not doc_ids: a document delivered twice stays once, and
    one that has several texts loses only those that are copies.
    """
    numbered = told_apart(spark, docs)
    groups = _numbered_groups(spark, numbered.select("doc.doc_id", "doc.text", "row"))
    copies = broadcast_if_small(groups.filter("NOT kept").select("row"))
    return numbered.join(copies, "row", "left_anti").select("doc.*")
