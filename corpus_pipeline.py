"""From raw documents to token ids: quality rules, exact and near
deduplication, mixing of the sources, tokenisation.

Each stage takes ``(spark, docs, base_dir)`` and works on what the stage
before it kept; its result is written as Parquet and read again as the next
stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.llm.components import stored
from tallyrank.llm.exact_dedup import without_copies
from tallyrank.llm.mixing import mixed_documents
from tallyrank.llm.near_dedup import without_near_duplicates
from tallyrank.llm.quality_rules import passing_documents
from tallyrank.llm.sentencepiece_bpe import encoded_corpus
from tallyrank.sources.tables import read_table


STAGES = [
    ("quality rules", passing_documents),
    ("exact dedup", without_copies),
    ("near dedup", without_near_duplicates),
    ("source mixing", mixed_documents),
    ("tokenisation", encoded_corpus),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token ids of the documents that survive every stage."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
