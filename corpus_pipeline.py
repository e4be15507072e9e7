"""Prepares the documents for training: toxic and poor texts go, one of each group of near
copies stays, and the rest is packed into full sequences.

Each stage reads the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.common import corpus_table, materialize
from ledgerlens.llm.ngram_join import keep_one_per_group
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import reject_poor
from ledgerlens.llm.toxicity import reject_toxic

STAGES = [
    ("toxicity", reject_toxic),
    ("quality", reject_poor),
    ("near_copies", keep_one_per_group),
    ("packing", pack_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``<source_dir>/documents.parquet``; one row per packed piece."""
    docs = corpus_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name)
    return docs
