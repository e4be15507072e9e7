"""Helpers that the corpus operators share: tables, shared intermediate results and
connected components."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import table_path


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later jobs then start from files that survive lost executors, and values such as
    partition numbers are fixed before they are used twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_pairs(rows: DataFrame, group: list[str], key: str, block_rows: int) -> DataFrame:
    """Deal the rows of each group to pairs of blocks ``(a, b)``, so that every two rows
    meet in one of them and no task holds more than about two blocks. ``own`` is a row's
    own block: in a pair of different blocks only rows of both need comparing. Groups of
    one row leave."""
    blocks = (rows.groupBy(*group).agg(F.count(F.lit(1)).alias("blocks")).where("blocks > 1")
              .withColumn("blocks", F.ceil(F.col("blocks") / block_rows).cast("int")))
    return (rows.join(blocks, group).withColumn("own", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(*rows.columns, "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))


def joined(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``count`` rows reaches over the pairs ``a``, ``b``."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for at in (label[a], label[b], a, b):
            np.minimum.at(new, at, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the ``(src, dst)`` edges; the component is the
    smallest id reachable.

    Alternates large-star and small-star steps: each node hands its neighbours the
    smallest id it knows, until every node points straight at its root. The smallest ids
    are aggregated map-side and written before edges are joined to them: both sides of
    that join are then plain shuffles, so adaptive execution splits a hub with many edges.
    The number of steps grows with the logarithm of the longest chain.
    """
    a, b = F.col("src"), F.col("dst")
    pairs = materialize(edges.where(a != b).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
                        .distinct(), "components")
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        both = pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = materialize(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low")), "lowest")
        large = materialize(both.where(F.col("dst") > F.col("src")).join(low, "src")
                            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct(), "large_star")
        low = materialize(large.groupBy("src").agg(F.min("dst").alias("low")), "lowest")
        small = (large.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .union(low.select("src", F.col("low").alias("dst"))))
        pairs = materialize(small.where("src != dst").distinct(), "components")
    roots = pairs.select(F.col("dst").alias("id")).distinct()
    return (pairs.select(F.col("src").alias("id"), F.col("dst").alias("component"))
            .union(roots.select("id", F.col("id").alias("component"))))
