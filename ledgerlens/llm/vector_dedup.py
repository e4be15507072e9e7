"""Near-duplicate vectors by a forest of random-projection trees.

Every vector is placed in its leaf of each tree, and near a cut in the leaves on both
sides. Vectors of one leaf and label are compared exactly. Equal vectors are merged first
and count with their number. A pair that meets in several leaves counts in the first one,
so the number of links needs no list of pairs. Leaves that hold many vectors are cut into
blocks, and pairs of blocks are compared in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import block_pairs, connected_components, corpus_table, joined, materialize
from ledgerlens.llm.vector_forest import depth_for, grow, sample_vectors, usable

LEAST_COSINE = 0.93
TREES = 8
LEAF_ROWS = 2_000
#: Vectors of a leaf and label in one block.
BLOCK_ROWS = 2_000


def first_meeting(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest leaf that each row of ``x`` has in common with that of ``y``; both are
    padded with different negative numbers."""
    out = np.full(len(x), np.iinfo("int64").max)
    for column in x.T:
        shared = (y == column[:, None]).any(1)
        out[shared] = np.minimum(out[shared], column[shared])
    return out


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    least_cosine: float = LEAST_COSINE, trees: int = TREES, leaf_rows: int = LEAF_ROWS,
                    seed: int = 0) -> DataFrame:
    """Per row: ``key``, ``n_links``, ``component_id`` (the smallest key reachable over links)
    and ``kept`` (whether the row is that one).

    Rows link when their labels are equal and not null and their cosine is at least
    ``least_cosine``. Vectors that are null, zero or hold null or non-finite components link
    with nothing. Rows that repeat a key and vector count as one.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.when(usable(vector), F.col(vector)).alias("v"))
    rows = materialize(rows.withColumn("class", F.when(
        F.col("v").isNotNull() & F.col("label").isNotNull() & F.col("id").isNotNull(), F.xxhash64("label", "v"))), "vectors")
    classes = materialize(rows.where("class IS NOT NULL").select("class", "label", "id", "v").dropDuplicates(["class", "id"])
                          .groupBy("class", "label").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v")),
                          "vector_classes")
    sample = sample_vectors(classes, "class", "v")
    sample /= np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    forest = grow(sample, trees, depth_for(classes.count(), leaf_rows), seed)
    # Half of what the projections of two linked vectors typically differ by.
    spill = np.sqrt(2 - 2 * least_cosine) / np.sqrt(max(1, sample.shape[1])) / 2
    sent = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.array(batch["v"].tolist(), "float64")
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                inside = np.concatenate(sent.value.leaf_sets(x, spill), axis=1)
                yield batch.assign(leaves=[np.flatnonzero(r) for r in inside])

    placed = materialize(classes.select("class", "label", "copies", "v").mapInPandas(
        place, f"class long, label {classes.schema['label'].dataType.simpleString()}, copies long, "
               f"v {classes.schema['v'].dataType.simpleString()}, leaves array<long>"), "vector_leaves")
    members = placed.withColumn("leaf", F.explode("leaves"))
    members = block_pairs(members, ["leaf", "label"], "class", BLOCK_ROWS)

    def compare(group: pa.Table) -> pa.Table:
        leaf, low, high = (group[c][0].as_py() for c in ("leaf", "a", "b"))
        ids, copies, own = (group[c].to_numpy() for c in ("class", "copies", "own"))
        x = np.array(group["v"].to_pylist(), "float64")
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        leaves = group["leaves"].to_pylist()
        width = max(map(len, leaves))
        left = np.array([r + [-1] * (width - len(r)) for r in leaves])
        right = np.where(left < 0, -2, left)
        links, pairs = np.zeros(len(ids), "int64"), []
        for at in range(0, len(ids), 500):
            i, j = np.nonzero(x[at:at + 500] @ x[at:].T >= least_cosine)
            i, j = i + at, j + at
            apart = (i < j) & ((own[i] != own[j]) if low != high else True)
            i, j = i[apart], j[apart]
            pairs.append((i, j))
            for part in range(0, len(i), 50_000):
                a, b = i[part:part + 50_000], j[part:part + 50_000]
                new = first_meeting(left[a], right[b]) == leaf
                np.add.at(links, a[new], copies[b[new]])
                np.add.at(links, b[new], copies[a[new]])
        root = joined(len(ids), *(np.concatenate(p) for p in zip(*pairs)))
        used = (links > 0) | (root != np.arange(len(ids)))
        return pa.table({"class": ids[used], "root": ids[root[used]], "links": links[used]})

    found = materialize(members.groupBy("leaf", "label", "a", "b").applyInArrow(
        compare, "class long, root long, links long"), "vector_links")
    component = connected_components(found.select(F.col("class").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    joined_classes = (classes.select("class", "low", "copies").join(links, "class", "left")
                      .join(component.withColumnRenamed("id", "class"), "class", "left")
                      .withColumn("component", F.coalesce("component", "class")))
    lowest = joined_classes.groupBy("component").agg(F.min("low").alias("component_id"))
    known = joined_classes.join(lowest, "component").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.select("id", "class").join(known, "class", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def deduplicate_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings with their near-duplicate groups."""
    return near_duplicates(corpus_table(spark, source_dir, "embeddings"))
