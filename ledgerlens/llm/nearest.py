"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

Every vector is indexed under its leaf in each tree. A query visits the leaves that a
priority queue shared by all trees gives first, and all vectors there are ranked by their
exact inner product: first those near the query, then what the other leaves have above the
``k``-th best of these. How many leaves a query visits is measured first: on a bounded sample,
it is the smallest number that finds the wanted share of true neighbours. Among more rows,
neighbours are closer and easier to find, so the share holds for the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import corpus_table, materialize
from ledgerlens.llm.vector_forest import Forest, depth_for, grow, sample_vectors, usable

NEIGHBOURS = 20
TREES = 4
LEAF_ROWS = 1_000
RECALL = 0.96
#: Neighbouring leaves that one task ranks together, and the rows it takes; larger groups
#: are cut into blocks of this size.
GROUP_LEAVES = 16
BLOCK_ROWS = 20_000


def leaves_to_visit(forest: Forest, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
    """The smallest number of leaves that finds ``recall`` of the ``k`` nearest sampled rows
    of some sampled queries."""
    queries = min(queries, len(sample))
    scores = sample[:queries] @ sample.T
    scores[np.arange(queries), np.arange(queries)] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :k]
    leaf = np.array([s.argmax(1) for s in forest.leaf_sets(sample)])
    everything, found_at = forest.trees * forest.leaves, []
    for query, rows in zip(sample[:queries], nearest):
        place = np.empty((forest.trees, forest.leaves), "int64")
        for i, (tree, at) in enumerate(forest.search(query, everything)):
            place[tree, at] = i + 1
        found_at.append(place[np.arange(forest.trees)[:, None], leaf[:, rows]].min(0))
    found = np.sort(np.concatenate(found_at)) if found_at else np.array([1])
    return int(found[min(len(found) - 1, int(np.ceil(recall * len(found))))])


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                       k: int = NEIGHBOURS, recall: float = RECALL, trees: int = TREES,
                       leaf_rows: int = LEAF_ROWS, seed: int = 0) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each row where ``is_query``
    holds: ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller key.

    Rows without a key and vectors that are null, zero or hold null or non-finite
    components take no part. Rows that repeat a key count once. With ``k`` other rows or
    fewer, a query gets all it finds.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.where(usable(vector) & F.col(key).isNotNull())
                       .withColumn("_query", F.coalesce(is_query, F.lit(False)))
                       .groupBy(F.col(key).alias("id")).agg(F.min(vector).alias("v"), F.max("_query").alias("q")),
                       "search_vectors")
    count = rows.count()
    sample = sample_vectors(rows, "id", "v")
    forest = grow(sample, trees, depth_for(count, leaf_rows), seed)
    visits = forest.trees * forest.leaves if count <= leaf_rows else leaves_to_visit(forest, sample, k, recall)
    sent = spark.sparkContext.broadcast(forest)
    id_type = rows.schema["id"].dataType.simpleString()
    span = min(GROUP_LEAVES, forest.leaves)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["v"].tolist(), "float64")
            for tree, inside in enumerate(sent.value.leaf_sets(x) if len(x) else []):
                yield pd.DataFrame({"leaf": tree * sent.value.leaves + inside.argmax(1), "id": batch["id"], "v": batch["v"]})

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaves = sent.value.leaves
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, out = batch.iloc[at:at + 200], []
                for query, v in zip(part["id"], part["v"]):
                    groups: dict[int, list[int]] = {}
                    for tree, leaf in sent.value.search(np.asarray(v, "float64"), visits):
                        groups.setdefault((tree * leaves + leaf) // span, []).append(leaf % span)
                    nearest = {g * span // leaves: g for g in reversed(groups)}
                    out += [(g, nearest[g * span // leaves] == g, found, query, v) for g, found in groups.items()]
                yield pd.DataFrame(out, columns=["to_group", "first", "leaves", "id", "v"])

    columns = f"id {id_type}, v {rows.schema['v'].dataType.simpleString()}"
    indexed = materialize(rows.select("id", "v").mapInPandas(place, f"leaf long, {columns}"), "search_index")
    indexed = indexed.withColumn("group", F.floor(F.col("leaf") / span)).withColumn("leaf", F.col("leaf") % span)
    # One row per group of leaves: their number is bounded by the sample.
    blocks = F.broadcast(indexed.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")))
    indexed = indexed.join(blocks, "group").select(
        "group", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), "leaf", "id", "v")
    asked = materialize(rows.where("q").select("id", "v").mapInPandas(
        visit, f"to_group long, first boolean, leaves array<int>, {columns}"), "search_visits")

    def rank(queries: pa.Table, found: pa.Table) -> pa.Table:
        out = {"query_id": [], "ids": [], "scores": []}
        if len(queries) and len(found):
            ids = np.array(found["id"].to_pylist())
            order = np.argsort(ids, kind="stable")
            ids, leaf = ids[order], found["leaf"].to_numpy()[order]
            x = np.array(found["v"].to_pylist(), "float64")[order]
            for at in range(0, len(queries), 256):
                part = queries.slice(at, 256)
                scores = np.array(part["v"].to_pylist(), "float64") @ x.T
                for query, leaves, least, row in zip(part["id"].to_pylist(), part["leaves"].to_pylist(),
                                                     part["least"].to_pylist(), scores):
                    visited = np.zeros(span, bool)
                    visited[leaves] = True
                    row[~visited[leaf] | (ids == query)] = -np.inf
                    if least is None:
                        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    near = np.flatnonzero((row >= least) & (row > -np.inf))
                    near = near[np.argsort(-row[near], kind="stable")][:k]
                    if len(near):
                        out["query_id"].append(query)
                        out["ids"].append(ids[near].tolist())
                        out["scores"].append(row[near].tolist())
        kind = found.schema.field("id").type
        return pa.table([pa.array(out["query_id"], kind), pa.array(out["ids"], pa.list_(kind)),
                         pa.array(out["scores"], pa.list_(pa.float64()))], names=list(out))

    def search(queries: DataFrame) -> DataFrame:
        """The best rows of each query in each group that it visits, from the score ``least`` on."""
        queries = queries.join(blocks, queries["to_group"] == F.col("group")).select(
            "to_group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("to_block"), "leaves", "id", "v", "least")
        return (queries.groupBy("to_group", "to_block").cogroup(indexed.groupBy("group", "block"))
                .applyInArrow(rank, f"query_id {id_type}, ids array<{id_type}>, scores array<double>")
                .select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("n"))
                .select("query_id", F.col("n.ids").alias(key), F.col("n.scores").alias("score")))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
        return (found.groupBy("query_id", key).agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", key, "score"))

    # The k-th best row near the query bounds what the leaves farther away may add.
    near = materialize(best(search(asked.where("first").withColumn("least", F.lit(None).cast("double")))), "search_near")
    least = near.where(F.col("rank") == k).select(
        F.col("query_id").alias("id"), (F.col("score") - 1e-12 * F.abs("score")).alias("least"))
    return best(near.drop("rank").union(search(asked.where("NOT first").join(least, "id", "left"))))


def search_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_neighbours(corpus_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
