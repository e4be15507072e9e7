"""Similarity join of documents on the Jaccard similarity of their word n-grams.

1. Documents with equal n-gram sets form a class; the join works on one set per class.
2. Each set is summarised by its smallest n-gram hashes. Sets that share too few of them
   with all other sets together can't be similar to any and leave. The others are counted
   in full and keep a prefix: their rarest shared n-grams, so many that two similar sets
   have one in common.
3. Overlaps are counted by vertical partitioning: the global order of n-gram hashes is cut
   into fragments, each pair's overlap is counted per fragment and then summed.
4. Pairs are taken in two rounds. First every set meets a few hubs of each list of sets
   with a hash in common, which joins large groups of near copies without comparing all
   their members. Then the lists that still hold sets of different components are compared
   in full, in blocks that return links only.

All n-grams of a set are counted for the decision. The summary in step 2 is a random sample
of ``SUMMARY`` n-grams, of which similar sets share three quarters on average; two such sets
are missed only if they share fewer than ``LEAST_SHARED``, a chance below 1e-7. Sets of up
to three quarters of ``SUMMARY`` n-grams are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.common import block_pairs, connected_components, corpus_table, joined, materialize

WORDS = 5
LEAST_PERCENT = 75
SUMMARY = 48
LEAST_SHARED = 18
HUBS = 3
#: Sets in one block of a cluster, and n-grams whose overlaps are counted at a time.
BLOCK_SETS = 500
SLICE = 4_096
FRAGMENT_BITS = 3  # the order of hashes is cut into 2**3 fragments
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xFF51AFD7ED558CCD], "uint64")


def ngram_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams.

    A-Z are lower-cased; words are separated by spaces and the control characters from tab
    to carriage return. A shorter text is one n-gram; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.array([], "uint64")
    codes = np.fromiter(map(xxh3_64_intdigest, found), "uint64", len(found))
    width = min(words, len(codes))
    total = np.full(len(codes) - width + 1, width, "uint64")
    for i in range(width):
        total = (total + codes[i:len(codes) - width + 1 + i]) * _FACTORS[i % len(_FACTORS)]
        total ^= total >> np.uint64(29)
    return np.unique(total * _FACTORS[0])


def summaries(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per row: ``id``, the size of its set, a hash of the whole set and the smallest
    n-gram hashes."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_hashes(t.as_py(), words) for t in batch.column(1)]
            whole = [int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()),
                 pa.array([s[:SUMMARY].view("int64") for s in sets], pa.list_(pa.int64()))],
                ["id", "n", "set_id", "smallest"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(summarise, f"id {kind}, n long, set_id long, smallest array<long>")


def fragments(docs: DataFrame, text: str, words: int) -> DataFrame:
    """The n-gram sets of ``docs`` cut by the global order: ``set_id``, ``n``, ``fragment``
    and the ``members`` that fall in it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                found = ngram_hashes(value.as_py(), words)
                whole = int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)
                part = (found >> np.uint64(64 - FRAGMENT_BITS)).astype("int64")
                for p in np.unique(part):
                    rows.append((whole, len(found), int(p), found[part == p].view("int64")))
            if rows:
                a, b, c, d = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.int32()),
                     pa.array(d, pa.list_(pa.int64()))], ["set_id", "n", "fragment", "members"])

    return (docs.select(text).mapInArrow(cut, "set_id long, n long, fragment int, members array<long>")
            .dropDuplicates(["set_id", "fragment"]))


def links(pairs: DataFrame, parts: DataFrame, least_percent: int) -> DataFrame:
    """The ``(src, dst)`` pairs whose overlap, summed over all fragments, is at least
    ``least_percent`` of their union."""
    first = parts.select(F.col("set_id").alias("src"), F.col("n").alias("n1"), "fragment", F.col("members").alias("m1"))
    second = parts.select(F.col("set_id").alias("dst"), F.col("n").alias("n2"), "fragment", F.col("members").alias("m2"))
    counted = (pairs.join(first, "src").join(second, ["dst", "fragment"])
               .select("src", "dst", "n1", "n2", F.size(F.array_intersect("m1", "m2")).alias("shared"))
               .groupBy("src", "dst", "n1", "n2").agg(F.sum("shared").alias("shared")))
    union = F.col("n1") + F.col("n2") - F.col("shared")
    return counted.where(100 * F.col("shared") >= least_percent * union).select("src", "dst")


def compare_clusters(clusters: DataFrame, parts: DataFrame, least_percent: int) -> DataFrame:
    """Links ``(src, dst)`` that join all similar sets of each cluster ``(id, component)``.

    Only sets of similar size can link, so a cluster is split by size, and large groups are
    compared in pairs of blocks. Each task sums the overlaps of its sets over slices of the
    global order and returns one link per set at most.
    """
    step = -np.log(least_percent / 100) if least_percent < 100 else 1.0
    sets = (parts.join(clusters.withColumnRenamed("id", "set_id"), "set_id")
            .groupBy("component", "set_id", "n").agg(F.flatten(F.collect_list("members")).alias("members"))
            .withColumn("own_size", F.floor(F.log(F.col("n")) / step))
            .withColumn("size", F.explode(F.array(F.col("own_size"), F.col("own_size") + 1))))

    def compare(group: pa.Table) -> pa.Table:
        ids, n = group["set_id"].to_numpy(), group["n"].to_numpy()
        members = group["members"].combine_chunks()
        row = np.repeat(np.arange(len(ids)), np.diff(members.offsets.to_numpy()))
        _, code, count = np.unique(members.flatten().to_numpy(), return_inverse=True, return_counts=True)
        several = count[code] > 1
        row, code = row[several], (np.cumsum(count > 1) - 1)[code[several]]
        order = np.argsort(code, kind="stable")
        row, code = row[order], code[order]
        shared = np.zeros((len(ids), len(ids)), "float32")
        for start in range(0, int(code[-1]) + 1 if len(code) else 0, SLICE):
            first, last = np.searchsorted(code, [start, start + SLICE])
            has = np.zeros((len(ids), SLICE), "float32")
            has[row[first:last], code[first:last] - start] = 1
            shared += has @ has.T
        a, b = np.nonzero(np.triu(100 * shared >= least_percent * (n[:, None] + n - shared), 1))
        root = joined(len(ids), a, b)
        linked = root != np.arange(len(ids))
        return pa.table({"src": ids[linked], "dst": ids[root[linked]]})

    return (block_pairs(sets, ["component", "size"], "set_id", BLOCK_SETS)
            .select("component", "size", "a", "b", "set_id", "n", "members")
            .groupBy("component", "size", "a", "b").applyInArrow(compare, "src long, dst long"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                      least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Per row: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable over
    links, where two documents link if the overlap of their n-gram sets is at least
    ``least_percent`` (75 or more) of the union.

    Null, empty and blank texts have no n-grams and are their own component; repeated rows
    give one row each. Other columns are ignored.
    """
    if not 75 <= least_percent <= 100:
        raise ValueError("least_percent must be from 75 to 100")
    rows = materialize(summaries(docs, key, text, words), "ngram_summaries")
    classes = materialize(rows.where("n > 0").groupBy("set_id").agg(
        F.min("id").alias("low"), F.first("n").alias("n"), F.first("smallest").alias("smallest")), "ngram_classes")

    # Sets whose summaries share too little with all the others together leave.
    sample = classes.select("set_id", "low", "n", F.explode("smallest").alias("hash"))
    need = F.when(F.col("n") <= SUMMARY * 3 // 4, F.ceil(F.col("n") * least_percent / 100)).otherwise(LEAST_SHARED)
    wanted = (sample.join(_in_several(sample), "hash").groupBy("set_id", "low", "n").count().where(F.col("count") >= need)
              .select(F.col("low").alias(key)))
    parts = materialize(fragments(docs.join(wanted, key, "left_semi"), text, words), "ngram_fragments")

    # Of the rest, a set keeps its rarest shared n-grams: two similar sets have one in common.
    full = parts.select("set_id", "n", F.explode("members").alias("hash"))
    need = F.ceil(F.col("n") * least_percent / 100).cast("int")
    lists = materialize(
        full.join(_in_several(full), "hash").groupBy("set_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "hash"))).alias("shared"))
        .where(F.size("shared") >= need)
        .select("set_id", (F.size("shared") / F.col("n")).alias("central"),
                F.explode(F.slice("shared", F.lit(1), F.size("shared") - need + 1)).alias("s"))
        .select("set_id", "central", F.col("s.hash").alias("hash")), "ngram_prefixes")

    # The fewer n-grams of its own a set has, the closer it is to what its copies share.
    orders = [F.struct("central", F.xxhash64("set_id", F.lit(i))) for i in range(HUBS)]
    hubs = lists.groupBy("hash").agg(F.count(F.lit(1)).alias("sets"), *(
        F.max_by("set_id", o).alias(f"hub{i}") for i, o in enumerate(orders))).where("sets > 1")
    near = (lists.join(hubs, "hash")
            .select("set_id", F.explode(F.array_distinct(F.array(*(f"hub{i}" for i in range(HUBS))))).alias("hub")))
    first = materialize(links(_ordered(near, "set_id", "hub"), parts, least_percent), "ngram_links")

    found = connected_components(first)
    placed = materialize(lists.join(found, lists["set_id"] == found["id"], "left").select(
        "hash", "set_id", F.coalesce("component", "set_id").alias("component")), "ngram_placed")
    mixed = placed.groupBy("hash").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    placed = placed.join(mixed.select("hash"), "hash", "left_semi")
    # Sets with a chain of common hashes form a cluster.
    roots = placed.groupBy("hash").agg(F.min("set_id").alias("dst"))
    clusters = connected_components(placed.join(roots, "hash").select(F.col("set_id").alias("src"), "dst"))
    second = compare_clusters(clusters, parts, least_percent)

    found = connected_components(first.union(second)).withColumnRenamed("id", "set_id")
    placed = classes.select("set_id", "low").join(found, "set_id")
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    linked = placed.join(lowest, "component").select("set_id", "component_id")
    known = classes.select("set_id", "low").join(linked, "set_id", "left").select(
        "set_id", F.coalesce("component_id", "low").alias("component_id"))
    return (rows.join(known, "set_id", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def _in_several(members: DataFrame) -> DataFrame:
    """The hashes that more than one set has, with the number of those ``sets``."""
    return members.groupBy("hash").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct pairs of different sets, the smaller id first."""
    return (pairs.where(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).distinct())


def similar_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with the group of near copies they belong to."""
    return similar_documents(corpus_table(spark, source_dir, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Documents
    without an id stay."""
    kept = similar_documents(docs.where("doc_id IS NOT NULL")).where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .union(docs.where("doc_id IS NULL")).select(docs.columns))
