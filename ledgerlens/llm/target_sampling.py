"""Drawing the documents that look most like a target corpus.

Every run of one or two words is a feature, hashed to a bucket by its CRC-32. A bucket's
gain says how much more often the target texts use it than the documents do. A document's
weight is the mean gain of its features; with Gumbel noise added, taking the highest scores
draws documents in proportion to their weights, without replacement.

Frequent words make up most of a text. Their CRC states are computed once and broadcast
(a pair's CRC goes on from the state of its first word), as are the buckets of frequent
pairs. All other features are hashed where they occur, so both ways give the same bucket.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.tiles import global_rank
from ledgerlens.llm.common import corpus_table, materialize

BUCKETS = 10_000
#: Frequent words and pairs that are broadcast at most. A word is frequent if it makes up at
#: least this share of the words of some part of the corpus, as every word does that makes up
#: this share of all words.
HEAD_FEATURES = 50_000
HEAD_SHARE = 1e-5
#: Distinct words or pairs that a task counts before it passes them on.
COUNTED_FEATURES = 500_000
#: Lower-cases A-Z and turns every other ASCII sign but digits into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, in UTF-8: runs of digits, letters and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class States(dict):
    """CRC-32 by word; words that are not held are hashed directly and not kept."""

    __missing__ = staticmethod(crc32)


class Features:
    """Buckets of a text's features, from the frequent words and pairs that are known."""

    def __init__(self, words: list[bytes], pairs: list[bytes], longest: int, buckets: int):
        self.states = States((word, crc32(word)) for word in words)
        self.pairs = {tuple(pair.split()): crc32(pair) % buckets for pair in pairs}
        self.longest, self.buckets = longest, buckets

    def __call__(self, words: list[bytes]) -> np.ndarray:
        states = list(map(self.states.__getitem__, words))
        single = np.array(states, np.int64) % self.buckets
        if self.longest == 1 or len(words) < 2:
            return single
        double = [crc32(b" " + pair[1], state) % self.buckets if bucket is None else bucket
                  for pair, bucket, state in zip(pairwise(words), map(self.pairs.get, pairwise(words)), states)]
        return np.concatenate([single, np.array(double, np.int64)])


def _map_texts(docs: DataFrame, columns: list[str], schema: str,
               convert: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    return docs.select(*columns).mapInArrow(convert, schema)


def frequent_features(docs: DataFrame, text: str, longest: int) -> tuple[list[bytes], list[bytes]]:
    """The most frequent words and word pairs of all texts, each list bounded."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent() -> pa.RecordBatch:
            least = [HEAD_SHARE * seen.total() for seen in counts]
            rows = [(size, feature, n) for size, seen in enumerate(counts, 1)
                    for feature, n in seen.items() if n >= least[size - 1]]
            size, feature, n = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(size, pa.int32()), pa.array(feature, pa.binary()),
                                               pa.array(n, pa.int64())], ["size", "feature", "n"])

        counts = [Counter() for _ in range(longest)]
        for batch in batches:
            for value in batch.column(0):
                words = words_of(value.as_py())
                counts[0].update(words)
                if longest == 2:
                    counts[1].update(map(b" ".join, pairwise(words)))
                if max(map(len, counts)) > COUNTED_FEATURES:
                    yield frequent()
                    for seen in counts:
                        seen.clear()
        yield frequent()

    totals = (_map_texts(docs, [text], "size int, feature binary, n long", count)
              .groupBy("size", "feature").agg(F.sum("n").alias("n")))
    totals = materialize(totals, "frequent_features")
    heads = [totals.where(F.col("size") == size).orderBy(F.desc("n"), "feature").limit(HEAD_FEATURES).collect()
             for size in range(1, longest + 1)]
    return [bytes(r.feature) for r in heads[0]], [bytes(r.feature) for head in heads[1:] for r in head]


def bucket_totals(docs: DataFrame, text: str, features: Broadcast) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends one row per
    bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets_of = Features(*features.value)
        totals = np.zeros(buckets_of.buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                totals += np.bincount(buckets_of(words_of(value.as_py())), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype("int32")), pa.array(totals[used])], ["bucket", "n"])

    out = np.zeros(features.value[-1], np.int64)
    for row in _map_texts(docs, [text], "bucket int, n long", count).groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share of the target over its share of the
    source, both with one count added, rounded down."""
    sources, targets = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * sources / ((s + 1) * targets)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise fixed by ``seed`` and the row's key, in thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                     buckets: int = BUCKETS, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank``.

    ``percent`` of the documents of at least ``least_words`` words are drawn (rounded down);
    equal scores go to the smaller key. Features are runs of up to ``longest`` words, 1 or 2.
    A null text has no words and weight 0. Repeated rows count, and are ranked, one by one;
    a null key counts as an empty one. Other columns are left out.
    """
    if longest not in (1, 2):
        raise ValueError("longest must be 1 or 2")
    sc = docs.sparkSession.sparkContext
    features = sc.broadcast((*frequent_features(docs, text, longest), longest, buckets))
    gains = sc.broadcast(bucket_gains(bucket_totals(docs, text, features), bucket_totals(target, text, features)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets_of, gain = Features(*features.value), gains.value
        for batch in batches:
            rows = []
            for value in batch.column(1):
                words = words_of(value.as_py())
                found = buckets_of(words)
                rows.append((len(words), len(found), int(gain[found].sum()) // max(len(found), 1)))
            columns = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             [key, "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    scored = materialize(_map_texts(docs, [key, text], f"`{key}` {kind}, n_words long, n_features long, weight long", weigh)
                         .withColumn("score", F.col("weight") + gumbel_noise(F.col(key), seed)), "target_scores")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    ranked = global_rank(able, [F.desc("score"), F.asc(key)], "rank").withColumn("rank", F.col("rank") + 1)
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
            .drop("n_words"))


def draw_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tenth of all documents that is most like the benchmark texts, drawn by weight."""
    return draw_like_target(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "benchmark"))
