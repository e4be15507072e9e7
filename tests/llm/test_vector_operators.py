"""Vector and sharding operators against brute-force versions."""

from __future__ import annotations

from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import nearest, sharding, vector_dedup
from ledgerlens.llm.common import connected_components


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16))
    x[300:400] = x[7] + 0.15 * rng.normal(size=(100, 16))
    x[400:420] = x[9]
    rows = [(i, [float(c) for c in v], int(i % 3 if i < 300 else 1)) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1),
             (904, rows[1][1], None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4), x


def test_near_duplicates_match_brute_force(table):
    df, x = table
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([i % 3 if i < 300 else 1 for i in range(600)])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    root = vector_dedup.joined(600, *np.nonzero(linked))
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(df, leaf_rows=100).collect()}
    assert len(got) == 605
    assert [got[i].n_links for i in range(600)] == linked.sum(1).tolist()
    assert [got[i].component_id for i in range(600)] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_neighbours_are_found_and_scored_exactly(table):
    df, x = table
    got = nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10, leaf_rows=100).collect()
    known = dict(enumerate(x)) | {904: x[1]}
    hits = 0
    for q in range(0, 600, 20):
        score = {i: float(v @ x[q]) for i, v in known.items() if i != q}
        best = sorted(score, key=lambda i: (-score[i], i))[:10]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 0.9 * 300


def test_shards_hold_every_row_once(spark):
    rows = spark.range(1003).select("id", (F.col("id") % 2).alias("slot")).repartition(6)
    got = sharding.shuffle_into_shards(rows.drop("slot"), 4).collect()
    assert sorted(r.id for r in got) == list(range(1003))
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
    assert sorted(map(len, slots)) == [250, 251, 251, 251]
    assert all(s == list(range(len(s))) for s in slots)
    assert sharding.shuffle_into_shards(rows.limit(0), 4).count() == 0


def test_draws_follow_the_hypergeometric_distribution(spark):
    draws = spark.range(20_000).select(sharding.hypergeometric(
        F.lit(30), F.lit(50), F.lit(20), sharding.uniform(F.col("id"))).alias("k")).groupBy("k").count().collect()
    for r in draws:
        assert abs(r["count"] / 20_000 - comb(30, r.k) * comb(50, 20 - r.k) / comb(80, 20)) < 0.015


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(7, 7), (300, 300)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in (100, *range(200, 230))}
