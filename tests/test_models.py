"""Churn models recover a planted signal; the evaluation steps are exact on fixed scores."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.operators import churn
from ledgerlens.plans import churn as jobs


def brute_auc(scores):
    pos = [s for s, y in scores if y == 1]
    neg = [s for s, y in scores if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_exact_with_ties(spark):
    rnd = random.Random(3)
    scores = [(round(rnd.random(), 1), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame([(i, y, s) for i, (s, y) in enumerate(scores)],
                               "user_id long, churned int, probability double")
    got = churn.roc_auc(spark, {"m": df}).first().auc
    assert got == round(brute_auc(scores) + 1e-12, 3)
    one_class = df.where("churned = 1")
    assert churn.roc_auc(spark, {"m": one_class}).first().auc is None


def test_classification_report_on_fixed_scores(spark):
    data = [(1, 1, 0.9), (2, 1, 0.4), (3, 0, 0.6), (4, 0, 0.1), (5, 0, 0.2), (6, 1, 0.8)]
    df = spark.createDataFrame(data, "user_id long, churned int, probability double")
    rep = {r.label: r for r in churn.classification_report({"m": df}).collect()}
    assert (rep["1"].precision, rep["1"].recall, rep["1"].support) == (2 / 3, 2 / 3, 3)
    assert (rep["0"].precision, rep["0"].recall, rep["0"].support) == (2 / 3, 2 / 3, 3)
    assert rep["accuracy"].f1 == 4 / 6 and rep["accuracy"].support == 6
    assert abs(rep["weighted avg"].f1 - 2 / 3) < 1e-12


def planted(spark, n=600):
    """Made-up users whose churn depends only on their login count."""
    rnd = random.Random(11)
    rows = []
    for i in range(n):
        logins = rnd.randint(0, 40)
        churned = 1 if logins < 15 else 0
        if rnd.random() < 0.05:
            churned = 1 - churned
        rows.append((i, rnd.randint(0, 2), rnd.randint(0, 5), rnd.choice(["kol", "organic", "referral"]),
                     rnd.randint(1, 400), rnd.randint(0, 50), float(rnd.randint(0, 900)), float(rnd.random()),
                     rnd.randint(0, 30), logins, rnd.randint(0, 5), float(rnd.randint(0, 500)), churned))
    schema = ("user_id long, kyc_level int, vip_level int, reg_channel string, account_age_days int, "
              "trades long, gmv double, fee double, active_days long, logins long, deposit_cnt long, "
              "deposit_usd double, churned int")
    return spark.createDataFrame(rows, schema)


def test_models_recover_planted_signal(spark):
    labelled = planted(spark)
    channels = churn.channel_values(labelled)
    names = churn.feature_names(channels)
    encoded = churn.one_hot_features(labelled, channels)
    split = churn.stratified_split(labelled)
    sizes = {r.churned: (r.n, r.t) for r in split.groupBy("churned").agg(
        F.count("*").alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    assert all(t == -(-n // 4) for n, t in sizes.values())
    with_split = encoded.join(split.select("user_id", "is_test"), "user_id")
    scaled = churn.standardize(with_split, len(names))
    weights = churn.balanced_weights(split.where(~F.col("is_test")))
    train_s = scaled.where(~F.col("is_test")).join(weights.select("user_id", "weight"), "user_id")
    test_s = scaled.where(F.col("is_test"))
    lr = churn.churn_logistic(train_s, test_s)
    train_f = with_split.where(~F.col("is_test")).join(weights.select("user_id", "weight"), "user_id")
    model = churn.fit_forest(train_f, trees=30)
    rf = churn.churn_forest(None, with_split.where(F.col("is_test")), model=model)
    auc = {r.model: r.auc for r in churn.roc_auc(spark, {"logistic": lr, "forest": rf}).collect()}
    assert auc["logistic"] > 0.8 and auc["forest"] > 0.8
    top = churn.feature_importance(spark, model, names).first()
    assert top.feature == "logins"
    stats = scaled.where(~F.col("is_test")).select(F.col("scaled")[9].alias("x")).agg(
        F.avg("x"), F.stddev_pop("x")).first()
    assert abs(stats[0]) < 1e-9 and abs(stats[1] - 1) < 1e-9


def test_model_jobs_leave_nothing_cached(spark, sf0001):
    cache = spark._jsparkSession.sharedState().cacheManager()
    before = cache.numCachedEntries()
    assert jobs.balanced_weights(spark, sf0001).count() > 0
    assert cache.numCachedEntries() == before


def test_logistic_fit_runs_in_few_partitions(spark, monkeypatch):
    seen, fit_rows = [], churn._fit_rows
    monkeypatch.setattr(churn, "_fit_rows", lambda train, col: seen.append(train.rdd.getNumPartitions()) or fit_rows(train, col))
    rows = spark.range(400).selectExpr("id AS user_id", "int(id % 2) AS churned", "1.0D AS weight",
                                       "array(double(id % 7)) AS scaled").repartition(64)
    assert churn.churn_logistic(rows, rows).count() == 400
    assert seen[0] <= spark.sparkContext.defaultParallelism


def test_fit_rows_leave_out_the_joins_before_them(spark):
    weights = spark.range(400).selectExpr("id AS user_id", "1.0D + id AS weight")
    train = spark.range(400).selectExpr("id AS user_id", "int(id % 2) AS churned", "array(double(id)) AS scaled").join(
        weights, "user_id").repartition(5)
    rows = churn._fit_rows(train, "scaled")
    assert "Join" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.rdd.getNumPartitions() == 5
    assert sorted((r._vec[0], r._label, r.weight) for r in rows.collect()) == [(i, i % 2, i + 1) for i in range(400)]
