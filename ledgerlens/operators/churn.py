"""Churn modelling: per-user features, the inactivity label, a seeded stratified
split, scaling and class weights, MLlib logistic regression and random forest, and
their hold-out evaluation.

Every step is a DataFrame transformation or an MLlib estimator, so the data
stays distributed; only model parameters and per-class counts are small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.rounding import half_up_double, ratio_half_up
from ledgerlens.functions.tiles import rank_within
from ledgerlens.operators.common import distinct_rows, trader_trades
from ledgerlens.schemas import normalized
from ledgerlens.session import checkpoint_root

NUMERIC_FEATURES = ("kyc_level", "vip_level", "account_age_days", "trades", "gmv", "fee",
                    "active_days", "logins", "deposit_cnt", "deposit_usd")
NO_TRADE_RECENCY = 999
CHANNEL_PREFIX = "ch_"


def _as_date(as_of: str | dt.date):
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def _zero(precision: int, scale: int):
    return F.lit(0).cast(T.DecimalType(precision, scale))


def churn_features(users: DataFrame, trades: DataFrame, logins: DataFrame, cash: DataFrame,
                   as_of: str | dt.date = "2026-07-01") -> DataFrame:
    """One row per account: profile, trading, login and deposit features.

    Each fact is aggregated per account first; the aggregates come out hash
    partitioned by user_id, so the three left joins add no further shuffle of them.
    Missing counts and sums are 0; recency without trades is 999.
    """
    day = _as_date(as_of)
    t = (trader_trades(trades, ["amount", "fee", "ts"]).groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("trades"), F.sum("amount").alias("gmv"),
              F.sum("fee").alias("fee"), F.count_distinct(F.to_date("ts")).alias("active_days"),
              F.max(F.to_date("ts")).alias("_last")))
    lg = logins.groupBy("user_id").agg(F.count_distinct("id").alias("logins"))
    dep = (distinct_rows(cash.where(normalized("direction") == "DEPOSIT"), "id", ["user_id", "amount_usd"])
           .groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("deposit_cnt"), F.sum("amount_usd").alias("deposit_usd")))
    u = users.select("user_id", "kyc_level", "vip_level", "reg_channel", "reg_time")
    j = u.join(t, "user_id", "left").join(lg, "user_id", "left").join(dep, "user_id", "left")
    return j.select(
        "user_id",
        F.coalesce(F.col("kyc_level").cast("int"), F.lit(0)).alias("kyc_level"),
        F.col("vip_level").cast("int").alias("vip_level"),
        normalized("reg_channel", "lower").alias("reg_channel"),
        F.datediff(day, F.to_date("reg_time")).cast("int").alias("account_age_days"),
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce(F.col("gmv"), _zero(34, 8)).cast(T.DecimalType(34, 8)).alias("gmv"),
        F.coalesce(F.col("fee"), _zero(30, 8)).cast(T.DecimalType(30, 8)).alias("fee"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        F.coalesce(F.datediff(day, "_last"), F.lit(NO_TRADE_RECENCY)).cast("int")
        .alias("days_since_last_trade"),
        F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins"),
        F.coalesce("deposit_cnt", F.lit(0)).cast("bigint").alias("deposit_cnt"),
        F.coalesce(F.col("deposit_usd"), _zero(34, 8)).cast(T.DecimalType(34, 8)).alias("deposit_usd"))


def churn_label(features: DataFrame, inactive_days: int = 30) -> DataFrame:
    """Drop recency and add ``churned``: 1 when the last trade is more than
    ``inactive_days`` days before the observation date (never traded counts)."""
    churned = (F.col("days_since_last_trade") > inactive_days).cast("int").alias("churned")
    cols = [c for c in features.columns if c != "days_since_last_trade"]
    return features.select(*cols, churned)


def active_accounts(users: DataFrame, trades: DataFrame, logins: DataFrame, cash: DataFrame, day: dt.date,
                    active_days: int = 30) -> DataFrame:
    """The features of :func:`churn_features` as they stood at the start of ``day``, for the
    accounts that traded in the ``active_days`` days before it."""
    start = F.lit(day).cast("timestamp_ntz")
    features = churn_features(users, trades.where(F.col("ts") < start), logins.where(F.col("login_ts") < start),
                              cash.where(F.col("ts") < start), day)
    return features.where(F.col("days_since_last_trade") <= active_days)


def stopped_trading(accounts: DataFrame, trades: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Add ``churned``: 1 for the accounts without a trade from ``start`` until ``end``."""
    low, high = (F.lit(d).cast("timestamp_ntz") for d in (start, end))
    later = (trades.where((F.col("ts") >= low) & (F.col("ts") < high) & F.col("user_id").isNotNull())
             .select("user_id").distinct().withColumn("_traded", F.lit(True)))
    return accounts.join(later, "user_id", "left").withColumn("churned", F.col("_traded").isNull().cast("int")).drop("_traded")


def churn_rate(labelled: DataFrame) -> DataFrame:
    """Sample size and churn percentage (1dp)."""
    return labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("churned").alias("_c")).select(
        "n", ratio_half_up(F.coalesce("_c", F.lit(0)), "n", 1, 100).alias("churn_pct"))


def channel_values(labelled: DataFrame, col: str = "reg_channel") -> list[str]:
    """Sorted distinct categories (the size of the one-hot encoding, not of the data)."""
    return sorted(r[0] for r in labelled.select(col).distinct().collect() if r[0] is not None)


def feature_names(channels: Sequence[str]) -> list[str]:
    return list(NUMERIC_FEATURES) + [CHANNEL_PREFIX + c for c in channels]


def one_hot_features(labelled: DataFrame, channels: Sequence[str] | None = None,
                     col: str = "reg_channel", numeric_features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """``user_id, churned, features``: the numeric features then one indicator per
    channel in ascending order, none dropped, as ``array<double>``."""
    chans = list(channels) if channels is not None else channel_values(labelled, col)
    numeric = [F.col(c).cast("double") for c in numeric_features]
    flags = [F.when(F.col(col) == c, 1.0).otherwise(0.0) for c in chans]
    return labelled.select("user_id", "churned", F.array(*numeric, *flags).alias("features"))


def split_key(seed: int) -> F.Column:
    """A reproducible pseudo-random order key from the seed and the id alone."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string")))


def stratified_split(labelled: DataFrame, label: str = "churned", test: float = 0.25, seed: int = 42) -> DataFrame:
    """``user_id, churned, is_test``: exactly ceil(test x n_c) test rows per class,
    chosen by a seeded hash of the id, so any cluster gives the same split."""
    keyed = labelled.select("user_id", label, split_key(seed).alias("_key"))
    ranked = rank_within(keyed, label, [F.col("_key").asc(), F.col("user_id").asc()], "_r")
    return (ranked
            .select("user_id", F.col(label).cast("int").alias(label),
                    (F.col("_r") < F.ceil(F.col("size") * F.lit(test))).alias("is_test")))


def standardize(df: DataFrame, width: int, features: str = "features", out: str = "scaled") -> DataFrame:
    """Replace ``features`` by ``out``: (x - mean) / sd per position, with means and
    population deviations over the rows where ``is_test`` is false; sd 0 divides by 1."""
    train = df.where(~F.col("is_test"))
    stats = train.agg(
        F.array(*[F.avg(F.col(features)[i]) for i in range(width)]).alias("_mu"),
        F.array(*[F.stddev_pop(F.col(features)[i]) for i in range(width)]).alias("_sd"))
    scaled = F.transform(features, lambda x, i: (x - F.col("_mu")[i]) / F.when(
        F.col("_sd")[i] > 0, F.col("_sd")[i]).otherwise(F.lit(1.0)))
    cols = [c for c in df.columns if c != features]
    return df.crossJoin(F.broadcast(stats)).select(*cols, scaled.alias(out))


def balanced_weights(train: DataFrame, label: str = "churned") -> DataFrame:
    """``user_id, churned, weight`` with weight = n / (2 x n_c)."""
    sizes = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = sizes.agg(F.sum("_nc").alias("_n"))
    return (train.select("user_id", label)
            .join(F.broadcast(sizes), label).crossJoin(F.broadcast(total))
            .select("user_id", label, (F.col("_n") / (F.lit(2.0) * F.col("_nc"))).alias("weight")))


def _fit_input(df: DataFrame, col: str, label: str = "churned") -> DataFrame:
    return df.withColumn("_vec", array_to_vector(col)).withColumn("_label", F.col(label).cast("double"))


def _fit_rows(train: DataFrame, col: str) -> DataFrame:
    """Training rows for the iterative fit, checkpointed; all partitions take part in it.

    Every task of a fit reports the metrics of all operators its rows come from to Spark's
    driver. The checkpoint leaves out the joins before it and keeps rows and partitions.
    """
    checkpoint_root(train.sparkSession)
    cached = _fit_input(train, col).persist()
    rows = cached.select("_vec", "_label", "weight").checkpoint()
    cached.unpersist()
    return rows


def _score(model, test: DataFrame, label: str = "churned") -> DataFrame:
    return model.transform(test).select(
        "user_id", F.col(label).cast("int").alias(label),
        vector_to_array("probability")[1].alias("probability"))


def churn_logistic(train: DataFrame, test: DataFrame, features: str = "scaled",
                   max_iter: int = 1000, c: float = 1.0) -> DataFrame:
    """Class-weighted L2 logistic regression (strength C, intercept unpenalised) on
    ``train`` (with ``weight``), scoring churn probability for ``test``.

    MLlib minimises the weight-normalised loss plus regParam/2 |b|^2, which equals
    C x summed weighted loss + |b|^2 / 2 when regParam = 1 / (C x total weight).
    """
    # Every step of the fit sends a result from each partition to Spark's driver.
    fit_rows = _fit_rows(train.coalesce(train.sparkSession.sparkContext.defaultParallelism), features)
    total_weight = fit_rows.agg(F.sum("weight")).first()[0] or 1.0
    lr = LogisticRegression(featuresCol="_vec", labelCol="_label", weightCol="weight",
                            maxIter=max_iter, regParam=1.0 / (c * total_weight), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=1e-6)
    return _score(lr.fit(fit_rows), _fit_input(test, features))


def fit_forest(train: DataFrame, features: str = "features", trees: int = 200, depth: int = 8,
               seed: int = 42, max_bins: int = 128):
    """Fit the class-weighted random forest (square root of the features per split)."""
    fit_rows = _fit_rows(train, features)
    # A larger node-statistics budget splits more nodes per pass over the data;
    # cached node ids spare deep trees from re-walking every tree per row.
    rf = RandomForestClassifier(featuresCol="_vec", labelCol="_label", weightCol="weight",
                                numTrees=trees, maxDepth=depth, seed=seed, maxBins=max_bins,
                                featureSubsetStrategy="sqrt", impurity="gini",
                                maxMemoryInMB=1024, cacheNodeIds=True)
    return rf.fit(fit_rows)


def churn_forest(train: DataFrame, test: DataFrame, features: str = "features", model=None) -> DataFrame:
    """Churn probability of ``test`` rows from the forest fitted on ``train``."""
    model = model or fit_forest(train, features)
    return _score(model, _fit_input(test, features))


def roc_auc(spark: SparkSession, scored: dict[str, DataFrame], label: str = "churned",
            score: str = "probability") -> DataFrame:
    """Unweighted ROC AUC per model (ties counted half), 3dp; NULL when a class is absent."""
    rows = []
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="_label",
                                              metricName="areaUnderROC", numBins=0)
    for name, df in scored.items():
        d = df.select(F.col(score).cast("double").alias(score),
                      F.col(label).cast("double").alias("_label"))
        counts = d.agg(F.count_if(F.col("_label") == 1).alias("p"),
                       F.count_if(F.col("_label") == 0).alias("n")).first()
        auc = evaluator.evaluate(d) if counts["p"] and counts["n"] else None
        rows.append((name, auc))
    out = spark.createDataFrame(rows, "model string, auc double")
    return out.select("model", half_up_double("auc", 3).alias("auc"))


def classification_report(scored: dict[str, DataFrame], threshold: float = 0.5,
                          label: str = "churned", score: str = "probability") -> DataFrame:
    """Per model: precision, recall, F1 and support per class, accuracy, macro and
    weighted averages; churn is predicted when the score is above ``threshold``."""
    parts = []
    for name, df in scored.items():
        y, p = F.col(label) == 1, F.col(score) > threshold
        parts.append(df.agg(F.lit(name).alias("model"),
                            F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                            F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn")))
    conf = parts[0]
    for extra in parts[1:]:
        conf = conf.unionByName(extra)

    def div(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    f1 = div(2 * p1 * r1, p1 + r1)
    f0 = div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    total = s1 + s0
    def row(name, precision, recall, f, support):
        return F.struct(F.lit(name).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f.alias("f1"),
                        support.alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", none, none, div(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", div(p0 * s0 + p1 * s1, total), div(r0 * s0 + r1 * s1, total),
            div(f0 * s0 + f1 * s1, total), total))
    return (conf.select("model", F.inline(rows))
            .select("model", "label", "precision", "recall", "f1",
                    F.col("support").cast("bigint").alias("support")))


def feature_importance(spark: SparkSession, model, names: Sequence[str], k: int = 8) -> DataFrame:
    """The forest's ``k`` most important features (impurity-based, summing to 1),
    ties by name, importance rounded half up to 3 decimals."""
    values = model.featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(names, [float(v) for v in values])),
                               "feature string, importance double")
    return (df.orderBy(F.col("importance").desc(), "feature").limit(k)
            .withColumn("rank", F.row_number().over(
                Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))
            .select("rank", "feature", half_up_double("importance", 3).alias("importance")))
