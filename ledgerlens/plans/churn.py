"""Churn-modelling jobs over the raw source tables.

``prepare`` runs the deterministic steps once (features, label, encoding, split,
scaling, weights); the model jobs fit on its training rows and score its test rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import churn as C
from ledgerlens.session import checkpoint_root, job_path, scratch_path
from ledgerlens.sources.lake import parquet_write, stored
from ledgerlens.sources.tables import SourceTables

AS_OF = "2026-07-01"
INACTIVE_DAYS = 30
TEST_SHARE = 0.25
SEED = 42


@dataclass
class ChurnData:
    labelled: DataFrame
    names: list[str]
    encoded: DataFrame      # user_id, churned, features
    split: DataFrame        # user_id, churned, is_test
    scaled: DataFrame       # user_id, churned, is_test, scaled
    weights: DataFrame      # training rows: user_id, churned, weight
    cached: list[DataFrame]

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the data is released."""
        self.cached.append(df.persist())
        return df

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()

    def training(self, col: str) -> DataFrame:
        src = self.scaled if col == "scaled" else self.encoded
        rows = src.join(self.split.select("user_id", "is_test"), "user_id") if col != "scaled" else src
        return rows.where(~F.col("is_test")).join(self.weights.select("user_id", "weight"), "user_id")

    def testing(self, col: str) -> DataFrame:
        src = self.scaled if col == "scaled" else self.encoded
        rows = src.join(self.split.select("user_id", "is_test"), "user_id") if col != "scaled" else src
        return rows.where(F.col("is_test"))


def labelled_users(t: SourceTables, as_of: str = AS_OF, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    return C.churn_label(C.churn_features(t.users, t.trades, t.logins, t.cash, as_of), inactive_days)


def prepare(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
            inactive_days: int = INACTIVE_DAYS, test: float = TEST_SHARE, seed: int = SEED) -> ChurnData:
    t = SourceTables(spark, source_dir)
    labelled = labelled_users(t, as_of, inactive_days).persist()
    channels = C.channel_values(labelled)
    names = C.feature_names(channels)
    encoded = C.one_hot_features(labelled, channels).persist()
    split = C.stratified_split(labelled, "churned", test, seed).persist()
    with_split = encoded.join(split.select("user_id", "is_test"), "user_id")
    scaled = C.standardize(with_split, len(names)).persist()
    weights = C.balanced_weights(split.where(~F.col("is_test")))
    return ChurnData(labelled, names, encoded, split, scaled, weights, [labelled, encoded, split, scaled])


def _run(spark: SparkSession, source_dir: str, job: Callable[[ChurnData], DataFrame]) -> DataFrame:
    """The result of ``job`` over the prepared data, written to the shared checkpoint
    folder, so that no cache outlives the run."""
    checkpoint_root(spark)
    data = prepare(spark, source_dir)
    try:
        return job(data).checkpoint()
    finally:
        data.release()


def churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return C.churn_features(t.users, t.trades, t.logins, t.cash, AS_OF)


def churn_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return labelled_users(SourceTables(spark, source_dir))


def churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.churn_rate(churn_label(spark, source_dir))


def one_hot_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.one_hot_features(churn_label(spark, source_dir))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.stratified_split(churn_label(spark, source_dir), "churned", TEST_SHARE, SEED)


def standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, lambda d: d.scaled)


def balanced_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, lambda d: d.weights)


def _logistic(d: ChurnData) -> DataFrame:
    return C.churn_logistic(d.training("scaled"), d.testing("scaled"), "scaled")


def _forest(d: ChurnData):
    model = C.fit_forest(d.training("features"), "features")
    return model, C.churn_forest(None, d.testing("features"), "features", model)


def churn_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, _logistic)


def churn_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, lambda d: _forest(d)[1])


def _scored(d: ChurnData):
    model, forest = _forest(d)
    return model, {"logistic": d.keep(_logistic(d)), "forest": d.keep(forest)}


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, lambda d: C.roc_auc(spark, _scored(d)[1]))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, lambda d: C.classification_report(_scored(d)[1]))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, lambda d: C.feature_importance(
        spark, C.fit_forest(d.training("features"), "features"), d.names, 8))


def run_churn_model(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Features, labels, split, both models and their hold-out AUC; writes the
    classification report and the forest's top features under ``output_dir``."""
    def job(d: ChurnData) -> DataFrame:
        model, scored = _scored(d)
        auc = C.roc_auc(spark, scored)
        tests = d.split.where(F.col("is_test")).agg(F.count(F.lit(1)).alias("test_rows"))
        if output_dir:
            C.classification_report(scored).write.mode("overwrite").parquet(f"{output_dir}/classification_report")
            C.feature_importance(spark, model, d.names, 8).write.mode("overwrite").parquet(
                f"{output_dir}/feature_importance")
        return auc.crossJoin(tests).select("model", "test_rows", "auc")

    return _run(spark, source_dir, job)


def churn_model_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_churn_model(spark, source_dir, scratch_path(spark, "churn_model_run"))


def forecast_churn(spark: SparkSession, t: SourceTables, as_of: str, output_dir: str, days: int = 30) -> DataFrame:
    """The chance that each account active at ``as_of`` makes no trade in the ``days`` days
    from then on, with its last trade date and past fees.

    The forest learns from the accounts active ``days`` days earlier, of which it is known who
    went on trading. A quarter of them is held out for the AUC, written to ``<output_dir>/auc``.
    Where all accounts for training share one outcome there is nothing to learn, and its share
    is the forecast.
    """
    now = dt.date.fromisoformat(as_of)
    then = now - dt.timedelta(days=days)
    facts = (t.users, t.trades, t.logins, t.cash)
    past = stored(C.stopped_trading(C.active_accounts(*facts, then, days), t.trades, then, now), "forecast_training")
    active = stored(C.active_accounts(*facts, now, days).withColumn("churned", F.lit(None).cast("int")), "forecast_accounts")
    numeric = [*C.NUMERIC_FEATURES, "days_since_last_trade"]
    channels = C.channel_values(past)
    split = stored(C.stratified_split(past, "churned", TEST_SHARE, SEED), "forecast_split")
    training = split.where(~F.col("is_test"))
    known = training.agg(F.avg("churned"), F.count_distinct("churned")).first()
    if known[1] == 2:
        encoded = C.one_hot_features(past, channels, numeric_features=numeric).join(split.drop("churned"), "user_id")
        weights = C.balanced_weights(training).select("user_id", "weight")
        model = C.fit_forest(encoded.where(~F.col("is_test")).join(weights, "user_id"))
        held_out = C.churn_forest(None, encoded.where("is_test"), model=model)
        scored = C.churn_forest(None, C.one_hot_features(active, channels, numeric_features=numeric), model=model)
    else:
        chance = F.lit(0.5 if known[0] is None else float(known[0])).alias("probability")
        held_out = split.where("is_test").select("user_id", "churned", chance)
        scored = active.select("user_id", "churned", chance)
    parquet_write(C.roc_auc(spark, {"forest": held_out}), f"{output_dir}/auc")
    return active.join(scored.drop("churned"), "user_id").select(
        "user_id", F.date_sub(F.lit(now), F.col("days_since_last_trade")).alias("last_trade_date"), "fee", "probability")


def churn_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_churn(spark, SourceTables(spark, source_dir), AS_OF, job_path(spark, "churn_forecast", source_dir))
