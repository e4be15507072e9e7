"""Which assets traders hold together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.common import trader_trades
from ledgerlens.schemas import normalized
from ledgerlens.sources.lake import stored


def holdings(trades: DataFrame) -> DataFrame:
    """``(user_id, assets)``: the assets of which an account bought more than it sold."""
    side = normalized("side")
    signed = F.when(side == "BUY", F.col("qty")).when(side == "SELL", -F.col("qty"))
    return (trader_trades(trades, ["base_asset_id", "side", "qty"]).groupBy("user_id", "base_asset_id")
            .agg(F.sum(signed).alias("held")).where("held > 0")
            .groupBy("user_id").agg(F.collect_list("base_asset_id").alias("assets")))


def assets_held_together(trades: DataFrame, least_percent: int = 1) -> DataFrame:
    """Rules "who holds the antecedent also holds the consequent" for all sets of assets that
    at least ``least_percent`` of the holders hold together.

    A frequent-pattern tree finds the sets, so sets that are rare are never counted. A rule
    takes one asset out of a set; the rest of it is a frequent set too, whose count gives the
    confidence.
    """
    baskets = stored(holdings(trades), "holdings")
    holders = baskets.count()
    schema = "antecedent string, consequent int, accounts bigint, support double, confidence double, lift double"
    if not holders:
        return trades.sparkSession.createDataFrame([], schema)
    # The tree takes a share; a slightly lower one keeps sets that lie exactly on the limit.
    tree = FPGrowth(itemsCol="assets", minSupport=max(0.0, least_percent / 100 - 1e-9)).fit(baskets)
    sets = stored(tree.freqItemsets.where(100 * F.col("freq") >= least_percent * F.lit(holders))
                  .select(F.sort_array("items").alias("items"), "freq"), "frequent_assets")
    rules = (sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items"))
             .select(F.array_remove("items", F.col("consequent")).alias("items"), "consequent", F.col("freq").alias("accounts")))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_alone"))
    confidence = F.col("accounts") / F.col("freq")
    return rules.join(sets, "items").join(single, "consequent").select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("antecedent"), F.col("consequent").cast("int"),
        "accounts", (F.col("accounts") / F.lit(holders)).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("_alone") / F.lit(holders))).alias("lift"))
