"""Abnormal-account detection and the wash-trade screen."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import half_up_double, money
from ledgerlens.operators.common import trader_trades


def volume_scores(trades: DataFrame, z: float = 3.0) -> DataFrame:
    """``(user_id, gmv, trades, volume_z)`` of all traders whose volume is more than ``z``
    population standard deviations above the mean of all traders.

    The statistics are a one-row aggregate, broadcast to the per-trader rows.
    """
    per_user = (trader_trades(trades, ["amount"]).groupBy("user_id")
                .agg(F.sum("amount").alias("gmv"), F.count(F.lit(1)).alias("trades")))
    stats = per_user.agg(F.avg("gmv").cast("double").alias("_mean"),
                         F.stddev_pop(F.col("gmv").cast("double")).alias("_sd"))
    return (per_user.crossJoin(F.broadcast(stats))
            .where(F.col("_sd") > 0)
            .withColumn("volume_z", (F.col("gmv").cast("double") - F.col("_mean")) / F.col("_sd"))
            .where(F.col("volume_z") > z).drop("_mean", "_sd"))


def gmv_outliers(trades: DataFrame, z: float = 3.0, limit: int = 50) -> DataFrame:
    """The ``limit`` highest of :func:`volume_scores`, rounded; ties by user_id."""
    return (volume_scores(trades, z).select("user_id", money("gmv").alias("gmv"), "trades",
                                            half_up_double("volume_z", 2).alias("z_score"))
            .orderBy(F.col("z_score").desc(), "user_id").limit(limit))


def risk_cases(volumes: DataFrame, withdrawals: DataFrame, pairs: DataFrame) -> DataFrame:
    """One case per account that a screen names: the findings of :func:`volume_scores`,
    ``pass_through_withdrawals`` and :func:`wash_trades` side by side, and the number of
    ``screens`` that name it.

    Each screen is counted per account first, so the cases need no join. An account on both
    sides of a wash trade counts it once.
    """
    none = F.lit(0).cast("bigint")
    found = (volumes.select("user_id", "volume_z", none.alias("pass_through"), none.alias("wash_pairs"))
             .union(withdrawals.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                    .select("user_id", F.lit(None).cast("double"), "n", none))
             .union(pairs.select(F.explode(F.array_distinct(F.array("buyer_id", "seller_id"))).alias("user_id"))
                    .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select("user_id", F.lit(None).cast("double"), none, "n")))
    return found.groupBy("user_id").agg(F.max("volume_z").alias("volume_z"), F.sum("pass_through").alias("pass_through"),
                                        F.sum("wash_pairs").alias("wash_pairs"), F.count(F.lit(1)).cast("int").alias("screens"))


def _second(ts: str) -> Column:
    """Seconds since 1970 on the clock of a zoneless timestamp."""
    return F.unix_date(F.to_date(ts)) * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def wash_trades(trades: DataFrame, trees: DataFrame, seconds: int = 60, percent: int = 1) -> DataFrame:
    """Buys and sells of the same asset by accounts of one invitation tree, at most
    ``seconds`` apart and with quantities that differ by at most ``percent`` of the larger.

    Trades meet in cells of time and of the logarithm of the quantity. A cell is four times
    as wide as the distance allowed; a buy lies in one cell, and a sell is also put into the
    next one if a partner could lie there. A tree with many trades is thus spread over its
    cells. ``trees`` is the result of ``referral_trees``.
    """
    side = F.upper(F.trim("side"))
    clean = (trader_trades(trades.where((F.col("qty") > 0) & side.isin("BUY", "SELL")).withColumn("side", side),
                           ["base_asset_id", "side", "qty", "ts"]).join(trees.select("user_id", "tree_id"), "user_id"))
    size, reach = F.ln(F.col("qty").cast("double")), -math.log1p(-percent / 100) * 1.001

    def cells(value: Column, distance: float) -> Column:
        low, high = (F.floor((value + d) / (4 * distance)) for d in (-distance, distance))
        return F.explode(F.sequence(low, high))

    buys = clean.where("side = 'BUY'").select(
        "tree_id", "base_asset_id", F.floor(_second("ts") / (4 * (seconds + 1))).alias("_when"),
        F.floor(size / (4 * reach)).alias("_size"), F.col("trade_id").alias("buy_id"), F.col("user_id").alias("buyer_id"),
        F.col("ts").alias("buy_ts"), F.col("qty").alias("buy_qty"))
    sells = (clean.where("side = 'SELL'").withColumn("_when", cells(_second("ts"), seconds + 1)).withColumn("_size", cells(size, reach))
             .select("tree_id", "base_asset_id", "_when", "_size", F.col("trade_id").alias("sell_id"),
                     F.col("user_id").alias("seller_id"), F.col("ts").alias("sell_ts"), F.col("qty").alias("sell_qty")))
    near = F.expr(f"buy_ts BETWEEN sell_ts - INTERVAL {seconds} SECONDS AND sell_ts + INTERVAL {seconds} SECONDS")
    alike = F.abs(F.col("buy_qty") - F.col("sell_qty")) * 100 <= F.greatest("buy_qty", "sell_qty") * percent
    return (buys.join(sells, ["tree_id", "base_asset_id", "_when", "_size"]).where(near & alike)
            .select("buy_id", "sell_id", "buyer_id", "seller_id", "base_asset_id", "buy_ts", "sell_ts", "buy_qty", "sell_qty"))
