"""Revenue mix by asset, fee tier and sign-up channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import half_up, money, ratio_half_up
from ledgerlens.operators.common import distinct_trades, trader_trades, user_trade_totals, with_total
from ledgerlens.schemas import normalized


def _asset_fees(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Per matched asset: symbol, category, trades, unrounded gmv and fee, and the
    total fee of all matched trades.

    Trades are reduced to one row per asset before meeting the asset table, so
    the join and the share window see a handful of rows.
    """
    per_asset = (distinct_trades(trades, ["base_asset_id", "amount", "fee"]).groupBy("base_asset_id")
                 .agg(F.count(F.lit(1)).alias("trades"),
                      F.sum("amount").alias("_gmv"), F.sum("fee").alias("_fee")))
    matched = per_asset.join(
        assets.select(F.col("asset_id").alias("base_asset_id"), "symbol", "category"),
        "base_asset_id")
    return with_total(matched, "_fee", "_total")


def revenue_by_asset(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Per asset: trades, volume and fees (2dp) and its share of all fees (1dp)."""
    return (_asset_fees(trades, assets)
            .select("symbol", "category", "trades", money("_gmv").alias("gmv"),
                    money("_fee").alias("fee"),
                    ratio_half_up("_fee", "_total", 1, 100).alias("fee_pct"))
            .orderBy(F.col("fee").desc(), "symbol"))


def top_fee_asset(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """The asset with the largest unrounded fee (ties by symbol): fee (0dp) and share."""
    return (_asset_fees(trades, assets)
            .orderBy(F.col("_fee").desc(), "symbol").limit(1)
            .select("symbol", half_up("_fee", 0).alias("fee"),
                    ratio_half_up("_fee", "_total", 1, 100).alias("fee_pct")))


def revenue_by_vip(users: DataFrame, trades: DataFrame) -> DataFrame:
    """Per VIP level: accounts (non-traders included), trades, volume, fees and the
    average fee per trade (total fee over total trades)."""
    per_user = users.select("user_id", "vip_level").join(user_trade_totals(trades), "user_id", "left")
    per_level = per_user.groupBy("vip_level").agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("trades"), F.lit(0)).cast("bigint").alias("trades"),
        F.sum("gmv").alias("_gmv"), F.sum("fee").alias("_fee"))
    return (per_level.select(
        "vip_level", "users", "trades", money("_gmv").alias("gmv"), money("_fee").alias("fee"),
        ratio_half_up("_fee", "trades", 4).alias("avg_fee_per_trade"))
        .orderBy("vip_level"))


def channel_roi(users: DataFrame, trades: DataFrame) -> DataFrame:
    """Per sign-up channel (trimmed, lower-cased): accounts, traders, conversion,
    fees and fee per registered account. No cost is involved."""
    per_user = (users.select("user_id", normalized("reg_channel", "lower").alias("channel"))
                .join(user_trade_totals(trades).select("user_id", "trades", "fee"), "user_id", "left"))
    per_channel = per_user.groupBy("channel").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("trades") > 0).alias("traders"),
        F.coalesce(F.sum("fee"), F.lit(0)).alias("_fee"))
    return (per_channel.select(
        "channel", "users", "traders",
        ratio_half_up("traders", "users", 1, 100).alias("conv_rate"),
        money("_fee").alias("fee"),
        ratio_half_up("_fee", "users", 2).alias("fee_per_user"))
        .orderBy(F.col("fee_per_user").desc(), "channel"))


def fee_rate_audit(trades: DataFrame, users: DataFrame, rates: DataFrame) -> DataFrame:
    """Distinct trades of known accounts whose fee differs from amount x the account's
    VIP tier rate rounded half up to 8 decimals: ``trade_id, user_id, vip_level,
    amount, fee, expected_fee, fee_diff``.

    ``rates`` is the small ``(vip_level, rate)`` table; the account join happens after
    the trades are de-duplicated.
    """
    u = users.select("user_id", "vip_level").join(F.broadcast(rates), "vip_level", "left")
    t = trader_trades(trades, ["amount", "fee"])
    expected = F.round(F.col("amount") * F.col("rate"), 8).cast("decimal(20,8)")
    checked = t.join(u, "user_id").withColumn("expected_fee", expected)
    return (checked.where(F.col("expected_fee").isNull() | (F.col("fee") != F.col("expected_fee")))
            .select("trade_id", "user_id", "vip_level", "amount", "fee", "expected_fee",
                    (F.col("fee") - F.col("expected_fee")).alias("fee_diff")))
