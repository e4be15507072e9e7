"""Headline figures, active-trader counts and login engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import money, ratio_half_up
from ledgerlens.operators.common import distinct_trades, user_days
from ledgerlens.schemas import normalized


def overview_kpis(users: DataFrame, trades: DataFrame) -> DataFrame:
    """One row: registered users, distinct trades, total volume and fees (2dp)."""
    u = users.agg(F.count(F.lit(1)).alias("total_users"))
    t = distinct_trades(trades, ["amount", "fee"]).agg(
        F.count(F.lit(1)).alias("total_trades"),
        money(F.sum("amount")).alias("total_gmv_usdt"),
        money(F.sum("fee")).alias("total_fee_revenue"))
    return u.crossJoin(t)


def daily_active_users(trades: DataFrame) -> DataFrame:
    """Per calendar day with trades: distinct non-NULL traders (``d, dau``)."""
    return (trades.groupBy(F.to_date("ts").alias("d"))
            .agg(F.count_distinct("user_id").alias("dau"))
            .orderBy("d"))


def dau_summary(dau: DataFrame) -> DataFrame:
    """Mean (half up to a whole number) and peak of ``dau`` over the days listed."""
    return dau.agg(
        ratio_half_up(F.sum("dau"), F.count(F.lit(1)), 0).cast("bigint").alias("avg_dau"),
        F.max("dau").alias("peak_dau"))


def monthly_active_users(trades: DataFrame) -> DataFrame:
    """Per month: distinct traders and distinct-trade volume per trader (2dp)."""
    per_month = (distinct_trades(trades, ["user_id", "amount", "ts"])
                 .groupBy(F.date_format("ts", "yyyy-MM").alias("ym"))
                 .agg(F.count_distinct("user_id").alias("mau"),
                      F.sum("amount").alias("gmv")))
    return (per_month.select("ym", "mau",
                             ratio_half_up("gmv", "mau", 2).alias("gmv_per_user"))
            .orderBy("ym"))


def login_activity(logins: DataFrame, trades: DataFrame) -> DataFrame:
    """Per login day and device: distinct logins, distinct accounts that logged in,
    how many of those traded the same day and their share (1dp), next to the day's
    active traders on any device.

    Devices are compared trimmed and lower-cased; a NULL device is its own group.
    Logins are first reduced to one row per (account, day, device), so a heavy
    account adds one row per day and device to the join with trading days.
    """
    per_user = (logins.select("id", "user_id", F.to_date("login_ts").alias("d"),
                              normalized("device", "lower").alias("device"))
                .groupBy("user_id", "d", "device")
                .agg(F.count_distinct("id").alias("n")))
    trading = user_days(trades).select("user_id", F.col("act_day").alias("d"),
                                       F.lit(True).alias("_traded"))
    per_device = (per_user.join(trading, ["user_id", "d"], "left")
                  .groupBy("d", "device")
                  .agg(F.sum("n").cast("bigint").alias("logins"),
                       F.count(F.lit(1)).alias("login_users"),
                       F.count_if(F.col("_traded").isNotNull()).alias("login_traders")))
    day_traders = trading.groupBy("d").agg(F.count(F.lit(1)).alias("day_traders"))
    return (per_device.join(day_traders, "d", "left")
            .select("d", "device", "logins", "login_users", "login_traders",
                    ratio_half_up("login_traders", "login_users", 1, 100).alias("trade_pct"),
                    F.coalesce("day_traders", F.lit(0)).cast("bigint").alias("day_traders"))
            .orderBy("d", F.col("device").asc_nulls_last()))
