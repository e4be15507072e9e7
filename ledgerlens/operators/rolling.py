"""Distinct traders of any period from small stored summaries.

A theta sketch stands for the set of accounts that traded on a day. Sketches of days unite to
the sketch of a period, and two periods intersect, so no trade is read twice. Up to 2**14
accounts are kept exactly; beyond, the standard error is 0.8 % of the accounts involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schemas import normalized

LOG_ENTRIES = 14


def trader_sketches(trades: DataFrame, users: DataFrame) -> DataFrame:
    """``(channel, trade_date, traders)``: one sketch per sign-up channel and day with trades
    of known accounts. Copies of a trade change nothing."""
    active = trades.where("user_id IS NOT NULL").select("user_id", F.to_date("ts").alias("trade_date")).distinct()
    channels = users.select("user_id", normalized("reg_channel", "lower").alias("channel"))
    return active.join(channels, "user_id").groupBy("channel", "trade_date").agg(
        F.theta_sketch_agg("user_id", LOG_ENTRIES).alias("traders"))


def rolling_active_traders(sketches: DataFrame) -> DataFrame:
    """Per channel and calendar date ``d``: estimates of the accounts that traded in the 7 and
    30 days up to ``d``, and of those that traded both in these 30 days and the 30 before.

    ``sketches`` may hold several rows for a channel and day. Windows run over one row per
    day, so a channel's task grows with the calendar and not with its traders.
    """
    days = sketches.groupBy("channel", "trade_date").agg(F.theta_union_agg("traders", LOG_ENTRIES).alias("traders"))
    span = sketches.agg(F.min("trade_date").alias("a"), F.max("trade_date").alias("b"))
    calendar = (sketches.select("channel").distinct().crossJoin(F.broadcast(span))
                .select("channel", F.explode(F.sequence("a", "b")).alias("trade_date")))

    def union(first: int, last: int):
        frame = Window.partitionBy("channel").orderBy("trade_date").rowsBetween(first, last)
        return F.theta_union_agg("traders", LOG_ENTRIES).over(frame)

    periods = calendar.join(days, ["channel", "trade_date"], "left").select(
        "channel", "trade_date", union(-6, 0).alias("week"), union(-29, 0).alias("month"), union(-59, -30).alias("before"))

    def estimate(sketch):
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")

    return periods.select("channel", F.col("trade_date").alias("d"), estimate("week").alias("traders_7d"),
                          estimate("month").alias("traders_30d"),
                          estimate(F.theta_intersection("month", "before")).alias("returning_30d"))
