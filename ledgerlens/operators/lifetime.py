"""How long traders keep trading: survival per sign-up channel, and a test of whether the
channels differ."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _lifetimes(trades: DataFrame, users: DataFrame, as_of: str, idle_days: int) -> DataFrame:
    """Accounts per channel, lifetime in days and whether it has ended.

    Trades shrink to one row per account before they meet the account table, and accounts to
    one row per channel and day before anything is ordered.
    """
    day = F.to_date("ts")
    spans = (trades.where(F.col("user_id").isNotNull() & (day <= F.lit(as_of).cast("date")))
             .groupBy("user_id").agg(F.min(day).alias("first"), F.max(day).alias("last")))
    return (spans.join(users.select("user_id", F.lower(F.trim("reg_channel")).alias("channel")), "user_id")
            .groupBy("channel", F.date_diff("last", "first").alias("day"))
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count_if(F.date_diff(F.lit(as_of).cast("date"), "last") > idle_days).alias("ended")))


def trading_lifetime(trades: DataFrame, users: DataFrame, as_of: str, idle_days: int = 30) -> DataFrame:
    """Kaplan-Meier survival per channel: one row per day on which lifetimes ended.

    An account that traded in the last ``idle_days`` days is unfinished: it is at risk up to
    its lifetime so far and never counts as ended.
    """
    from_day = Window.partitionBy("channel").orderBy(F.desc("day"))
    up_to_day = Window.partitionBy("channel").orderBy("day")
    return (_lifetimes(trades, users, as_of, idle_days)
            .withColumn("at_risk", F.sum("accounts").over(from_day)).where("ended > 0")
            .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to_day))
            .select("channel", "day", "at_risk", "ended", "survival"))


def chi_square_tail(x: float, degrees: int) -> float:
    """The probability that a chi-square variable of ``degrees`` is at least ``x``."""
    half = x / 2
    total, term = (math.erfc(math.sqrt(half)), math.exp(-half) * math.sqrt(half) / math.gamma(1.5)) if degrees % 2 else (0.0, math.exp(-half))
    for k in range(degrees // 2):
        total += term
        term *= half / (k + 1 + degrees % 2 / 2)
    return total


def log_rank_test(trades: DataFrame, users: DataFrame, as_of: str, idle_days: int = 30) -> DataFrame:
    """One row: whether lifetimes differ between channels (``channels``, ``chi_square``,
    ``degrees``, ``p_value``).

    On each day on which lifetimes ended, a channel's share of the accounts at risk is what
    would have ended there if all channels were alike. Sums over the days are made by Spark;
    only one row per pair of channels comes back. With fewer than two channels, or none that
    can differ, chi_square and p_value are NULL.
    """
    rows = _lifetimes(trades, users, as_of, idle_days)
    days = rows.groupBy("day").agg(F.sum("ended").alias("_ended")).where("_ended > 0").select("day")
    grid = days.crossJoin(F.broadcast(rows.select("channel").distinct()))  # a few channels
    from_day = Window.partitionBy("channel").orderBy(F.desc("day"))
    by_day = Window.partitionBy("day")
    counts = (rows.select("channel", "day", "accounts", "ended", F.lit(False).alias("asked"))
              .union(grid.select("channel", "day", F.lit(0), F.lit(0), F.lit(True)))
              .groupBy("channel", "day").agg(F.sum("accounts").alias("accounts"), F.sum("ended").alias("ended"),
                                             F.max("asked").alias("asked"))
              .withColumn("n", F.sum("accounts").over(from_day)).where("asked")
              .select("day", "channel", "ended", "n", F.sum("ended").over(by_day).alias("d"), F.sum("n").over(by_day).alias("all")))
    other = counts.select("day", F.col("channel").alias("with"), F.col("n").alias("m"))
    spread = F.when(F.col("all") > 1, F.col("d") * (F.col("all") - F.col("d")) / (F.col("all") - 1)).otherwise(0.0)
    share = F.col("n") / F.col("all")
    same = F.col("channel") == F.col("with")
    pairs = counts.join(other, "day").groupBy("channel", "with").agg(
        F.sum(F.col("ended") - F.col("d") * share).alias("excess"),
        F.sum(spread * share * (F.when(same, 1.0).otherwise(0.0) - F.col("m") / F.col("all"))).alias("cov")).collect()
    names = sorted({r.channel for r in pairs})
    at = {name: i for i, name in enumerate(names)}
    excess, cov = np.zeros(len(names)), np.zeros((len(names), len(names)))
    for r in pairs:
        excess[at[r.channel]], cov[at[r.channel], at[r["with"]]] = r.excess, r.cov
    degrees = max(len(names) - 1, 0)
    chi = float(excess[1:] @ np.linalg.pinv(cov[1:, 1:]) @ excess[1:]) if degrees and cov.any() else None
    return trades.sparkSession.createDataFrame(
        [(len(names), chi, degrees, None if chi is None else chi_square_tail(chi, degrees))],
        "channels int, chi_square double, degrees int, p_value double")
