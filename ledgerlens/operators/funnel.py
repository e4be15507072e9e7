"""Sign-up to deposit to trade to repeat-trade funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import ratio_half_up
from ledgerlens.operators.common import trader_trades
from ledgerlens.schemas import normalized

STEPS = ("registered", "deposited", "traded", "repeat_traded")


def conversion_funnel(users: DataFrame, cash: DataFrame, trades: DataFrame,
                      repeat_min: int = 2) -> DataFrame:
    """One row of independent stage counts and their shares of registered users.

    Each fact is reduced to one row per account before it meets the others, and
    the three per-account sets are combined with one grouped union instead of
    joins that would fan out cash rows against trades.
    """
    reg = users.select("user_id", F.lit(1).alias("reg"), F.lit(0).alias("dep"),
                       F.lit(0).cast("long").alias("n"))
    dep = (cash.where(normalized("direction") == "DEPOSIT")
           .select("user_id").distinct()
           .select("user_id", F.lit(0).alias("reg"), F.lit(1).alias("dep"),
                   F.lit(0).cast("long").alias("n")))
    trd = (trader_trades(trades, []).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
           .select("user_id", F.lit(0).alias("reg"), F.lit(0).alias("dep"), "n"))
    per_user = (reg.unionByName(dep).unionByName(trd)
                .groupBy("user_id")
                .agg(F.max("reg").alias("reg"), F.max("dep").alias("dep"), F.sum("n").alias("n"))
                .where(F.col("reg") == 1))
    counts = per_user.agg(
        F.count(F.lit(1)).alias("registered"),
        F.coalesce(F.sum("dep"), F.lit(0)).cast("bigint").alias("deposited"),
        F.count_if(F.col("n") > 0).alias("traded"),
        F.count_if(F.col("n") >= repeat_min).alias("repeat_traded"))
    return counts.select(
        *STEPS,
        ratio_half_up("deposited", "registered", 1, 100).alias("pct_deposit"),
        ratio_half_up("traded", "registered", 1, 100).alias("pct_trade"),
        ratio_half_up("repeat_traded", "registered", 1, 100).alias("pct_repeat"))


def funnel_steps(funnel: DataFrame) -> DataFrame:
    """The funnel row as four ordered rows with each step's share of the first."""
    steps = F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(s).alias("step"),
                 F.col(s).cast("bigint").alias("users"))
        for i, s in enumerate(STEPS)])
    return (funnel.select(F.col("registered").alias("_first"), F.inline(steps))
            .select("step_no", "step", "users",
                    ratio_half_up("users", "_first", 1, 100).alias("pct_of_first"))
            .orderBy("step_no"))
