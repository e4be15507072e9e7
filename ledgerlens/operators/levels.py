"""Account levels over time: the versioned account dimension, fees by the tier held when
trading, and movement between tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import money, ratio_half_up
from ledgerlens.operators.common import trader_trades
from ledgerlens.sources.lake import stored


def level_entries(history: DataFrame) -> DataFrame:
    """One entry per account and moment: of several, the one with the largest change_id.
    A missing kyc_level becomes 0."""
    kyc = F.coalesce("kyc_level", F.lit(0).cast("tinyint"))
    return (history.groupBy("user_id", "effective_ts")
            .agg(F.max_by("vip_level", "change_id").alias("vip_level"), F.max_by(kyc, "change_id").alias("kyc_level")))


def level_periods(history: DataFrame) -> DataFrame:
    """The periods in which each account held the same levels, from ``valid_from`` up to but
    without ``valid_to`` (NULL for the current one). Entries that repeat the levels before
    them start no period."""
    by_time = Window.partitionBy("user_id").orderBy("effective_ts")
    level = F.struct("vip_level", "kyc_level")
    starts = (level_entries(history).withColumn("_before", F.lag(level).over(by_time))
              .where(F.col("_before").isNull() | ~level.eqNullSafe(F.col("_before"))))
    valid_to = F.lead("effective_ts").over(by_time)
    return (starts.withColumn("valid_to", valid_to)
            .select("user_id", "vip_level", "kyc_level", F.col("effective_ts").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def fees_by_tier_in_force(trades: DataFrame, users: DataFrame, history: DataFrame, rates: DataFrame) -> DataFrame:
    """Per month and the VIP tier held when trading: traders, trades, volume, fees charged
    and the fees due at that tier's rate.

    Before its first entry an account has the tier in ``users``. Every account thus has one
    period for any moment, and a trade meets exactly one; the join is on the account, where
    adaptive execution splits a heavy one.
    """
    entries = level_entries(history).select("user_id", "effective_ts", "vip_level")
    known = users.select("user_id", F.lit(None).cast("timestamp_ntz").alias("effective_ts"), "vip_level")
    by_time = Window.partitionBy("user_id").orderBy(F.col("effective_ts").asc_nulls_first())
    tiers = (known.union(entries.join(users, "user_id", "left_semi"))
             .withColumn("_until", F.lead("effective_ts").over(by_time))
             .join(F.broadcast(rates), "vip_level", "left")
             .select(F.col("user_id").alias("_user"), "vip_level", "rate", F.col("effective_ts").alias("_from"), "_until"))
    tiers = stored(tiers, "tier_periods")  # a side that was windowed by account can't be split
    ts = F.col("ts")
    held = ((F.col("user_id") == F.col("_user")) & (F.col("_from").isNull() | (F.col("_from") <= ts))
            & (F.col("_until").isNull() | (ts < F.col("_until"))))
    due = F.round(F.col("amount") * F.col("rate"), 8)
    per_user = (trader_trades(trades, ["amount", "fee", "ts"]).join(tiers, held)
                .groupBy(F.date_format("ts", "yyyy-MM").alias("ym"), "vip_level", "user_id")
                .agg(F.count(F.lit(1)).alias("trades"), F.sum("amount").alias("gmv"), F.sum("fee").alias("fee"),
                     F.sum(due).alias("due")))
    return per_user.groupBy("ym", "vip_level").agg(
        F.count(F.lit(1)).alias("traders"), F.sum("trades").alias("trades"), money(F.sum("gmv")).alias("gmv"),
        money(F.sum("fee")).alias("fee"), money(F.sum("due")).alias("fee_due"))


def _first_month_from(ts: Column) -> Column:
    """The first day of a month whose midnight is not before ``ts``."""
    month = F.trunc(F.to_date(ts), "month")
    return F.when(month.cast("timestamp_ntz") == ts, month).otherwise(F.add_months(month, 1))


def vip_tier_migration(history: DataFrame, users: DataFrame) -> DataFrame:
    """Per month, the accounts that went from each VIP tier at its start to each tier at its
    end, and their share of the accounts that started from that tier. Months run up to that
    of the latest entry."""
    entries = level_entries(history.join(users, "user_id", "left_semi"))
    last = history.join(users, "user_id", "left_semi").agg(
        F.add_months(F.trunc(F.to_date(F.max("effective_ts")), "month"), 1).alias("_last"))
    by_time = Window.partitionBy("user_id").orderBy("effective_ts")
    # The month starts at which an entry is the one in force.
    start = _first_month_from(F.col("effective_ts"))
    stop = F.coalesce(F.add_months(_first_month_from(F.col("_until")), -1), F.col("_last"))
    months = (entries.withColumn("_until", F.lead("effective_ts").over(by_time)).join(F.broadcast(last))
              .withColumn("month", F.explode(F.when(start <= stop, F.sequence(start, stop, F.expr("interval 1 month"))))))
    moves = (months.withColumn("to_level", F.lead("vip_level").over(Window.partitionBy("user_id").orderBy("month")))
             .where(F.col("month") < F.col("_last"))
             .groupBy(F.date_format("month", "yyyy-MM").alias("ym"), F.col("vip_level").alias("from_level"), "to_level")
             .agg(F.count(F.lit(1)).alias("accounts")))
    total = F.sum("accounts").over(Window.partitionBy("ym", "from_level"))
    return (moves.withColumn("_total", total)
            .select("ym", "from_level", "to_level", "accounts", ratio_half_up("accounts", "_total", 1, 100).alias("pct")))
