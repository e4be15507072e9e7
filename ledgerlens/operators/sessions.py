"""Visits: an account's logins and trades, grouped where they follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import distinct_rows, trader_trades


def activity_sessions(logins: DataFrame, trades: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: its first and last event, logins, trades and fees.

    An event at most ``gap_minutes`` after the account's previous one belongs to the same
    session. Events within one slot of that length on the clock always do, so they are
    combined first (before the shuffle too). What is then ordered per account is at most one
    row per slot, however active the account is.
    """
    gap = gap_minutes * 60
    known = logins.where(F.col("user_id").isNotNull())
    events = (distinct_rows(known, "id", ["user_id", "login_ts"])
              .select("user_id", F.col("login_ts").alias("ts"), F.lit(1).alias("login"), F.lit(0).cast("decimal(20,8)").alias("fee"))
              .union(trader_trades(trades, ["ts", "fee"]).select("user_id", "ts", F.lit(0), "fee")))
    second = F.unix_date(F.to_date("ts")) * 86400 + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    slots = events.groupBy("user_id", F.floor(second / gap).alias("slot")).agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.sum("login").alias("logins"),
        F.sum(1 - F.col("login")).alias("trades"), F.sum("fee").alias("fee"))
    order = Window.partitionBy("user_id").orderBy("slot")
    parted = F.coalesce(F.col("started") > F.lag("ended").over(order) + F.expr(f"INTERVAL {gap} SECONDS"), F.lit(True))
    return (slots.withColumn("first", parted.cast("int")).withColumn("session", F.sum("first").over(order))
            .groupBy("user_id", "session")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("logins").alias("logins"),
                 F.sum("trades").alias("trades"), F.sum("fee").cast("decimal(30,8)").alias("fee"))
            .drop("session"))
