"""Building blocks shared by the analytics: distinct trades, per-user totals, user-days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``, keeping ``columns`` (all columns when omitted).

    Rows equal in the key are identical copies, so a DISTINCT over the key and the
    kept columns leaves exactly one row per key. Unlike keeping the first of each
    key, it runs as a hash aggregate whatever the column types (no sort), combines
    copies before the shuffle, and lets the scan read only the kept columns.
    """
    cols = [key] + [c for c in (columns or df.columns) if c != key]
    return df.select(*cols).distinct()


def distinct_trades(trades: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per trade_id (see :func:`distinct_rows`); the shuffle is on the
    high-cardinality trade key, so a heavy account cannot skew it."""
    return distinct_rows(trades, "trade_id", columns)


def trader_trades(trades: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct trades that name a trader (NULL user ids dropped)."""
    cols = None if columns is None else ["user_id", *[c for c in columns if c != "user_id"]]
    return distinct_trades(trades.where(F.col("user_id").isNotNull()), cols)


def user_trade_totals(trades: DataFrame) -> DataFrame:
    """Per trader: trades, gmv, fee, last trade time and active days.

    Aggregates before any join, so each account leaves one row however many
    trades it holds (partial aggregation runs before the shuffle).
    """
    return (trader_trades(trades, ["amount", "fee", "ts"])
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.sum("amount").alias("gmv"),
                 F.sum("fee").alias("fee"),
                 F.max("ts").alias("last_ts"),
                 F.count_distinct(F.to_date("ts")).alias("active_days")))


def with_total(grouped: DataFrame, col: str, total_col: str) -> DataFrame:
    """Add the grand total of ``col`` over a grouped result (a handful of rows: one
    per asset, segment or status), computed once with an unpartitioned window so the
    upstream plan is not evaluated a second time."""
    return grouped.withColumn(total_col, F.sum(col).over(Window.partitionBy()))


def user_days(trades: DataFrame) -> DataFrame:
    """Distinct (user_id, act_day) pairs of trading activity; repeats do not matter."""
    return (trades.where(F.col("user_id").isNotNull())
            .select("user_id", F.to_date("ts").alias("act_day"))
            .distinct())


def user_cohorts(users: DataFrame) -> DataFrame:
    """(user_id, cohort_day): each account's sign-up date."""
    return users.select("user_id", F.to_date("reg_time").alias("cohort_day"))
