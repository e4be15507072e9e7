"""Daily revenue against what is usual for its weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import distinct_trades
from ledgerlens.sources.lake import stored

#: Makes the median absolute deviation of normal values equal to their standard deviation.
MAD_SCALE = 1.4826


def daily_fees(trades: DataFrame) -> DataFrame:
    """``(trade_date, fee)`` for every calendar date from the first trade to the last; dates
    without trades have 0."""
    days = stored(distinct_trades(trades, ["ts", "fee"]).groupBy(F.to_date("ts").alias("trade_date"))
                  .agg(F.sum("fee").cast("decimal(30,8)").alias("fee")), "daily_fees")
    calendar = days.agg(F.min("trade_date").alias("a"), F.max("trade_date").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("trade_date"))
    return calendar.join(days, "trade_date", "left").select(
        "trade_date", F.coalesce("fee", F.lit(0).cast("decimal(30,8)")).alias("fee"))


def _median(values: Column, size: int) -> Column:
    ordered = F.sort_array(values)
    return (ordered[(size - 1) // 2] + ordered[size // 2]) / 2


def unusual_revenue_days(trades: DataFrame, weeks: int = 12, limit: float = 3.0) -> DataFrame:
    """Each date's fees with the median of the same weekday in the ``weeks`` weeks before
    (``baseline``), the median distance of those fees from it (``spread``), the distance of
    the date's own fees in robust standard deviations (``score``, NULL without spread) and
    whether it exceeds ``limit`` of them.

    Medians ignore single outliers, and a date is no part of its own baseline. The calendar
    has no gaps, so the same weekday's earlier dates are the rows before in its window, which
    holds one row a week.
    """
    earlier = Window.partitionBy(F.dayofweek("trade_date")).orderBy("trade_date").rowsBetween(-weeks, -1)
    fee = F.col("fee").cast("double")
    days = (daily_fees(trades).withColumn("_fees", F.collect_list(fee).over(earlier)).where(F.size("_fees") == weeks)
            .withColumn("baseline", _median(F.col("_fees"), weeks)))
    spread = _median(F.transform("_fees", lambda x: F.abs(x - F.col("baseline"))), weeks)
    return days.withColumn("spread", spread).select(
        "trade_date", "fee", "baseline", "spread",
        F.when(F.col("spread") != 0, (fee - F.col("baseline")) / (MAD_SCALE * F.col("spread"))).alias("score"),
        (F.abs(fee - F.col("baseline")) > limit * MAD_SCALE * F.col("spread")).alias("unusual"))
