"""Value of accounts: fees per sign-up cohort as it ages, and each trader's profit and loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import money, ratio_half_up
from ledgerlens.operators.common import trader_trades
from ledgerlens.schemas import normalized


def channel_cohort_value(users: DataFrame, trades: DataFrame, as_of: str) -> DataFrame:
    """Cumulative fees, in all and per registered account, of the accounts that signed up in
    the same month through the same channel, for each month from sign-up (0) to ``as_of``.

    Trades before the sign-up month count from month 0. Fees are summed per account and
    month before they meet the accounts.
    """
    last = F.trunc(F.lit(as_of).cast("date"), "month")
    accounts = users.select("user_id", normalized("reg_channel", "lower").alias("channel"),
                            F.trunc(F.to_date("reg_time"), "month").alias("cohort")).where(F.col("cohort") <= last)
    fees = (trader_trades(trades, ["fee", "ts"])
            .groupBy("user_id", F.trunc(F.to_date("ts"), "month").alias("month")).agg(F.sum("fee").alias("fee"))
            .where(F.col("month") <= last))
    age = F.months_between("month", "cohort").cast("int")
    earned = fees.join(accounts, "user_id").select(
        "channel", "cohort", F.greatest(age, F.lit(0)).alias("month_n"), F.lit(0).cast("bigint").alias("users"), "fee")
    ages = F.sequence(F.lit(0), F.months_between(last, "cohort").cast("int"))
    every_month = (accounts.groupBy("channel", "cohort").agg(F.count(F.lit(1)).alias("users"))
                   .select("channel", "cohort", F.explode(ages).alias("month_n"), "users",
                           F.lit(0).cast(earned.schema["fee"].dataType).alias("fee")))
    so_far = Window.partitionBy("channel", "cohort").orderBy("month_n")
    return (every_month.union(earned).groupBy("channel", "cohort", "month_n")
            .agg(F.sum("users").alias("users"), F.sum("fee").alias("fee"))
            .withColumn("fee", F.sum("fee").over(so_far))
            .select("channel", F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "month_n", "users",
                    money("fee").alias("fee"), ratio_half_up("fee", "users", 2).alias("fee_per_user")))


def trader_pnl(trades: DataFrame, klines: DataFrame) -> DataFrame:
    """Per trader and asset: trades, quantity and cash after fees, and profit or loss with
    the open position valued at the asset's latest close.

    The value is exact for positions below 10^17 units and is rounded once.
    """
    side = normalized("side")
    buys = side == "BUY"
    totals = (trader_trades(trades, ["base_asset_id", "side", "qty", "amount", "fee"]).where(side.isin("BUY", "SELL"))
              .groupBy("user_id", "base_asset_id")
              .agg(F.count(F.lit(1)).alias("trades"),
                   F.sum(F.when(buys, F.col("qty")).otherwise(-F.col("qty"))).alias("net_qty"),
                   F.sum(F.when(buys, -F.col("amount")).otherwise(F.col("amount")) - F.col("fee")).alias("net_cash")))
    marks = klines.groupBy(F.col("asset_id").alias("base_asset_id")).agg(
        F.max_by("close", F.struct("kline_date", "id")).alias("mark_price"))
    # Whole units and the rest are priced apart, as their joint product can need more digits
    # than a decimal has. Digits after the eighth matter to the rounding only by being there.
    units = F.floor("net_qty").cast("decimal(17,0)")
    rest = (F.col("net_qty") - units).cast("decimal(8,8)") * F.col("mark_price")
    whole = F.floor(rest, F.lit(8)).cast("decimal(21,8)")
    value = (F.col("net_cash").cast("decimal(33,8)") + (units * F.col("mark_price")).cast("decimal(33,8)") + whole)
    more = F.when(rest > whole, F.lit("0.000000001").cast("decimal(9,9)")).otherwise(F.lit(0).cast("decimal(9,9)"))
    return (totals.join(marks, "base_asset_id", "left")
            .select("user_id", "base_asset_id", "trades", "net_qty", F.col("net_cash").cast("decimal(38,8)").alias("net_cash"),
                    "mark_price", money(value.cast("decimal(35,8)") + more).alias("pnl")))
