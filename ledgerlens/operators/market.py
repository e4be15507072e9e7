"""Market data: calendar dimension, daily bars from executions, bar restatements and
valuing filled orders as trades."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.common import distinct_trades
from ledgerlens.operators.orders import latest_order_versions
from ledgerlens.schemas import normalized

# Trading fee rate per VIP tier 0-5 (a higher tier pays less).
FEE_RATES = (0.0010, 0.0009, 0.0008, 0.0007, 0.0005, 0.0003)
QUOTE = "USDT"


def _date(v: str | dt.date | Column) -> Column:
    if isinstance(v, Column):
        return v
    return F.lit(v if isinstance(v, dt.date) else dt.date.fromisoformat(v))


def date_dimension_between(bounds: DataFrame) -> DataFrame:
    """One calendar row per day from ``start`` to ``end`` (both included) of a
    one-row ``bounds`` frame; week is ISO-8601 while year stays the calendar year."""
    days = bounds.select(F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("date_id"))
    return days.select(
        "date_id",
        F.year("date_id").cast("smallint").alias("year"),
        F.month("date_id").cast("tinyint").alias("month"),
        F.dayofmonth("date_id").cast("tinyint").alias("day"),
        F.weekofyear("date_id").cast("tinyint").alias("week"),
        F.quarter("date_id").cast("tinyint").alias("quarter"),
        F.dayofweek("date_id").isin(1, 7).cast("tinyint").alias("is_weekend"))


def date_dimension(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Calendar rows between two given dates."""
    bounds = spark.range(1).select(_date(start).alias("start"), _date(end).alias("end"))
    return date_dimension_between(bounds).orderBy("date_id")


def date_dimension_for_bars(klines: DataFrame) -> DataFrame:
    """Calendar rows spanning the earliest to the latest bar date."""
    bounds = klines.agg(F.min("kline_date").alias("start"), F.max("kline_date").alias("end"))
    return date_dimension_between(bounds.where(F.col("start").isNotNull())).orderBy("date_id")


def daily_ohlcv(trades: DataFrame) -> DataFrame:
    """Per (asset, day) with trades: first, highest, lowest and last price by
    (ts, trade_id), and the summed quantity of distinct trades.

    ``min_by``/``max_by`` aggregate partially before the shuffle, so a heavily
    traded asset does not land its rows on one task.
    """
    order_key = F.struct("ts", "trade_id")
    bars = (distinct_trades(trades, ["base_asset_id", "ts", "price", "qty"])
            .groupBy(F.col("base_asset_id").alias("asset_id"), F.to_date("ts").alias("kline_date"))
            .agg(F.min_by("price", order_key).alias("open"),
                 F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", order_key).alias("close"),
                 F.sum("qty").alias("volume")))
    ymd = (F.year("kline_date") * 10000 + F.month("kline_date") * 100 + F.dayofmonth("kline_date"))
    bar_id = F.col("asset_id").cast("bigint") * F.lit(100000000) + ymd.cast("bigint")
    return bars.select(bar_id.alias("id"), "asset_id", "kline_date", "open", "high", "low",
                       "close", "volume")


def latest_bars(klines: DataFrame) -> DataFrame:
    """One bar per (asset_id, kline_date): the restatement with the largest id."""
    cols = [c for c in klines.columns if c not in ("asset_id", "kline_date")]
    return (klines.groupBy("asset_id", "kline_date")
            .agg(F.max_by(F.struct(*cols), F.col("id")).alias("_b"))
            .select(F.col("_b.id").alias("id"), "asset_id", "kline_date",
                    *[F.col(f"_b.{c}").alias(c) for c in cols if c != "id"]))


def bar_is_valid() -> Column:
    """A bar is consistent when low <= open, close <= high, low > 0 and volume >= 0."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    return ((lo <= F.least(o, c)) & (F.greatest(o, c) <= h) & (lo > 0) & (v >= 0))


def conform_bars(klines: DataFrame) -> DataFrame:
    """Latest restatement of every asset-day, with a ``valid`` flag; nothing dropped."""
    return latest_bars(klines).withColumn("valid", F.coalesce(bar_is_valid(), F.lit(False)))


def bar_quality_audit(klines: DataFrame) -> DataFrame:
    """Per asset: its first and last bar day, rows, days with a bar, days missing
    between the first and last, days restated by more than one row, and current bars
    (latest restatement) that fail :func:`bar_is_valid`.

    Two grouped passes (per asset-day, then per asset) with partial aggregation; the
    missing days come from the span minus the days present, so no calendar is built.
    """
    per_day = (klines.groupBy("asset_id", "kline_date")
               .agg(F.count(F.lit(1)).alias("_rows"),
                    F.max_by(F.coalesce(bar_is_valid(), F.lit(False)), F.col("id")).alias("_valid")))
    per_asset = per_day.groupBy("asset_id").agg(
        F.min("kline_date").alias("first_day"), F.max("kline_date").alias("last_day"),
        F.sum("_rows").cast("bigint").alias("bar_rows"),
        F.count(F.lit(1)).alias("bar_days"),
        F.count_if(F.col("_rows") > 1).alias("restated_days"),
        F.count_if(~F.col("_valid")).alias("invalid_bars"))
    missing = (F.datediff("last_day", "first_day") + 1 - F.col("bar_days")).cast("bigint")
    return (per_asset.select("asset_id", "first_day", "last_day", "bar_rows", "bar_days",
                             missing.alias("missing_days"), "restated_days", "invalid_bars")
            .orderBy("asset_id"))


def fee_rate_table(spark: SparkSession, rates=FEE_RATES) -> DataFrame:
    """(vip_level, rate) as exact decimals."""
    return spark.createDataFrame(
        [(i, str(r)) for i, r in enumerate(rates)], "vip_level int, rate string"
    ).select(F.col("vip_level").cast("tinyint"), F.col("rate").cast(T.DecimalType(6, 5)))


def price_order_fills(orders: DataFrame, klines: DataFrame, assets: DataFrame,
                      users: DataFrame, rates=FEE_RATES) -> DataFrame:
    """Filled orders valued as trades.

    A missing price takes the close of the asset's (latest restated) bar on the
    fill date, else the asset's list price. amount = price x qty and fee =
    amount x tier rate, each rounded half up to 8 decimals, computed exactly.
    """
    spark = orders.sparkSession
    fills = latest_order_versions(orders).where(F.col("status") == "FILLED")
    tradable = (assets.where(F.lower(F.trim("category")) != "stablecoin")
                .select(F.col("asset_id").alias("base_asset_id"), "symbol", "list_price"))
    bars = latest_bars(klines.select("id", "asset_id", "kline_date", "close")).select(
        F.col("asset_id").alias("base_asset_id"), F.col("kline_date").alias("_day"),
        F.col("close").alias("_close"))
    priced = (fills.withColumn("_day", F.to_date("update_ts"))
              .join(tradable, "base_asset_id")
              .join(users.select("user_id", "vip_level"), "user_id")
              .join(bars, ["base_asset_id", "_day"], "left")
              .join(F.broadcast(fee_rate_table(spark, rates)), "vip_level", "left"))
    price = F.coalesce("price", "_close", "list_price").cast(T.DecimalType(20, 8))
    # price x qty can need more digits than a decimal holds, so the whole units and the
    # rest are priced separately. Both products are exact; only the second needs rounding.
    units = F.floor("qty").cast(T.DecimalType(16, 0))
    rest = (F.col("qty") - units).cast(T.DecimalType(8, 8))
    amount = ((price * units).cast(T.DecimalType(30, 8))
              + F.round(price * rest, 8).cast(T.DecimalType(30, 8))).cast(T.DecimalType(30, 8))
    fee = F.round(amount * F.col("rate"), 8).cast(T.DecimalType(20, 8))
    amount = amount.cast(T.DecimalType(24, 8))
    return priced.select(
        "order_id", "user_id", "base_asset_id",
        F.concat(F.col("symbol"), F.lit("/" + QUOTE)).alias("symbol"),
        normalized("side").alias("side"), price.alias("price"), "qty",
        amount.alias("amount"), fee.alias("fee"), F.col("update_ts").alias("ts"))
