"""Order version log: current state per order and the status mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import ratio_half_up
from ledgerlens.operators.common import with_total
from ledgerlens.schemas import normalized

ORDER_COLUMNS = ("order_id", "user_id", "base_asset_id", "side", "price", "qty",
                 "status", "create_ts", "update_ts")


def latest_order_versions(versions: DataFrame) -> DataFrame:
    """One row per order_id: its version with the greatest update_ts, with side and
    status trimmed and upper-cased.

    Versions of one order have distinct update times and equal ones are copies, so
    the newest row is well defined. The first-row filter becomes a per-task group
    limit before the shuffle, so replayed versions cost little.
    """
    newest = Window.partitionBy("order_id").orderBy(F.col("update_ts").desc())
    latest = (versions.withColumn("_rn", F.row_number().over(newest))
              .where(F.col("_rn") == 1).drop("_rn"))
    return latest.select(*[
        normalized(c).alias(c) if c in ("side", "status") else F.col(c) for c in ORDER_COLUMNS])


def status_counts(current: DataFrame) -> DataFrame:
    """Orders per current status."""
    return current.groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Current status of every order as counts and shares (1dp), by count descending."""
    latest = latest_order_versions(orders.select(*ORDER_COLUMNS))
    counts = status_counts(latest.select("status"))
    return (with_total(counts, "cnt", "_total")
            .select("status", "cnt", ratio_half_up("cnt", "_total", 1, 100).alias("pct"))
            .orderBy(F.col("cnt").desc(), "status"))


def order_fill_latency(orders: DataFrame) -> DataFrame:
    """Per asset and day: orders filled that day, their mean seconds from creation to
    fill, and how many were filled within a minute and within an hour.

    An order counts once, at its earliest FILLED version, whatever versions follow.
    """
    first = F.col("update_ts")
    fills = (orders.where(normalized("status") == "FILLED").groupBy("order_id")
             .agg(F.min(first).alias("fill_ts"), F.min_by("create_ts", first).alias("create_ts"),
                  F.min_by("base_asset_id", first).alias("base_asset_id")))
    seconds = (F.col("fill_ts") - F.col("create_ts")).cast("interval second").cast("decimal(18,6)")
    return (fills.select("base_asset_id", F.to_date("fill_ts").alias("fill_date"), seconds.alias("_s"))
            .groupBy("base_asset_id", "fill_date")
            .agg(F.count(F.lit(1)).alias("filled"),
                 (F.sum("_s").cast("double") / F.count("_s")).alias("mean_seconds"),
                 F.count_if(F.col("_s") <= 60).alias("within_minute"),
                 F.count_if(F.col("_s") <= 3600).alias("within_hour")))
