"""Landing-zone ingest: conform raw extracts to the declared schemas, drop repeated
rows, quarantine invalid rows with a reason and overwrite the clean tables.

Each job classifies every distinct key once (clean or quarantined, never both),
overwrites one table partitioned by that and returns its clean rows as written, so a
rerun on the same input gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.common import distinct_rows
from ledgerlens.operators.levels import level_periods
from ledgerlens.operators.market import conform_bars
from ledgerlens.schemas import ENUMS, normalized
from ledgerlens.sources.lake import parquet_write
from ledgerlens.sources.tables import read_table


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    out = None
    for failed, reason in checks:
        out = F.when(failed, reason) if out is None else out.when(failed, reason)
    return out


def _known(df: DataFrame, key: str, ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Left-join a boolean ``flag``: whether ``key`` names a row of ``ids``, whose ids are
    unique. Neither side is grouped, so that adaptive execution can split a heavy key."""
    known = ids.select(F.col(id_col).alias(key)).withColumn(flag, F.lit(True))
    return df.join(known, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _split_write(classified: DataFrame, columns: list[str], out_path: str) -> DataFrame:
    """Write clean and quarantined rows in one pass, as the partitions
    ``clean`` and ``quarantined`` of ``outcome``; return the clean ones."""
    split = classified.select(
        *columns, "reason", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined").alias("outcome"))
    parquet_write(split, out_path, "outcome")
    return (classified.sparkSession.read.schema(split.schema).parquet(out_path)
            .where(F.col("outcome") == "clean").select(*columns))


TRADE_COLUMNS = ["trade_id", "user_id", "base_asset_id", "symbol", "side", "price", "qty",
                 "amount", "fee", "ts"]


def classify_trades(trades: DataFrame, users: DataFrame, assets: DataFrame) -> DataFrame:
    """Distinct trades with side conformed and ``reason`` set for invalid ones."""
    t = distinct_rows(trades, "trade_id").withColumn("side", normalized("side"))
    t = _known(t, "user_id", users, "user_id", "_user_ok")
    t = _known(t, "base_asset_id", assets, "asset_id", "_asset_ok")
    reason = _first_reason([
        (F.col("user_id").isNull(), "null_user"),
        (~F.col("_user_ok"), "unknown_user"),
        (~F.col("_asset_ok"), "unknown_asset"),
        (~F.col("side").isin(*ENUMS[("fact_trade", "side")]), "invalid_side"),
        (F.col("amount").isNull() | (F.col("amount") <= 0), "non_positive_amount"),
    ])
    return t.withColumn("reason", reason)


def ingest_trades(spark: SparkSession, landing_path: str, users: DataFrame, assets: DataFrame,
                  out_path: str) -> DataFrame:
    """Read landed trade files with the declared schema and publish the clean trade table."""
    landed = read_table(spark, landing_path, "fact_trade")
    return _split_write(classify_trades(landed, users, assets), TRADE_COLUMNS, out_path)


USER_COLUMNS = ["user_id", "reg_time", "country", "kyc_level", "reg_channel", "referrer_id", "vip_level"]


def conform_users(users: DataFrame) -> DataFrame:
    """Declared default for kyc_level; country upper-cased and channel lower-cased, trimmed."""
    return users.select(
        "user_id", "reg_time", normalized("country").alias("country"),
        F.coalesce(F.col("kyc_level"), F.lit(0).cast("tinyint")).alias("kyc_level"),
        normalized("reg_channel", "lower").alias("reg_channel"), "referrer_id", "vip_level")


def load_users(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    parquet_write(conform_users(read_table(spark, raw_path, "dim_user")), out_path)
    return spark.read.parquet(out_path).select(*USER_COLUMNS)


ASSET_COLUMNS = ["asset_id", "symbol", "asset_name", "category", "list_price"]


def conform_assets(assets: DataFrame) -> DataFrame:
    return assets.select("asset_id", "symbol", "asset_name",
                         normalized("category", "lower").alias("category"), "list_price")


def load_assets(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    parquet_write(conform_assets(read_table(spark, raw_path, "dim_asset")), out_path)
    return spark.read.parquet(out_path).select(*ASSET_COLUMNS)


CASH_COLUMNS = ["id", "user_id", "direction", "asset_id", "amount_usd", "ts"]


def classify_cash(cash: DataFrame, users: DataFrame) -> DataFrame:
    c = distinct_rows(cash, "id").withColumn("direction", normalized("direction"))
    c = _known(c, "user_id", users, "user_id", "_user_ok")
    reason = _first_reason([
        (~F.coalesce(F.col("direction").isin(*ENUMS[("fact_deposit_withdraw", "direction")]),
                     F.lit(False)), "unknown_direction"),
        (~F.col("_user_ok"), "unknown_user"),
        (F.col("amount_usd").isNull() | (F.col("amount_usd") <= 0), "non_positive_amount"),
    ])
    return c.withColumn("reason", reason)


def ingest_cash(spark: SparkSession, raw_path: str, users: DataFrame, out_path: str) -> DataFrame:
    return _split_write(classify_cash(read_table(spark, raw_path, "fact_deposit_withdraw"), users),
                        CASH_COLUMNS, out_path)


HISTORY_COLUMNS = ["change_id", "user_id", "vip_level", "kyc_level", "effective_ts"]


def classify_history(history: DataFrame, users: DataFrame) -> DataFrame:
    known = _known(distinct_rows(history, "change_id"), "user_id", users, "user_id", "_user_ok")
    return known.withColumn("reason", F.when(~F.col("_user_ok"), "unknown_user"))


def load_user_history(spark: SparkSession, raw_path: str, users: DataFrame, entries_path: str,
                      out_path: str) -> DataFrame:
    """Split the log of level changes into clean and quarantined entries, and publish the
    periods that the clean ones make."""
    entries = _split_write(classify_history(read_table(spark, raw_path, "dim_user_history"), users),
                           HISTORY_COLUMNS, entries_path)
    parquet_write(level_periods(entries), out_path)
    return spark.read.parquet(out_path)


LOGIN_COLUMNS = ["id", "user_id", "login_ts", "device"]


def classify_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    lg = distinct_rows(logins, "id").withColumn("device", normalized("device", "lower"))
    lg = _known(lg, "user_id", users, "user_id", "_user_ok")
    return lg.withColumn("reason", F.when(~F.col("_user_ok"), "unknown_user"))


def ingest_logins(spark: SparkSession, raw_path: str, users: DataFrame, out_path: str) -> DataFrame:
    return _split_write(classify_logins(read_table(spark, raw_path, "fact_login"), users),
                        LOGIN_COLUMNS, out_path)


def ingest_bars(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Latest restatement per asset-day, flagged, overwriting the bar table."""
    parquet_write(conform_bars(read_table(spark, raw_path, "fact_kline")), out_path)
    return spark.read.parquet(out_path)
