"""Declared schemas of the exchange's source tables and derived dimensions.

Reading with a declared schema (instead of inferring one) fixes column order and
types, so every operator sees the same types on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(20, 8)
QUANTITY = T.DecimalType(24, 8)

SCHEMAS: dict[str, T.StructType] = {
    "dim_user": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("reg_time", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("kyc_level", T.ByteType()),
        T.StructField("reg_channel", T.StringType()),
        T.StructField("referrer_id", T.LongType()),
        T.StructField("vip_level", T.ByteType()),
    ]),
    "dim_asset": T.StructType([
        T.StructField("asset_id", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("asset_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", MONEY),
    ]),
    "fact_trade": T.StructType([
        T.StructField("trade_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("base_asset_id", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("qty", QUANTITY),
        T.StructField("amount", QUANTITY),
        T.StructField("fee", MONEY),
        T.StructField("ts", T.TimestampNTZType()),
    ]),
    "fact_order": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("base_asset_id", T.IntegerType()),
        T.StructField("side", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("qty", QUANTITY),
        T.StructField("status", T.StringType()),
        T.StructField("create_ts", T.TimestampNTZType()),
        T.StructField("update_ts", T.TimestampNTZType()),
    ]),
    "fact_deposit_withdraw": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("direction", T.StringType()),
        T.StructField("asset_id", T.IntegerType()),
        T.StructField("amount_usd", QUANTITY),
        T.StructField("ts", T.TimestampNTZType()),
    ]),
    "fact_login": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("login_ts", T.TimestampNTZType()),
        T.StructField("device", T.StringType()),
    ]),
    "fact_kline": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("asset_id", T.IntegerType()),
        T.StructField("kline_date", T.DateType()),
        T.StructField("open", MONEY),
        T.StructField("high", MONEY),
        T.StructField("low", MONEY),
        T.StructField("close", MONEY),
        T.StructField("volume", QUANTITY),
    ]),
    "dim_user_history": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("vip_level", T.ByteType()),
        T.StructField("kyc_level", T.ByteType()),
        T.StructField("effective_ts", T.TimestampNTZType()),
    ]),
    "dim_date": T.StructType([
        T.StructField("date_id", T.DateType()),
        T.StructField("year", T.ShortType()),
        T.StructField("month", T.ByteType()),
        T.StructField("day", T.ByteType()),
        T.StructField("week", T.ByteType()),
        T.StructField("quarter", T.ByteType()),
        T.StructField("is_weekend", T.ByteType()),
    ]),
}

# Columns the source database declares with a default value, and that value.
DEFAULTS: dict[str, dict[str, object]] = {
    "dim_user": {"kyc_level": 0, "vip_level": 0},
}

# Enumerated domains the source database enforces on insert.
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("fact_trade", "side"): ("BUY", "SELL"),
    ("fact_order", "side"): ("BUY", "SELL"),
    ("fact_order", "status"): ("FILLED", "PARTIAL", "CANCELED", "OPEN"),
    ("fact_deposit_withdraw", "direction"): ("DEPOSIT", "WITHDRAW"),
}

# Declared maximum string lengths, in characters.
MAX_LENGTHS: dict[tuple[str, str], int] = {
    ("dim_user", "country"): 4,
    ("dim_user", "reg_channel"): 20,
    ("dim_asset", "symbol"): 16,
    ("dim_asset", "asset_name"): 32,
    ("dim_asset", "category"): 16,
    ("fact_trade", "symbol"): 20,
    ("fact_login", "device"): 10,
}

# Key constraints: the primary key is each table's first column.
UNIQUE_KEYS: dict[str, list[tuple[str, ...]]] = {
    "dim_asset": [("symbol",)],
    "fact_kline": [("asset_id", "kline_date")],
}

# Columns that may be NULL in the source database.
NULLABLE: dict[str, set[str]] = {"dim_user": {"referrer_id"}}

# Columns beyond the source database's declared schema, kept but not audited.
EXTRA_COLUMNS: dict[str, set[str]] = {"dim_asset": {"list_price"}}

SIGN_UP_CHANNELS = ("organic", "referral", "ads_google", "ads_twitter", "kol")
DEVICES = ("web", "ios", "android")


def conform_table(df: DataFrame, table: str, apply_defaults: bool = True) -> DataFrame:
    """Give ``df`` the declared schema of ``table``.

    Columns come out in declared order with declared types; a declared column
    that is absent is filled with its default (or NULL), and columns outside the
    schema are dropped. With ``apply_defaults``, declared defaults also replace NULLs.
    """
    schema = SCHEMAS[table]
    defaults = DEFAULTS.get(table, {}) if apply_defaults else {}
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if field.name in defaults:
            c = F.coalesce(c, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def normalized(c: str | Column, case: str = "upper") -> Column:
    """Trimmed, case-folded text: how the source system compares codes."""
    col = F.col(c) if isinstance(c, str) else c
    col = F.trim(col)
    return F.upper(col) if case == "upper" else F.lower(col)
