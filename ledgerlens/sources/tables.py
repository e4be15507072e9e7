"""Reading the exchange's source tables from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no footer merge)."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


class SourceTables:
    """Lazy handles on the source tables stored as ``<source_dir>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @cached_property
    def users(self) -> DataFrame:
        return self.read("dim_user")

    @cached_property
    def assets(self) -> DataFrame:
        return self.read("dim_asset")

    @cached_property
    def trades(self) -> DataFrame:
        return self.read("fact_trade")

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("fact_order")

    @cached_property
    def cash(self) -> DataFrame:
        return self.read("fact_deposit_withdraw")

    @cached_property
    def logins(self) -> DataFrame:
        return self.read("fact_login")

    @cached_property
    def klines(self) -> DataFrame:
        return self.read("fact_kline")

    @cached_property
    def user_history(self) -> DataFrame:
        return self.read("dim_user_history")
