"""Ingest jobs: publish clean source tables from the landed extracts in ``source_dir``.

Each job and source have one table under the session's shared work folder, which every
run overwrites; a job returns the clean table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import job_path
from ledgerlens.sources import ingest as ing
from ledgerlens.sources.tables import SourceTables


def trade_landing_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return ing.ingest_trades(spark, t.path("fact_trade"), t.users, t.assets,
                             job_path(spark, "trade_landing_ingest", source_dir))


def user_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return ing.load_users(spark, t.path("dim_user"), job_path(spark, "user_dimension_load", source_dir))


def asset_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return ing.load_assets(spark, t.path("dim_asset"), job_path(spark, "asset_dimension_load", source_dir))


def cash_movement_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return ing.ingest_cash(spark, t.path("fact_deposit_withdraw"), t.users,
                           job_path(spark, "cash_movement_ingest", source_dir))


def login_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return ing.ingest_logins(spark, t.path("fact_login"), t.users, job_path(spark, "login_ingest", source_dir))


def kline_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return ing.ingest_bars(spark, t.path("fact_kline"), job_path(spark, "kline_ingest", source_dir))


def account_history_load(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return ing.load_user_history(spark, t.path("dim_user_history"), t.users,
                                 job_path(spark, "account_history_entries", source_dir),
                                 job_path(spark, "account_history_load", source_dir))
