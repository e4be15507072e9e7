"""The layered warehouse build and the daily refresh that gates analytics on the
warehouse's quality assertions.

Layers are catalog namespaces: the source layer (``ods``) is a view over the
landed trade table; the detail, summary and mart layers (``dwd``, ``dws``,
``ads``) are Parquet tables, each rebuilt in full from the table before it, so a
rerun or a retry gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import quality
from ledgerlens.operators import warehouse as wh
from ledgerlens.plans import churn as C
from ledgerlens.plans import reports as R
from ledgerlens.session import job_path
from ledgerlens.sources.lake import create_layer, materialize_layer, parquet_write, publish_view
from ledgerlens.sources.tables import SourceTables

AS_OF = "2026-07-01"
LAYERS = ("ods", "dwd", "dws", "ads")


def _ods_select(trade_path: str) -> str:
    cols = ", ".join(wh.TRADE_COLUMNS)
    return f"SELECT {cols} FROM parquet.`{trade_path}`"


def build_warehouse(spark: SparkSession, t: SourceTables, warehouse_dir: str, as_of: str = AS_OF,
                    partition_by: dict[str, str] | None = None) -> DataFrame:
    """Build ods_trade, dwd_trade_detail, dws_user_daily, ads_revenue_daily and
    ads_user_rfm in dependency order; return ``(layer, name, row_count)``."""
    parts = partition_by or {}
    for layer in LAYERS:
        create_layer(spark, layer, f"{warehouse_dir}/{layer}")
    ods = publish_view(spark, "ods", "ods_trade", _ods_select(t.path("fact_trade")))
    built: list[tuple[str, str, DataFrame]] = [("ods", "ods_trade", ods)]

    def table(layer: str, name: str, df: DataFrame) -> DataFrame:
        spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
        out = materialize_layer(df, layer, name, f"{warehouse_dir}/{layer}/{name}", parts.get(name))
        built.append((layer, name, out))
        return out

    dwd = table("dwd", "dwd_trade_detail", wh.dwd_trade_detail(ods, t.assets, t.users))
    dws = table("dws", "dws_user_daily", wh.dws_user_daily(dwd))
    table("ads", "ads_revenue_daily", wh.ads_revenue_daily(dws))
    table("ads", "ads_user_rfm", wh.ads_user_rfm(dws, as_of))
    rows = [(layer, name, df.count()) for layer, name, df in built]
    return spark.createDataFrame(rows, "layer string, name string, row_count long")


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_warehouse(spark, SourceTables(spark, source_dir), job_path(spark, "warehouse", source_dir))


def warehouse_quality(spark: SparkSession) -> DataFrame:
    """The nine assertions over the built tables."""
    return quality.quality_report(spark.table("dwd.dwd_trade_detail"), spark.table("ads.ads_user_rfm"),
                                  spark.table("ads.ads_revenue_daily"))


def with_retry(step: Callable[[], object], retries: int = 1):
    """Run ``step``; on failure run it again up to ``retries`` times. Steps overwrite
    their outputs, so a retry starts from a clean slate."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise


def refresh(spark: SparkSession, source_dir: str, work_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Build the warehouse, run its assertions and, only when all pass, the analysis
    report and the churn model. Returns ``(name, row_count, status)``."""
    t = SourceTables(spark, source_dir)
    counts = with_retry(lambda: build_warehouse(spark, t, f"{work_dir}/warehouse", as_of))
    # Writing the report runs the checks, so a check that fails at run time is retried.
    report = with_retry(lambda: parquet_write(warehouse_quality(spark), f"{work_dir}/quality_report"))
    failed = spark.read.parquet(report).where(~F.col("passed")).count()
    status = "passed" if failed == 0 else "checks_failed"
    if failed == 0:
        with_retry(lambda: R.run_python_analysis(spark, source_dir, f"{work_dir}/analysis").collect())
        with_retry(lambda: C.run_churn_model(spark, source_dir, f"{work_dir}/churn").write.mode(
            "overwrite").parquet(f"{work_dir}/churn/auc"))
    return counts.select("name", "row_count", F.lit(status).alias("status"))


def daily_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh(spark, source_dir, job_path(spark, "daily_refresh", source_dir))
