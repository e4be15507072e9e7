"""Report jobs: run a set of analyses in one session and deliver every result set.

Result sets are written as Parquet under an output folder (and chart series as
CSV); the job returns a manifest with one row per delivered output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import analytics as A
from ledgerlens.session import job_path, scratch_path

Job = Callable[[SparkSession, str], DataFrame]

# The twelve statements of the SQL analysis batch, in report order.
SQL_ANALYSES: dict[str, Job] = {
    "overview_kpis": A.overview_kpis,
    "daily_active_users": A.daily_active_users,
    "monthly_active_users": A.monthly_active_users,
    "conversion_funnel": A.conversion_funnel,
    "cohort_retention": A.cohort_retention,
    "rfm_segments": A.rfm_segments,
    "rfm_segment_summary": A.rfm_segment_summary,
    "revenue_by_asset": A.revenue_by_asset,
    "revenue_by_vip": A.revenue_by_vip,
    "channel_roi": A.channel_roi,
    "order_status_mix": A.order_status_mix,
    "gmv_outliers": A.gmv_outliers,
}


def deliver(spark: SparkSession, results: dict[str, DataFrame], output_dir: str,
            csv: set[str] = frozenset()) -> DataFrame:
    """Write each result set to ``output_dir/<name>``; return ``(result, rows, path)``."""
    rows = []
    for name, df in results.items():
        path = f"{output_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        if name in csv:
            df.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{path}_csv")
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "result string, rows long, path string")


def run_sql_analysis(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """The twelve analysis statements over the raw tables, one result set each."""
    return deliver(spark, {name: job(spark, source_dir) for name, job in SQL_ANALYSES.items()},
                   output_dir)


def sql_analysis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_sql_analysis(spark, source_dir, scratch_path(spark, "sql_analysis_report"))


def _line(df: DataFrame, *parts) -> DataFrame:
    return df.select(F.concat_ws("", *[p if isinstance(p, F.Column) else F.lit(p) for p in parts])
                     .alias("value"))


def summary_lines(dau_summary: DataFrame, top_asset: DataFrame, curve: DataFrame,
                  ztest: DataFrame) -> DataFrame:
    """The report's text: one line per headline figure, built from one-row results."""
    day7 = curve.where(F.col("day_n") == 7).select("rate")
    day7 = day7.unionByName(curve.sparkSession.range(1).select(F.lit(None).cast("double").alias("rate")))
    day7 = day7.agg(F.max("rate").alias("rate"))
    lines = [
        _line(dau_summary, "Daily active traders: mean ", F.col("avg_dau").cast("string"),
              ", peak ", F.col("peak_dau").cast("string")),
        _line(top_asset, "Top fee asset: ", F.col("symbol"), " earns ", F.col("fee").cast("string"),
              " USDT (", F.col("fee_pct").cast("string"), "% of fees)"),
        _line(day7, "Day-7 retention: ", F.coalesce(F.format_number("rate", 2), F.lit("0.00")),
              "% of all users"),
        _line(ztest, "A/B day-7 retention: control ", F.format_number(F.col("p1") * 100, 2),
              "%, treatment ", F.format_number(F.col("p2") * 100, 2), "%, lift ",
              F.col("lift").cast("string"), " points, z = ", F.col("z").cast("string"),
              ", p = ", F.col("p_value").cast("string"),
              F.when(F.col("significant"), " (significant)").otherwise(" (not significant)")),
    ]
    return reduce(DataFrame.unionByName, lines)


def run_python_analysis(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Daily active traders, revenue by asset, retention and the A/B test, as
    result sets, chart series (CSV) and a text summary."""
    dau = A.daily_active_users(spark, source_dir)
    results = {
        "daily_active_users": dau,
        "dau_summary": A.dau_summary(spark, source_dir),
        "revenue_by_asset": A.revenue_by_asset(spark, source_dir),
        "top_fee_asset": A.top_fee_asset(spark, source_dir),
        "retention_curve": A.retention_curve(spark, source_dir),
        "cohort_retention": A.cohort_retention(spark, source_dir),
        "two_proportion_ztest": A.two_proportion_ztest(spark, source_dir),
    }
    manifest = deliver(spark, results, output_dir,
                       csv={"daily_active_users", "revenue_by_asset", "retention_curve", "cohort_retention",
                            "two_proportion_ztest"})
    read = {k: spark.read.parquet(f"{output_dir}/{k}") for k in results}
    text = summary_lines(read["dau_summary"], read["top_fee_asset"], read["retention_curve"],
                         read["two_proportion_ztest"])
    text.coalesce(1).write.mode("overwrite").text(f"{output_dir}/summary")
    summary = spark.createDataFrame([("summary", text.count(), f"{output_dir}/summary")], manifest.schema)
    return manifest.unionByName(summary)


def python_analysis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_python_analysis(spark, source_dir, scratch_path(spark, "python_analysis_report"))


def spark_segment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trades and fees per asset, and the four RFM segments with users and fees, as
    ``section, label, count, fee`` rows."""
    assets = A.revenue_by_asset(spark, source_dir).select(
        F.lit("asset").alias("section"), F.col("symbol").alias("label"),
        F.col("trades").alias("count"), "fee")
    segments = A.rfm_four_segment_summary(spark, source_dir).select(
        F.lit("segment").alias("section"), F.col("segment").alias("label"),
        F.col("users").alias("count"), "fee")
    return assets.unionByName(segments)


def chart_series(dau: DataFrame, assets: DataFrame, curve: DataFrame, ztest: DataFrame) -> dict[str, DataFrame]:
    """The points ``chart, x, y`` of the report's charts: daily active traders, fees per
    asset, the retention curve in percent, and both arms of the A/B test in percent."""
    def points(chart: str, df: DataFrame, x: F.Column, y: F.Column) -> DataFrame:
        return df.select(F.lit(chart).alias("chart"), x.cast("string").alias("x"), y.cast("double").alias("y"))

    arms = ztest.select(F.inline(F.array(F.struct(F.lit("A").alias("arm"), F.col("p1").alias("p")),
                                         F.struct(F.lit("B").alias("arm"), F.col("p2").alias("p")))))
    return {"dau_trend": points("dau_trend", dau, F.col("d"), F.col("dau")),
            "fee_by_asset": points("fee_by_asset", assets, F.col("symbol"), F.col("fee")),
            "retention": points("retention", curve, F.col("day_n"), F.col("rate")),
            "ab_test": points("ab_test", arms, F.col("arm"), F.col("p") * 100)}


def analysis_chart_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each chart's series as its own table, over that of the run before, and return
    all points."""
    series = chart_series(A.daily_active_users(spark, source_dir), A.revenue_by_asset(spark, source_dir),
                          A.retention_curve(spark, source_dir), A.two_proportion_ztest(spark, source_dir))
    path = job_path(spark, "analysis_chart_data", source_dir)
    deliver(spark, series, path)
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{path}/{chart}") for chart in series])
