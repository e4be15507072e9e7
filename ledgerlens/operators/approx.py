"""Approximate counts and quantiles for very large histories.

HyperLogLog++ sketches and quantile summaries merge partially on every task, so a
day, a month or the whole trader base never needs one task to see all its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.rfm import rfm_metrics

# Relative standard deviation of the distinct-count sketch: a 5% error bound is
# five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUINTILES = (0.2, 0.4, 0.6, 0.8)


def approx_daily_active_users(trades: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day with trades: an estimate of the distinct non-NULL traders."""
    return (trades.groupBy(F.to_date("ts").alias("d"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate"))
            .orderBy("d"))


def approx_monthly_active_users(trades: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month with trades: an estimate of the distinct non-NULL traders."""
    return (trades.groupBy(F.date_format("ts", "yyyy-MM").alias("ym"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("mau_estimate"))
            .orderBy("ym"))


def approx_quantile_cutoffs(metrics: DataFrame, columns: list[str], qs=QUINTILES,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(metric, q, cutoff) for each column and quantile."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(qs), accuracy).alias(c) for c in columns]
    row = metrics.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("metric"), F.lit(float(q)).alias("q"), F.col(c)[i].alias("cutoff"))
        for c in columns for i, q in enumerate(qs)])
    return row.select(F.inline(entries))


def approx_rfm_quintile_cutoffs(trades: DataFrame, as_of: str | dt.date = "2026-07-01",
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quintile cut points of trader recency, frequency and fee value."""
    return approx_quantile_cutoffs(rfm_metrics(trades, as_of),
                                   ["recency", "frequency", "monetary"], QUINTILES, accuracy)
