"""Business analytics, experiment and market jobs over the raw source tables.

Each job reads ``<source_dir>/<table>.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import (approx, baskets, cash, experiment, funnel, kpis, levels, lifetime, market, orders, quality,
                                  realised, referral, retention, revenue, rfm, risk, seasonal, segments, sessions, value)
from ledgerlens.session import job_path
from ledgerlens.sources.ingest import classify_cash
from ledgerlens.sources.lake import parquet_write
from ledgerlens.sources.tables import SourceTables

AS_OF = "2026-07-01"


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return kpis.overview_kpis(t.users, t.trades)


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.daily_active_users(SourceTables(spark, source_dir).trades)


def dau_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.dau_summary(daily_active_users(spark, source_dir))


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.monthly_active_users(SourceTables(spark, source_dir).trades)


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return funnel.conversion_funnel(t.users, t.cash, t.trades)


def funnel_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_steps(conversion_funnel(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return retention.cohort_retention(t.users, t.trades)


def retention_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return retention.retention_curve(t.users, t.trades)


def retained_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return retention.retained_flag(t.users, t.trades, 7)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.rfm_segments(SourceTables(spark, source_dir).trades, AS_OF)


def rfm_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm_segments(spark, source_dir))


def rfm_four_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.rfm_four_segment_summary(SourceTables(spark, source_dir).trades, AS_OF)


def revenue_by_asset(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return revenue.revenue_by_asset(t.trades, t.assets)


def top_fee_asset(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return revenue.top_fee_asset(t.trades, t.assets)


def revenue_by_vip(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return revenue.revenue_by_vip(t.users, t.trades)


def channel_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return revenue.channel_roi(t.users, t.trades)


def order_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_status_mix(SourceTables(spark, source_dir).orders)


def gmv_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.gmv_outliers(SourceTables(spark, source_dir).trades)


def assign_variant(spark: SparkSession, source_dir: str) -> DataFrame:
    return experiment.assign_variant(SourceTables(spark, source_dir).users, "ab7:", 2)


def two_proportion_ztest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-7 retention of the hash-assigned control against the treatment arm."""
    t = SourceTables(spark, source_dir)
    arms = experiment.assign_variant(t.users, "ab7:", 2)
    flags = retention.retained_flag(t.users, t.trades, 7)
    return experiment.two_proportion_ztest(arms.join(flags, "user_id"), "arm", "d7", 0.05)


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.date_dimension_for_bars(SourceTables(spark, source_dir).klines)


def daily_ohlcv(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.daily_ohlcv(SourceTables(spark, source_dir).trades)


def price_order_fills(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return market.price_order_fills(t.orders, t.klines, t.assets, t.users)


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(SourceTables(spark, source_dir).trades)


def approx_monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_monthly_active_users(SourceTables(spark, source_dir).trades)


def approx_rfm_quintile_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_rfm_quintile_cutoffs(SourceTables(spark, source_dir).trades, AS_OF)


def referral_chain_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    return referral.referral_chain_roots(SourceTables(spark, source_dir).users)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(SourceTables(spark, source_dir).trades, ["trade_id"])


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(SourceTables(spark, source_dir).trades, "user_id")


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_range(SourceTables(spark, source_dir).trades, "amount", 0,
                               min_inclusive=False)


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerlens.schemas import SIGN_UP_CHANNELS
    return quality.check_accepted_values(SourceTables(spark, source_dir).users, "reg_channel",
                                         SIGN_UP_CHANNELS)


AUDITED_TABLES = ("dim_user", "dim_asset", "fact_trade", "fact_order", "fact_deposit_withdraw",
                  "fact_login", "fact_kline")


def source_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return quality.source_constraint_audit({name: t.read(name) for name in AUDITED_TABLES})


def fee_rate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trades billed at a fee other than their account's tier rate."""
    t = SourceTables(spark, source_dir)
    return revenue.fee_rate_audit(t.trades, t.users, market.fee_rate_table(spark))


def login_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return kpis.login_activity(t.logins, t.trades)


def deposit_to_first_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return cash.deposit_to_first_trade(t.users, t.cash, t.trades)


def withdrawal_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return cash.withdrawal_net_flow(SourceTables(spark, source_dir).cash)


def bar_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.bar_quality_audit(SourceTables(spark, source_dir).klines)


def order_fill_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_fill_latency(SourceTables(spark, source_dir).orders)


def fees_by_tier_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return levels.fees_by_tier_in_force(t.trades, t.users, t.user_history, market.fee_rate_table(spark))


def vip_tier_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return levels.vip_tier_migration(t.user_history, t.users)


def channel_cohort_value(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return value.channel_cohort_value(t.users, t.trades, AS_OF)


def trader_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return value.trader_pnl(t.trades, t.klines)


def pass_through_withdrawals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    clean = classify_cash(t.cash, t.users).where("reason IS NULL")
    return cash.pass_through_withdrawals(clean, t.trades)


def referral_network_value(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return referral.referral_network_value(t.users, t.trades)


def realised_profit_per_sell(spark: SparkSession, source_dir: str) -> DataFrame:
    return realised.realised_profit_per_sell(SourceTables(spark, source_dir).trades)


def wash_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return risk.wash_trades(t.trades, referral.referral_trees(t.users))


def trading_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survival per channel; the log-rank test between channels is written beside it, as table
    ``log_rank`` of the job's folder."""
    t = SourceTables(spark, source_dir)
    parquet_write(lifetime.log_rank_test(t.trades, t.users, AS_OF), f"{job_path(spark, 'trading_lifetime', source_dir)}/log_rank")
    return lifetime.trading_lifetime(t.trades, t.users, AS_OF)


def activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sessions.activity_sessions(t.logins, t.trades)


def adjusted_ab_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effect of the hash-assigned arm on fees in the 30 days from 2026-06-01 on."""
    t = SourceTables(spark, source_dir)
    return experiment.adjusted_ab_test(t.users, t.trades, "2026-06-01")


def account_risk_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """One case per suspicious account. The cases and each screen's findings are written to the
    job's folder, as tables ``cases``, ``volumes``, ``withdrawals`` and ``wash_trades``."""
    folder = job_path(spark, "account_risk_review", source_dir)
    screens = {"volumes": risk.volume_scores(SourceTables(spark, source_dir).trades),
               "withdrawals": pass_through_withdrawals(spark, source_dir), "wash_trades": wash_trades(spark, source_dir)}
    evidence = [spark.read.schema(found.schema).parquet(parquet_write(found, f"{folder}/{name}")) for name, found in screens.items()]
    cases = risk.risk_cases(*evidence)
    return spark.read.schema(cases.schema).parquet(parquet_write(cases, f"{folder}/cases"))


def segment_behaviour(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return segments.segment_behaviour(t.trades, rfm.rfm_segments(t.trades, AS_OF), t.assets)


def assets_held_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.assets_held_together(SourceTables(spark, source_dir).trades)


def unusual_revenue_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return seasonal.unusual_revenue_days(SourceTables(spark, source_dir).trades)
