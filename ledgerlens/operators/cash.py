"""Cash side of the business: daily net cash flow with reversals kept apart, how long
accounts take from their first deposit to their first trade, and money that only passes
through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.rounding import money, ratio_half_up
from ledgerlens.operators.common import distinct_rows
from ledgerlens.schemas import normalized


def withdrawal_net_flow(cash: DataFrame) -> DataFrame:
    """Per day with cash rows: deposits and withdrawals (rows with a positive amount),
    reversals (negative amounts of either direction, as their signed effect on net
    flow) and net flow, all in dollars (2dp, each rounded on its own).

    Rows are taken once per id; direction is compared trimmed and case-folded; a
    zero amount moves nothing. A deposit adds to net flow and a withdrawal takes
    from it, so a reversed deposit lowers it and a reversed withdrawal raises it.
    """
    rows = distinct_rows(cash, "id", ["direction", "amount_usd", "ts"])
    direction = normalized("direction")
    amount = F.col("amount_usd")
    signed = F.when(direction == "DEPOSIT", amount).when(direction == "WITHDRAW", -amount)
    deposit = (direction == "DEPOSIT") & (amount > 0)
    withdraw = (direction == "WITHDRAW") & (amount > 0)
    reversal = signed.isNotNull() & (amount < 0)
    zero = F.lit(0).cast(T.DecimalType(24, 8))
    per_day = rows.groupBy(F.to_date("ts").alias("d")).agg(
        F.count_if(deposit).alias("deposit_cnt"),
        F.coalesce(F.sum(F.when(deposit, amount)), zero).alias("_deposit"),
        F.count_if(withdraw).alias("withdraw_cnt"),
        F.coalesce(F.sum(F.when(withdraw, amount)), zero).alias("_withdraw"),
        F.count_if(reversal).alias("reversal_cnt"),
        F.coalesce(F.sum(F.when(reversal, signed)), zero).alias("_reversal"),
        F.coalesce(F.sum(signed), zero).alias("_net"))
    return (per_day.select(
        "d", "deposit_cnt", money("_deposit").alias("deposit_usd"),
        "withdraw_cnt", money("_withdraw").alias("withdraw_usd"),
        "reversal_cnt", money("_reversal").alias("reversal_usd"),
        money("_net").alias("net_usd"))
        .orderBy("d"))


def deposit_to_first_trade(users: DataFrame, cash: DataFrame, trades: DataFrame,
                           within: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per sign-up month: accounts, accounts that deposited and that traded, accounts
    whose first trade came at or after their first deposit, the mean calendar days
    between the two (2dp) and how many got there within 1, 7 and 30 days, and
    accounts that traded before any deposit.

    A deposit is a DEPOSIT row with a positive amount. Each fact is reduced to one
    row per account (its earliest time) before the joins, so a heavy account is
    one row however many trades it holds.
    """
    first_deposit = (cash.where((normalized("direction") == "DEPOSIT") & (F.col("amount_usd") > 0))
                     .groupBy("user_id").agg(F.min("ts").alias("first_deposit")))
    first_trade = (trades.where(F.col("user_id").isNotNull())
                   .groupBy("user_id").agg(F.min("ts").alias("first_trade")))
    per_user = (users.select("user_id", F.date_format("reg_time", "yyyy-MM").alias("cohort_month"))
                .join(first_deposit, "user_id", "left")
                .join(first_trade, "user_id", "left"))
    after = F.col("first_trade") >= F.col("first_deposit")
    days = F.datediff(F.to_date("first_trade"), F.to_date("first_deposit"))
    before = F.col("first_trade").isNotNull() & (
        F.col("first_deposit").isNull() | (F.col("first_trade") < F.col("first_deposit")))
    names = [f"within_{n}d" for n in within]
    cohorts = per_user.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("first_deposit").isNotNull()).alias("deposited"),
        F.count_if(F.col("first_trade").isNotNull()).alias("traded"),
        F.count_if(after).alias("deposit_then_trade"),
        F.coalesce(F.sum(F.when(after, days)), F.lit(0)).cast("bigint").alias("_days"),
        *[F.count_if(after & (days <= n)).alias(c) for n, c in zip(within, names)],
        F.count_if(before).alias("trade_before_deposit"))
    return (cohorts.select(
        "cohort_month", "users", "deposited", "traded", "deposit_then_trade",
        ratio_half_up("_days", "deposit_then_trade", 2).alias("avg_days_to_trade"),
        *names, "trade_before_deposit")
        .orderBy("cohort_month"))


def pass_through_withdrawals(cash: DataFrame, trades: DataFrame) -> DataFrame:
    """Withdrawals of accounts that have not traded since their last deposit, each with
    that deposit.

    ``cash`` holds clean movements, one per id. A trade at the very moment of the deposit
    or the withdrawal counts as trading; trades without a positive amount do not.

    The latest deposit and trade before each withdrawal are running maxima. They are taken
    within each account's day and carried over from the days before, so an account with
    very many trades is spread over its days.
    """
    deposit = F.when(F.col("direction") == "DEPOSIT", F.struct("ts", "id", "amount_usd"))
    withdrawal = F.when(F.col("direction") == "WITHDRAW", F.struct("id", "amount_usd"))
    moves = cash.select("user_id", "ts", deposit.alias("deposit"), withdrawal.alias("withdrawal"),
                        F.lit(None).cast("timestamp_ntz").alias("traded"))
    traded = trades.where("amount > 0 AND user_id IS NOT NULL").select(
        "user_id", "ts", F.lit(None).cast(moves.schema["deposit"].dataType).alias("deposit"),
        F.lit(None).cast(moves.schema["withdrawal"].dataType).alias("withdrawal"), F.col("ts").alias("traded"))
    events = moves.union(traded).withColumn("day", F.to_date("ts"))

    so_far = (Window.partitionBy("user_id", "day").orderBy("ts")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user_id", "day").agg(F.max("deposit").alias("deposit"), F.max("traded").alias("traded"))
    days = days.select("user_id", "day", F.max("deposit").over(earlier).alias("_deposit"),
                       F.max("traded").over(earlier).alias("_traded"))
    found = (events.withColumns({"deposit": F.max("deposit").over(so_far), "traded": F.max("traded").over(so_far)})
             .where("withdrawal IS NOT NULL").join(days, ["user_id", "day"])
             .withColumns({"deposit": F.coalesce("deposit", "_deposit"), "traded": F.coalesce("traded", "_traded")}))
    idle = F.col("traded").isNull() | (F.col("traded") < F.col("deposit.ts"))
    return found.where(F.col("deposit").isNotNull() & idle).select(
        F.col("withdrawal.id").alias("withdrawal_id"), "user_id", F.col("withdrawal.amount_usd").alias("withdrawn_usd"),
        F.col("ts").alias("withdrawn_ts"), F.col("deposit.id").alias("deposit_id"),
        F.col("deposit.amount_usd").alias("deposited_usd"), F.col("deposit.ts").alias("deposited_ts"))
