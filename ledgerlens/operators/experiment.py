"""A/B testing: reproducible arm assignment, the pooled two-proportion z-test and a
comparison of fees that is adjusted for earlier activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import half_up_double
from ledgerlens.functions.stats import normal_two_sided_p
from ledgerlens.operators.common import trader_trades


def assign_variant(users: DataFrame, salt: str = "ab7:", arms: int = 2) -> DataFrame:
    """Arm per account from the first 8 hex digits of md5(salt || user_id).

    Depends only on the salt and the id, so it is the same on any cluster.
    """
    digest = F.md5(F.concat(F.lit(salt), F.col("user_id").cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return users.select("user_id", h.alias("hash")).withColumn(
        "arm", F.pmod(F.col("hash"), F.lit(arms)).cast("int"))


def two_proportion_ztest(df: DataFrame, group: str = "arm", outcome: str = "d7",
                         alpha: float = 0.05, control: int = 0, treatment: int = 1) -> DataFrame:
    """Pooled two-proportion z-test of ``outcome`` (0/1) between two groups.

    No continuity correction. z, p_value and significant are NULL when a group is
    empty or the pooled standard error is 0.
    """
    g, y = F.col(group), F.col(outcome)
    counts = df.agg(
        F.count_if(g == control).alias("n1"), F.count_if(g == treatment).alias("n2"),
        F.sum(F.when(g == control, y).otherwise(0)).cast("long").alias("x1"),
        F.sum(F.when(g == treatment, y).otherwise(0)).cast("long").alias("x2"))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    p1 = F.when(n1 > 0, F.col("x1") / n1)
    p2 = F.when(n2 > 0, F.col("x2") / n2)
    pooled = (F.col("x1") + F.col("x2")) / (n1 + n2)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    stage = counts.select("n1", "n2", p1.alias("p1"), p2.alias("p2"),
                          F.when((n1 > 0) & (n2 > 0), se).alias("_se"))
    z = F.when(F.col("_se") > 0, (F.col("p2") - F.col("p1")) / F.col("_se"))
    stage = stage.withColumn("_z", z).withColumn("_p", normal_two_sided_p(F.col("_z")))
    return stage.select(
        "n1", "n2", "p1", "p2",
        half_up_double(F.lit(100.0) * (F.col("p2") - F.col("p1")), 2).alias("lift"),
        half_up_double("_z", 2).alias("z"),
        half_up_double("_p", 4).alias("p_value"),
        (half_up_double("_p", 4) < alpha).alias("significant"))


def adjusted_ab_test(users: DataFrame, trades: DataFrame, start: str, days: int = 30, salt: str = "ab7:") -> DataFrame:
    """Fees per account in the ``days`` from ``start`` on, compared between the two arms:
    plainly, and adjusted for what each account paid in the ``days`` before.

    Part of the difference between accounts was there before the test and can't come from
    it. It is taken out with one slope for both arms, so the effect stays and the interval
    narrows. All statistics come from one pass of means, variances and covariances.
    """
    begin, day = F.lit(start).cast("date"), F.to_date("ts")
    ahead = F.date_diff(day, begin)
    fees = (trader_trades(trades.where((ahead >= -days) & (ahead < days)), ["fee", "ts"]).groupBy("user_id")
            .agg(F.sum(F.when(ahead >= 0, F.col("fee"))).alias("y"), F.sum(F.when(ahead < 0, F.col("fee"))).alias("x")))
    tested = assign_variant(users.where(F.col("reg_time") < begin.cast("timestamp_ntz")), salt, 2)
    rows = tested.join(fees, "user_id", "left").select(
        "arm", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in "xy"))

    def of(arm: int, c: str) -> Column:
        return F.when(F.col("arm") == arm, F.col(c))

    s = rows.agg(
        F.coalesce(F.covar_pop("x", "y") / F.when(F.var_pop("x") > 0, F.var_pop("x")), F.lit(0.0)).alias("theta"),
        *(f.alias(f"{name}{arm + 1}") for arm in (0, 1) for name, f in (
            ("n", F.count(of(arm, "x"))), ("x", F.avg(of(arm, "x"))), ("y", F.avg(of(arm, "y"))),
            ("xx", F.var_samp(of(arm, "x"))), ("yy", F.var_samp(of(arm, "y"))),
            ("xy", F.covar_samp(of(arm, "x"), of(arm, "y"))))))
    s = s.withColumn("m", F.explode(F.array(F.struct(F.lit("plain").alias("method"), F.lit(0.0).alias("t")),
                                            F.struct(F.lit("adjusted").alias("method"), F.col("theta").alias("t")))))
    t = F.col("m.t")
    lift = F.col("y2") - F.col("y1") - t * (F.col("x2") - F.col("x1"))
    spread = [(F.col(f"yy{i}") - 2 * t * F.col(f"xy{i}") + t * t * F.col(f"xx{i}")) / F.col(f"n{i}") for i in (1, 2)]
    error = F.when((F.col("n1") > 1) & (F.col("n2") > 1), F.sqrt(F.greatest(spread[0] + spread[1], F.lit(0.0))))
    return s.select("m.method", "n1", "n2", lift.alias("lift"), error.alias("std_error"),
                    (lift - 1.96 * error).alias("ci_low"), (lift + 1.96 * error).alias("ci_high"))
