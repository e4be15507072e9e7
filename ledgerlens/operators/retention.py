"""Sign-up cohort retention, the retention curve and the day-N retained flag.

"Day N" means a trade on exactly the sign-up date plus N calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import ratio_half_up
from ledgerlens.operators.common import user_cohorts, user_days


def _day_offsets(users: DataFrame, trades: DataFrame) -> DataFrame:
    """(user_id, cohort_day, day_n) for every distinct trading day of a known account."""
    return (user_days(trades).join(user_cohorts(users), "user_id")
            .select("user_id", "cohort_day",
                    F.datediff("act_day", "cohort_day").alias("day_n")))


def cohort_retention(users: DataFrame, trades: DataFrame,
                     days: Sequence[int] = (1, 7, 30),
                     rated: Sequence[int] = (1, 7)) -> DataFrame:
    """Per daily sign-up cohort: its size and the users trading on each day in ``days``."""
    names = [f"d{n}" for n in days]
    hits = (_day_offsets(users, trades).where(F.col("day_n").isin(list(days)))
            .select("user_id", "cohort_day",
                    *[(F.col("day_n") == n).cast("int").alias(c) for n, c in zip(days, names)]))
    base = user_cohorts(users).select("user_id", "cohort_day", *[F.lit(0).alias(c) for c in names])
    per_user = (base.unionByName(hits).groupBy("user_id", "cohort_day")
                .agg(*[F.max(c).alias(c) for c in names]))
    cohorts = per_user.groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.sum(c).cast("bigint").alias(c) for c in names])
    rates = [ratio_half_up(f"d{n}", "cohort_size", 1, 100).alias(f"d{n}_rate") for n in rated]
    return cohorts.select("cohort_day", "cohort_size", *names, *rates).orderBy("cohort_day")


def retention_curve(users: DataFrame, trades: DataFrame, max_day: int = 14) -> DataFrame:
    """Per offset 0..max_day with activity: users trading that day and their share of
    all registered users (unrounded)."""
    total = users.agg(F.count(F.lit(1)).alias("_total"))
    counts = (_day_offsets(users, trades).where(F.col("day_n").between(0, max_day))
              .groupBy("day_n").agg(F.count(F.lit(1)).alias("cnt")))
    return (counts.crossJoin(F.broadcast(total))
            .select(F.col("day_n").cast("int").alias("day_n"), "cnt",
                    ((F.col("cnt") * 100).cast("double") / F.col("_total").cast("double"))
                    .alias("rate"))
            .orderBy("day_n"))


def retained_flag(users: DataFrame, trades: DataFrame, day: int = 7,
                  flag_col: str | None = None) -> DataFrame:
    """Every account with 1 if it traded exactly ``day`` days after signing up, else 0."""
    name = flag_col or f"d{day}"
    hits = (_day_offsets(users, trades).where(F.col("day_n") == day)
            .select("user_id", F.lit(1).alias("_hit")))
    return (users.select("user_id").join(hits, "user_id", "left")
            .select("user_id", F.coalesce("_hit", F.lit(0)).cast("int").alias(name)))
