"""Referral chains: each account's original inviter and its distance.

Pointer jumping: every unresolved account keeps a pointer to an ancestor and the
distance to it; each round it jumps to its ancestor's pointer, doubling the
distance covered, so a chain of length d resolves in about log2(d) rounds of
joins. Accounts on a cycle, or leading into one, never reach an account without
a link; they are left with NULL root and depth once a round resolves nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import money
from ledgerlens.operators.common import trader_trades
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.lake import stored

_FEE = "decimal(34,8)"  # leaves digits for adding sums without losing decimals


def referral_links(users: DataFrame) -> DataFrame:
    """(user_id, parent): the referrer when it names another existing account."""
    ids = users.select(F.col("user_id").alias("parent"))
    linked = (users.where(F.col("referrer_id").isNotNull() & (F.col("referrer_id") != F.col("user_id")))
              .select("user_id", F.col("referrer_id").alias("parent"))
              .join(ids, "parent", "left_semi"))
    return users.select("user_id").join(linked, "user_id", "left")


def referral_chain_roots(users: DataFrame) -> DataFrame:
    """Per account: root_id (the first account without a link) and depth."""
    spark = users.sparkSession
    checkpoint_root(spark)
    links = referral_links(users)
    # resolved rows: root known. unresolved rows: ptr (an ancestor) and dist to it.
    state = links.select(
        "user_id",
        F.when(F.col("parent").isNull(), F.col("user_id")).alias("root_id"),
        F.when(F.col("parent").isNull(), F.lit(0)).alias("depth"),
        F.col("parent").alias("ptr"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).alias("dist"),
    ).checkpoint(eager=True)
    pending = state.where(F.col("root_id").isNull()).count()
    while pending:
        target = state.select(F.col("user_id").alias("ptr"), F.col("root_id").alias("t_root"),
                              F.col("depth").alias("t_depth"), F.col("ptr").alias("t_ptr"),
                              F.col("dist").alias("t_dist"))
        todo = state.where(F.col("root_id").isNull()).join(target, "ptr", "left")
        advanced = todo.select(
            "user_id",
            F.col("t_root").alias("root_id"),
            (F.col("dist") + F.col("t_depth")).alias("depth"),
            F.when(F.col("t_root").isNull(), F.col("t_ptr")).alias("ptr"),
            F.when(F.col("t_root").isNull(), F.col("dist") + F.col("t_dist")).alias("dist"))
        state = (state.where(F.col("root_id").isNotNull()).unionByName(advanced)).checkpoint(eager=True)
        still = state.where(F.col("root_id").isNull()).count()
        if still == pending:
            break
        pending = still
    return state.select("user_id", "root_id", F.col("depth").cast("int").alias("depth"))


def referral_trees(users: DataFrame) -> DataFrame:
    """(user_id, parent, tree_id, on_cycle): which accounts invitation links connect.

    ``tree_id`` is the original inviter or, where links run in a circle, the smallest
    account on it. Accounts without a link point at themselves, so every account has a
    pointer that can be followed from itself; each round doubles the steps taken. The
    accounts still pointed at become fewer until only the ends are left: those without a
    link and those on a cycle.
    """
    links = stored(referral_links(users), "referral_links")
    ends = links.select("user_id", F.coalesce("parent", "user_id").alias("ptr"))
    reached = -1
    while (now := ends.agg(F.count_distinct("ptr")).first()[0]) != reached:
        reached = now
        ends = stored(_jump(ends), "referral_ends")
    final = ends.select(F.col("ptr").alias("user_id")).distinct()
    # Along the ends, the smallest account of the circle is handed on in doubling steps.
    circle = (links.join(final, "user_id", "left_semi")
              .select("user_id", F.coalesce("parent", "user_id").alias("ptr"), F.col("user_id").alias("low")))
    while True:
        ahead = circle.select(F.col("user_id").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("low").alias("_low"))
        circle = stored(circle.join(ahead, "ptr").select(
            "user_id", F.col("_ptr").alias("ptr"), F.least("low", "_low").alias("low"),
            (F.col("_low") < F.col("low")).alias("lower")), "referral_circles")
        if circle.where("lower").isEmpty():
            break
    trees = circle.select(F.col("user_id").alias("ptr"), F.col("low").alias("tree_id"))
    on_cycle = F.col("parent").isNotNull() & F.col("_end").isNotNull()
    return stored(links.join(ends.join(trees, "ptr").drop("ptr"), "user_id")
                  .join(final.select("user_id", F.lit(True).alias("_end")), "user_id", "left")
                  .select("user_id", "parent", "tree_id", on_cycle.alias("on_cycle")), "referral_trees")


def _jump(rows: DataFrame) -> DataFrame:
    """(user_id, ptr) with every pointer moved on to where the account it names points."""
    ahead = rows.select(F.col("user_id").alias("ptr"), F.col("ptr").alias("_ptr"))
    return rows.join(ahead, "ptr").select("user_id", F.col("_ptr").alias("ptr"))


def referral_network_value(users: DataFrame, trades: DataFrame) -> DataFrame:
    """Per inviting account: accounts invited directly, accounts in its whole network, and
    the fees that those paid.

    Sums over everyone below an account are built in doubling steps: each account holds the
    sums of those less than ``2^k`` links below it, and hands them to the account ``2^k``
    links above. Accounts on a cycle are all in each other's networks, so there the links
    are cut first and the sums of the whole circle are shared afterwards.
    """
    fees = trader_trades(trades, ["fee"]).groupBy("user_id").agg(F.sum("fee").cast(_FEE).alias("own_fee"))
    accounts = stored(referral_trees(users).join(fees, "user_id", "left")
                      .withColumn("own_fee", F.coalesce("own_fee", F.lit(0).cast(_FEE))), "referral_accounts")
    below = accounts.select("user_id", F.when(~F.col("on_cycle"), F.col("parent")).alias("ptr"),
                            F.lit(1).cast("long").alias("n"), F.col("own_fee").alias("fee"))
    while not below.where("ptr is not null").isEmpty():
        handed = (below.where("ptr is not null").groupBy(F.col("ptr").alias("user_id"))
                  .agg(F.sum("n").alias("_n"), F.sum("fee").cast(_FEE).alias("_fee")))
        ahead = below.where("ptr is not null").select(F.col("user_id").alias("ptr"), F.col("ptr").alias("_ptr"))
        below = stored(below.join(ahead, "ptr", "left").join(handed, "user_id", "left").select(
            "user_id", F.col("_ptr").alias("ptr"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
            (F.col("fee") + F.coalesce("_fee", F.lit(0))).cast(_FEE).alias("fee")), "referral_sums")
    sums = accounts.join(below.drop("ptr"), "user_id")
    circles = sums.where("on_cycle").groupBy("tree_id").agg(F.sum("n").alias("_n"), F.sum("fee").cast(_FEE).alias("_fee"))
    direct = (accounts.where("parent is not null").groupBy(F.col("parent").alias("user_id"))
              .agg(F.count(F.lit(1)).alias("direct")))
    whole = F.col("on_cycle")
    return (sums.join(direct, "user_id").join(circles, "tree_id", "left")
            .select("user_id", "direct", (F.when(whole, F.col("_n")).otherwise(F.col("n")) - 1).alias("network"),
                    money(F.when(whole, F.col("_fee")).otherwise(F.col("fee")) - F.col("own_fee")).alias("network_fee")))
