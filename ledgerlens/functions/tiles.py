"""Exact global ranks and equal-count tiles (SQL ``NTILE``) without one task.

``NTILE`` over an unpartitioned window sorts every row in a single task. Here
the frame is range-partitioned and sorted across the cluster; each row's id
from ``monotonically_increasing_id`` encodes its partition and position, and a
small table of per-partition counts (one row per partition, so its size is
bounded by the partition count) turns positions into global ranks. The sorted
frame is checkpointed first, so the sampled range boundaries and ids are fixed
before they are used twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

_ID_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def tile_of_rank(rank: Column, n: Column, tiles: int) -> Column:
    """1-based tile of a 0-based rank among ``n`` rows: the first ``n mod k`` tiles
    hold ``ceil(n/k)`` rows and the rest ``floor(n/k)``."""
    k = F.lit(tiles)
    q = F.floor(n / k).cast("long")
    r = (n % k).cast("long")
    big = r * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1)) + 1) \
        .otherwise(r + F.floor((rank - big) / F.greatest(q, F.lit(1))) + 1).cast("int")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``, the 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key).
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _ID_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    first_id = F.shiftleft(F.col("_part"), _ID_BITS)
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_row_id") - first_id)
            .drop("_part", "_offset", "_row_id"))


def assign_tiles(df: DataFrame, specs: Sequence[tuple[str, Sequence[Column]]], tiles: int = 5) -> DataFrame:
    """Add one tile column per ``(name, order)`` in ``specs``.

    Rows are numbered in each total ``order`` and cut into ``tiles`` groups of
    equal size (larger ones first), exactly as SQL ``NTILE``. The input is
    checkpointed once, so its upstream aggregation runs once for the count and
    every ordering.
    """
    checkpoint_root(df.sparkSession)
    out = df.checkpoint(eager=True)
    total = F.lit(out.count()).cast("long")
    for name, order in specs:
        out = global_rank(out, order, "_rank")
        out = out.withColumn(name, tile_of_rank(F.col("_rank"), total, tiles)).drop("_rank")
    return out


def rank_within(df: DataFrame, group: str, order: Sequence[Column], rank_col: str = "rank",
                size_col: str = "size") -> DataFrame:
    """Add ``rank_col``, the 0-based position of each row within its ``group`` value
    in ``order`` (a total order), and ``size_col``, the rows of that group. Groups may
    be few and huge (such as a binary label), so rows are ranked globally by (group,
    order) and each group's start, taken from a table with one row per group, is
    subtracted."""
    ranked = global_rank(df, [F.col(group).asc(), *order], "_grank")
    sizes = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("_gn"))
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, F.col("_gn").alias(size_col), F.coalesce(F.sum("_gn").over(before), F.lit(0)).alias("_gstart"))
    return (ranked.join(F.broadcast(starts), group)
            .withColumn(rank_col, F.col("_grank") - F.col("_gstart"))
            .drop("_grank", "_gstart"))
