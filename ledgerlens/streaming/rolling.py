"""Stored summaries of active traders, extended by each batch of trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.rolling import rolling_active_traders, trader_sketches
from ledgerlens.streaming.trades import read_trade_stream, run_batches
from ledgerlens.streaming.versions import VersionedTable


class TraderSummaries:
    """One sketch per sign-up channel and day from each batch.

    Sketches stand for sets, so late trades, repeated ones and replayed batches need no care:
    a day's sketches of all batches unite to the same set.
    """

    def __init__(self, spark: SparkSession, users: DataFrame, root: str):
        self.users = users
        self.table = VersionedTable(spark, root)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(trader_sketches(batch, self.users).coalesce(1), batch_id)

    def read(self) -> DataFrame:
        return self.table.read(*self.table.versions())


def stream_active_traders(spark: SparkSession, landing_dir: str, pattern: str, users: DataFrame, work_dir: str,
                          files_per_batch: int | None = 1) -> DataFrame:
    """Summarise newly landed trades and answer all periods from the stored summaries."""
    summaries = TraderSummaries(spark, users, f"{work_dir}/summaries")
    run_batches(read_trade_stream(spark, landing_dir, pattern, files_per_batch), summaries.add, f"{work_dir}/checkpoint")
    return rolling_active_traders(summaries.read())
