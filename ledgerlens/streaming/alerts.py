"""Live alerts on money that only passes through an account: a withdrawal soon after a
deposit, without a trade in between.

Cash movements and trades arrive late and out of order, and each can add, change or cancel an
alert for days after its own time. A batch therefore stores its events, evaluates again the
accounts and days that they can affect, and appends what has changed. The latest change of a
withdrawal tells whether its alert stands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cash import pass_through_withdrawals
from ledgerlens.schemas import SCHEMAS, normalized
from ledgerlens.streaming.trades import limit_batches, read_trade_stream, run_batches
from ledgerlens.streaming.versions import VersionedTable

ALERT = ("withdrawal_id bigint, user_id bigint, withdrawn_usd decimal(24,8), withdrawn_ts timestamp_ntz, "
         "deposit_id bigint, deposited_ts timestamp_ntz")
COLUMNS = [field.split()[0] for field in ALERT.split(", ")]


def cash_events(cash: DataFrame) -> DataFrame:
    return cash.select(normalized("direction").alias("kind"), "user_id", "ts", "id", F.col("amount_usd").alias("amount"))


def trade_events(trades: DataFrame) -> DataFrame:
    return trades.select(F.lit("TRADE").alias("kind"), "user_id", "ts", F.lit(None).cast("bigint").alias("id"),
                         F.col("amount").cast("decimal(24,8)").alias("amount"))


class PassThroughAlerts:
    """``events`` and ``changes`` hold one version per batch, which a replay writes again in
    the same way."""

    def __init__(self, spark: SparkSession, root: str, days: int = 3):
        self.spark = spark
        self.days = days
        self.events = VersionedTable(spark, f"{root}/events")
        self.changes = VersionedTable(spark, f"{root}/changes")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        valid = F.col("kind").isin("DEPOSIT", "WITHDRAW", "TRADE") & (F.col("amount") > 0) & F.col("user_id").isNotNull()
        # In order of time, so that later batches skip the files and row groups of other days.
        self.events.write(batch.where(valid).distinct().orderBy("ts"), batch_id)
        new = self.events.read(batch_id)
        first, last = new.agg(F.min("ts"), F.max("ts")).first()
        if first is None:
            return
        batches = [v for v in self.events.versions() if v <= batch_id]
        if len(batches) == 1:  # nothing earlier to correct
            self._write(self._screen(new).select("withdrawal_id", F.struct(*COLUMNS).alias("alert")), batch_id)
            return
        # An event affects withdrawals up to ``days`` later, which look back as far.
        day = F.to_date("ts")
        near = (new.select("user_id", day.alias("_from")).distinct()
                .select("user_id", F.explode(F.sequence(F.lit(-self.days), F.lit(self.days))).alias("_step"), "_from")
                .groupBy("user_id", F.date_add("_from", F.col("_step")).alias("day")).agg(F.max(F.col("_step") >= 0).alias("open")))
        reach = dt.timedelta(days=self.days + 1)
        known = (self.events.read(*batches)
                 .where(F.col("ts").between(F.lit(first - reach), F.lit(last + reach)))
                 .withColumn("day", day).join(near, ["user_id", "day"], "left_semi"))

        def affected(alerts: DataFrame, name: str) -> DataFrame:
            opened = near.where("open").select("user_id", F.col("day").alias("_day"))
            return (alerts.withColumn("_day", F.to_date("withdrawn_ts")).join(opened, ["user_id", "_day"], "left_semi")
                    .select("withdrawal_id", F.struct(*COLUMNS).alias(name)))

        both = affected(self._screen(known), "alert").join(affected(self.read(batch_id), "before"), "withdrawal_id", "full")
        self._write(both.where(~F.col("alert").eqNullSafe(F.col("before"))).select("withdrawal_id", "alert"), batch_id)

    def _screen(self, events: DataFrame) -> DataFrame:
        cash = events.where("kind <> 'TRADE'").select("user_id", "ts", F.col("kind").alias("direction"), "id",
                                                      F.col("amount").alias("amount_usd")).distinct()
        recent = F.col("withdrawn_ts") <= F.col("deposited_ts") + F.expr(f"INTERVAL {self.days} DAYS")
        return pass_through_withdrawals(cash, events.where("kind = 'TRADE'").select("user_id", "ts", "amount")).where(recent)

    def _write(self, changes: DataFrame, batch_id: int) -> None:
        self.changes.write(changes.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """The alerts that stand (after the batches ``before`` a given one)."""
        versions = [v for v in self.changes.versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], ALERT)
        latest = self.changes.read(*versions).groupBy("withdrawal_id").agg(F.max_by("alert", "batch").alias("alert"))
        return latest.where("alert IS NOT NULL").select("alert.*")


def stream_pass_through_alerts(spark: SparkSession, cash_files: tuple[str, str], trade_files: tuple[str, str], work_dir: str,
                               files_per_batch: int | None = 1) -> DataFrame:
    """Follow both tables, each given as folder and file pattern, and return the alerts that
    stand."""
    reader = limit_batches(spark.readStream.schema(SCHEMAS["fact_deposit_withdraw"]).option("pathGlobFilter", cash_files[1]),
                           files_per_batch)
    events = cash_events(reader.parquet(cash_files[0])).union(trade_events(read_trade_stream(spark, *trade_files, files_per_batch)))
    alerts = PassThroughAlerts(spark, work_dir)
    run_batches(events, alerts.handle, f"{work_dir}/checkpoint")
    return alerts.read()
