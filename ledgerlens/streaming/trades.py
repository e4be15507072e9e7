"""Trade streams: an exactly-once de-duplicated trade sink, a running daily revenue
table, and the incrementally merged user-day summary."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerlens.operators.common import distinct_trades
from ledgerlens.operators.warehouse import TRADE_COLUMNS, dwd_trade_detail, dws_user_daily, summary_sums
from ledgerlens.schemas import SCHEMAS
from ledgerlens.streaming.ledger import DedupLedger
from ledgerlens.streaming.versions import VersionedTable

BATCH_BYTES = 1 << 30


def read_trade_stream(spark: SparkSession, landing_dir: str, pattern: str = "*.parquet",
                      files_per_batch: int | None = None) -> DataFrame:
    """Landed trade files under ``landing_dir`` matching ``pattern``, as a stream in
    arrival order, with the declared schema."""
    reader = (spark.readStream.schema(SCHEMAS["fact_trade"]).option("pathGlobFilter", pattern)
              .option("latestFirst", "false"))
    return limit_batches(reader, files_per_batch).parquet(landing_dir)


def limit_batches(reader: DataStreamReader, files: int | None) -> DataStreamReader:
    """Take ``files`` files into a batch, or by default as many as :data:`BATCH_BYTES` hold.

    A batch is compared with what earlier ones have stored, so a backlog of many small files
    costs least in few batches.
    """
    return reader.option("maxFilesPerTrigger", files) if files else reader.option("maxBytesPerTrigger", BATCH_BYTES)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop; the checkpoint
    lets a later run resume after the last committed batch."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


def with_trade_date(df: DataFrame) -> DataFrame:
    return df.withColumn("trade_date", F.to_date("ts"))


class TradeSink:
    """Each trade_id written once."""

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = DedupLedger(spark, path, "trade_id")

    def handle(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the trades of ``batch`` that are new and return them."""
        return self.ledger.append(distinct_trades(batch, TRADE_COLUMNS), batch_id)

    def read(self) -> DataFrame:
        return self.ledger.read().select(*TRADE_COLUMNS)


def daily_revenue(trades: DataFrame) -> DataFrame:
    """Per trade date: distinct trades, distinct non-NULL traders, unrounded volume and fees."""
    return (trades.groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count_distinct("user_id").alias("active_users"),
                 F.sum("amount").alias("gmv"), F.sum("fee").alias("fee")))


class DailyRevenue:
    """The trade sink plus a per-day result table.

    A batch adds the sums of its new trades to the days before it, and counts the traders
    that a day did not have yet. The result has one row per day, so each batch writes it
    whole as a new version (one small file).
    """

    def __init__(self, spark: SparkSession, sink_path: str, result_path: str):
        self.spark = spark
        self.sink = TradeSink(spark, sink_path)
        self.traders = DedupLedger(spark, f"{result_path}_traders", "trade_date", "user_id")
        self.result = VersionedTable(spark, result_path)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        new = with_trade_date(self.sink.handle(batch, batch_id))
        active = self.traders.append(new.where("user_id IS NOT NULL").select("trade_date", "user_id").distinct(), batch_id)
        days = daily_revenue(new).drop("active_users").join(
            active.groupBy("trade_date").agg(F.count(F.lit(1)).alias("active_users")), "trade_date", "left")
        prev = self.result.latest_before(batch_id)
        if prev is not None:
            days = days.unionByName(self.result.read(prev))
        total = days.groupBy("trade_date").agg(
            F.sum("trades").alias("trades"), F.coalesce(F.sum("active_users"), F.lit(0)).alias("active_users"),
            F.sum("gmv").cast("decimal(38,8)").alias("gmv"), F.sum("fee").cast("decimal(38,8)").alias("fee"))
        self.result.write(total.coalesce(1), batch_id)
        if prev is not None:  # a replay of this batch needs the version before it
            self.result.drop_replaced(prev)

    def read(self) -> DataFrame:
        latest = self.result.latest_before(None)
        if latest is None:
            return self.spark.createDataFrame(
                [], "trade_date date, trades bigint, active_users bigint, gmv decimal(34,8), fee decimal(30,8)")
        return self.result.read(latest).select(
            "trade_date", "trades", "active_users", F.col("gmv").cast("decimal(34,8)").alias("gmv"),
            F.col("fee").cast("decimal(30,8)").alias("fee"))


class UserDailyMerge:
    """Merges each batch of trades into the user-day summary.

    Qualifying trades (as in the clean detail layer) are stored once in a merged-trade
    ledger. The new ones are summed per account, day and asset into the batch's own version
    of the summary, and the versions add up to the user-days. So late trades update past
    days, a replayed batch leaves the summary unchanged, and a batch costs what it holds.
    """

    def __init__(self, spark: SparkSession, assets: DataFrame, users: DataFrame, ledger_path: str,
                 summary_path: str):
        self.spark = spark
        self.assets = assets
        self.users = users
        self.ledger = DedupLedger(spark, ledger_path, "trade_id")
        self.summary = VersionedTable(spark, summary_path)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        detail = dwd_trade_detail(batch.select(*TRADE_COLUMNS), self.assets, self.users)
        new = self.ledger.append(detail.select(
            "trade_id", "user_id", "trade_date", "base_asset_id", "side", "amount", "fee"), batch_id)
        self.summary.write(new.groupBy("user_id", "trade_date", "base_asset_id").agg(*summary_sums()), batch_id)

    def read(self) -> DataFrame:
        versions = self.summary.versions()
        if not versions:
            return dws_user_daily(self.spark.createDataFrame([], dwd_schema(self.spark)))
        sums = {"trade_cnt": "bigint", "gmv": "decimal(34,8)", "fee": "decimal(30,8)",
                "buy_amount": "decimal(34,8)", "sell_amount": "decimal(34,8)"}
        return self.summary.read(*versions).groupBy("user_id", "trade_date").agg(
            *[F.sum(name).cast(kind).alias(name) for name, kind in sums.items()],
            F.count_distinct("base_asset_id").alias("asset_variety"))


def dwd_schema(spark: SparkSession):
    empty = spark.createDataFrame([], SCHEMAS["fact_trade"])
    assets = spark.createDataFrame([], SCHEMAS["dim_asset"])
    users = spark.createDataFrame([], SCHEMAS["dim_user"])
    return dwd_trade_detail(empty, assets, users).schema


def stream_trade_dedup_sink(spark: SparkSession, landing_dir: str, pattern: str, work_dir: str,
                            files_per_batch: int | None = 1) -> DataFrame:
    """Stream landed trades into a de-duplicated sink; return the sink's content."""
    sink = TradeSink(spark, f"{work_dir}/sink")
    run_batches(read_trade_stream(spark, landing_dir, pattern, files_per_batch), sink.handle,
                f"{work_dir}/checkpoint")
    return sink.read()


def stream_daily_revenue(spark: SparkSession, landing_dir: str, pattern: str, work_dir: str,
                         files_per_batch: int | None = 1) -> DataFrame:
    """Maintain the daily revenue table from the trade stream; return it."""
    job = DailyRevenue(spark, f"{work_dir}/sink", f"{work_dir}/daily_revenue")
    run_batches(read_trade_stream(spark, landing_dir, pattern, files_per_batch), job.handle,
                f"{work_dir}/checkpoint")
    return job.read()


def incremental_user_daily_merge(spark: SparkSession, landing_dir: str, pattern: str,
                                 assets: DataFrame, users: DataFrame, work_dir: str,
                                 files_per_batch: int | None = 1) -> DataFrame:
    """Merge each arriving batch of trade files into the user-day summary; return it."""
    job = UserDailyMerge(spark, assets, users, f"{work_dir}/merged_trades", f"{work_dir}/dws_user_daily")
    run_batches(read_trade_stream(spark, landing_dir, pattern, files_per_batch), job.handle,
                f"{work_dir}/checkpoint")
    return job.read()
