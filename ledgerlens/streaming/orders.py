"""Order version streams: the current-state order table and a live status mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.orders import ORDER_COLUMNS, latest_order_versions, status_counts
from ledgerlens.schemas import SCHEMAS
from ledgerlens.streaming.trades import run_batches
from ledgerlens.streaming.versions import VersionedTable


def read_order_stream(spark: SparkSession, landing_dir: str, pattern: str = "*.parquet",
                      files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["fact_order"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


class CurrentOrders:
    """Current-state order table, stored as a merged base and the batches since.

    A batch writes the newest version of its own orders only. Once ``merge_after``
    batches have gathered, the next one first merges them into a new base, so a batch's
    share of that rewriting is ``1 / merge_after`` of the table. An order's row is its
    version with the greatest update_ts, so late or replayed versions never move an
    order back.
    """

    def __init__(self, spark: SparkSession, root: str, merge_after: int = 32):
        self.spark = spark
        self.merge_after = merge_after
        self.base = VersionedTable(spark, f"{root}/base")
        self.batches = VersionedTable(spark, f"{root}/batches")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        recent = self._recent(batch_id)
        if len(recent) >= self.merge_after:
            self.base.write(self.read(batch_id), recent[-1])
            self.base.drop_replaced(recent[-1])
            self.batches.drop_replaced(recent[-1] + 1)
        self.batches.write(latest_order_versions(batch.select(*ORDER_COLUMNS)), batch_id)

    def _recent(self, before: int | None) -> list[int]:
        """Batches older than ``before`` that the base does not hold yet."""
        base = self.base.latest_before(before)
        return [v for v in self.batches.versions()
                if (base is None or v > base) and (before is None or v < before)]

    def read(self, before: int | None = None) -> DataFrame:
        """The table as it was before batch ``before`` (by default after the last one)."""
        base = self.base.latest_before(before)
        paths = [self.batches.path(v) for v in self._recent(before)]
        if base is not None:
            paths.append(self.base.path(base))
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS["fact_order"]).select(*ORDER_COLUMNS)
        return latest_order_versions(self.spark.read.schema(SCHEMAS["fact_order"]).parquet(*paths))


def upsert_order_log(spark: SparkSession, landing_dir: str, pattern: str, work_dir: str,
                     files_per_batch: int | None = 1) -> DataFrame:
    """Stream the order version log into the current-state order table; return it."""
    table = CurrentOrders(spark, f"{work_dir}/current_orders")
    run_batches(read_order_stream(spark, landing_dir, pattern, files_per_batch), table.merge,
                f"{work_dir}/checkpoint")
    return table.read()


def stream_order_status_mix(spark: SparkSession, landing_dir: str, pattern: str, work_dir: str,
                            files_per_batch: int | None = 1) -> DataFrame:
    """Orders per current status, counted on the table that the order stream maintains."""
    return status_counts(upsert_order_log(spark, landing_dir, pattern, work_dir, files_per_batch))
