"""A de-duplicating append-only table of facts, kept as one version per batch.

A new batch is anti-joined against the keys of the batches before it and written as a
version of its own. Only key columns are read back, and only from files whose keys reach
into the batch's range. Repeats of stored keys are never written again, and replaying a
stored batch writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.streaming.versions import VersionedTable


class DedupLedger:
    def __init__(self, spark: SparkSession, path: str, *key: str):
        self.table = VersionedTable(spark, path)
        self.key = list(key)

    def read(self) -> DataFrame:
        return self.table.read(*self.table.versions())

    def append(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows of ``batch`` (one per key) whose keys are new; return them as stored."""
        stored = self.table.versions()
        if batch_id not in stored:
            earlier = [v for v in stored if v < batch_id]
            if earlier:
                first = self.key[0]
                low, high = batch.agg(F.min(first), F.max(first)).first()
                known = self.table.read(*earlier).where(F.col(first).between(F.lit(low), F.lit(high))).select(*self.key)
                batch = batch.join(known, self.key, "left_anti")
            self.table.write(batch, batch_id)
        return self.table.read(batch_id)
