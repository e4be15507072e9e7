"""Tables kept as numbered versions, one folder per batch: ``<root>/v=<batch_id>``.

A batch reads the newest complete version older than its own id and writes its
own version in full, so replaying a batch rewrites the same version from the
same inputs. A version is complete once Spark has committed it (``_SUCCESS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[int] = set()

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    out.append(int(name[2:]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def latest_before(self, version: int | None = None) -> int | None:
        older = [v for v in self.versions() if version is None or v < version]
        return older[-1] if older else None

    def read(self, *versions: int) -> DataFrame:
        return self.spark.read.parquet(*map(self.path, versions))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
        self._written.add(version)

    def drop_replaced(self, before: int) -> None:
        """Delete the versions below ``before`` that this object wrote. Those of earlier
        runs stay; nothing reads them any more."""
        fs, jvm = self._fs()
        for version in [v for v in self._written if v < before]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.path(version)), True)
            self._written.remove(version)
