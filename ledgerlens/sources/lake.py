"""Data-lake sinks: Parquet tables and warehouse layers.

Tables are always overwritten as a whole, so a rerun after a stop gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import scratch_path


def parquet_write(df: DataFrame, path: str, partition_by: Sequence[str] | str | None = None,
                  mode: str = "overwrite") -> str:
    """Write ``df`` as a Parquet table at ``path`` (overwritten by default)."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the session's shared storage and read it back.

    Loops that join their own result again start each round from such a table: the plan
    stays short, size estimates come from files and not from products of earlier estimates,
    and adaptive execution can split a heavy key.
    """
    path = parquet_write(df, scratch_path(df.sparkSession, name), mode="error")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as tables of many files are."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def file_states(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Size and modification time (in ms) of the file ``path``, or of all files below it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    states = {}
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            states[status.getPath().toString()] = (status.getLen(), status.getModificationTime())
    return states


def create_layer(spark: SparkSession, layer: str, location: str) -> None:
    """A catalog namespace (database) for one warehouse layer, stored under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{location}'")


def materialize_layer(df: DataFrame, layer: str, name: str, location: str,
                      partition_by: Sequence[str] | str | None = None) -> DataFrame:
    """Publish ``df`` as table ``layer.name`` at ``location``, fully rebuilt, and return
    the table as written."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet").option("path", location).option(
        "partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.saveAsTable(f"{layer}.{name}")
    spark.catalog.refreshTable(f"{layer}.{name}")
    return spark.table(f"{layer}.{name}")


def publish_view(spark: SparkSession, layer: str, name: str, select_sql: str) -> DataFrame:
    """Publish a source-layer view ``layer.name`` defined by ``select_sql``."""
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {select_sql}")
    return spark.table(f"{layer}.{name}")
