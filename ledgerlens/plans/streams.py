"""Streaming and incremental jobs over the landed source tables.

Each job streams a table's files into tables of its own under the session's shared work
folder and returns the final table. Job and source share one folder, so a later run goes
on after the last committed batch. Streams never read a file again, so once a file already
read is replaced or gone, the job starts anew in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import job_path
from ledgerlens.sources.lake import file_states, is_folder
from ledgerlens.sources.tables import SourceTables, table_path
from ledgerlens.streaming import alerts
from ledgerlens.streaming import orders as so
from ledgerlens.streaming import rolling
from ledgerlens.streaming import trades as st
from ledgerlens.streaming.versions import VersionedTable


def landed_files(spark: SparkSession, source_dir: str, table: str) -> tuple[str, str]:
    """The folder and file pattern to stream a table from, whether it is one file or a
    folder of files."""
    path = table_path(source_dir, table)
    return (path, "*.parquet") if is_folder(spark, path) else (source_dir, f"{table}.parquet")


def job_folder(spark: SparkSession, name: str, source_dir: str, *tables: str) -> str:
    """The folder in which job ``name`` goes on, or a fresh one if files it knows have changed.

    The files are listed before the stream reads them, so one that is replaced meanwhile
    counts as changed next time.
    """
    root = job_path(spark, name, source_dir)
    now = {path: state for table in tables for path, state in file_states(spark, table_path(source_dir, table)).items()}
    runs = VersionedTable(spark, f"{root}/files")
    last = runs.latest_before()
    run = start = 0 if last is None else last + 1
    if last is not None:
        rows = runs.read(last).collect()
        known = {r.path: (r.size, r.modified) for r in rows if r.path}
        if all(now.get(path) == state for path, state in known.items()):
            start = rows[0].start
            if len(known) == len(now):
                return f"{root}/from-{start}"
    # The row without a path keeps the start when there are no files.
    states = [(start, None, None, None), *((start, path, *state) for path, state in now.items())]
    runs.write(spark.createDataFrame(states, "start int, path string, size long, modified long").coalesce(1), run)
    return f"{root}/from-{start}"


def stream_trade_dedup_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stream_trade_dedup_sink(spark, *landed_files(spark, source_dir, "fact_trade"),
                                      job_folder(spark, "stream_trade_dedup_sink", source_dir, "fact_trade"), files_per_batch=None)


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stream_daily_revenue(spark, *landed_files(spark, source_dir, "fact_trade"),
                                   job_folder(spark, "stream_daily_revenue", source_dir, "fact_trade"), files_per_batch=None)


def incremental_user_daily_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return st.incremental_user_daily_merge(spark, *landed_files(spark, source_dir, "fact_trade"), t.assets, t.users,
                                           job_folder(spark, "incremental_user_daily_merge", source_dir, "fact_trade"), files_per_batch=None)


def order_log_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return so.upsert_order_log(spark, *landed_files(spark, source_dir, "fact_order"),
                               job_folder(spark, "order_log_upsert", source_dir, "fact_order"))


def stream_order_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return so.stream_order_status_mix(spark, *landed_files(spark, source_dir, "fact_order"),
                                      job_folder(spark, "stream_order_status_mix", source_dir, "fact_order"))


def stream_pass_through_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    cash, trades = "fact_deposit_withdraw", "fact_trade"
    return alerts.stream_pass_through_alerts(spark, landed_files(spark, source_dir, cash), landed_files(spark, source_dir, trades),
                                             job_folder(spark, "stream_pass_through_alerts", source_dir, cash, trades), files_per_batch=None)


def rolling_active_traders(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling.stream_active_traders(spark, *landed_files(spark, source_dir, "fact_trade"), SourceTables(spark, source_dir).users,
                                         job_folder(spark, "rolling_active_traders", source_dir, "fact_trade"))
