"""Incremental and streaming maintenance of trade, summary and order tables.

Streams read landed Parquet files in arrival order with the declared schema and
update lake tables from ``foreachBatch``. Every batch write is idempotent (an
anti-join against what is already stored, or an overwrite of the partitions or
versions the batch owns), so a batch replayed after a restart changes nothing,
and the stream's checkpoint makes each batch commit exactly once.
"""
