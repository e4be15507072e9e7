"""Sources and sinks: Parquet tables, JDBC databases and warehouse layers."""

from ledgerlens.sources.tables import SourceTables, read_table

__all__ = ["SourceTables", "read_table"]
