"""Sources and sinks: table reads, JDBC reads, ingestion and report writers."""

from auditlens.sources.tables import LogTables, conform, read_table, read_tables, register_views, table_path

__all__ = ["LogTables", "conform", "read_table", "read_tables", "register_views", "table_path"]
