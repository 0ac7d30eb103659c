"""Table readers, file sources and sinks."""

from samovar.sources.tables import FLEET_TABLES, SCHEMAS, read_table, read_tables, table_path

__all__ = ["FLEET_TABLES", "SCHEMAS", "read_table", "read_tables", "table_path"]
