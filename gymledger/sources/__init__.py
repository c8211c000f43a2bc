"""Reading and writing the snapshot tables."""

from gymledger.sources.tables import load_table, load_tables, table_path, write_table

__all__ = ["load_table", "load_tables", "table_path", "write_table"]
