"""Table and file readers, page flattening, sinks and table browsing."""

from dailyseries.sources.tables import SCHEMAS, TABLE_NAMES, read_table, table_path

__all__ = ["SCHEMAS", "TABLE_NAMES", "read_table", "table_path"]
