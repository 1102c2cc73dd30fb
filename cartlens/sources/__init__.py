"""Input schemas and readers for Parquet and CSV extracts."""

from cartlens.sources.schemas import TABLE_SCHEMAS
from cartlens.sources.tables import Tables, conform, load_tables, read_table, table_path

__all__ = ["TABLE_SCHEMAS", "Tables", "conform", "load_tables", "read_table", "table_path"]
