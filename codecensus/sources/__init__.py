"""Reading exports and writing tables and results."""

from codecensus.sources.tables import read_table, table_path
from codecensus.sources.results import read_result, write_result, write_table

__all__ = ["read_table", "table_path", "read_result", "write_result", "write_table"]
