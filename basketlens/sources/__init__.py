"""Reading input tables and delivered files, and writing stage tables."""

from basketlens.sources.tables import EXPORT_COLUMNS, LOAD_COLUMNS, read_table

__all__ = ["EXPORT_COLUMNS", "LOAD_COLUMNS", "read_table"]
