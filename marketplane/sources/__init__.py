"""Access to raw tables and to tables that runs append to."""

from marketplane.sources.catalog import Tables, read_appended, read_table, require_columns

__all__ = ["Tables", "read_appended", "read_table", "require_columns"]
