"""Table sinks: versioned, atomically switched Parquet tables."""

from .publish import (append_rows, point_table, publish_table, publish_tables, quote_name,
                      upsert_rows, write_version)

__all__ = ["append_rows", "point_table", "publish_table", "publish_tables", "quote_name",
           "upsert_rows", "write_version"]
