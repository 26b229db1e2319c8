"""Readers with declared schemas, SQL sources and spines."""

from .schemas import SCHEMAS
from .tables import read_table, read_tables, register_views, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "read_tables", "register_views", "stream_table", "table_path",
           ]
