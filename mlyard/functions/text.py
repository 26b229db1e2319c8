"""Text expressions: white-space stripping, optional ids and tag maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import ColumnOrName, as_col

# Leading and trailing white space: space, tab, newline, carriage return, form feed, vertical tab.
_EDGE_WS = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def strip_ws(col: ColumnOrName) -> Column:
    """Remove leading and trailing white space (unlike `trim`, also tabs and line breaks)."""
    return F.regexp_replace(as_col(col), _EDGE_WS, "")


def is_blank(col: ColumnOrName) -> Column:
    """True when NULL or empty after stripping white space."""
    c = as_col(col)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def optional_id(col: ColumnOrName) -> Column:
    """An integer id typed as text: optional sign and digits fitting BIGINT, else NULL."""
    s = strip_ws(col)
    return F.when(s.rlike(_WHOLE_NUMBER), s.try_cast("bigint"))


def tags_text(col: ColumnOrName) -> Column:
    """A string map as JSON text with keys in ascending order; NULL when the map is NULL or empty."""
    m = as_col(col)
    ordered = F.map_from_entries(F.array_sort(F.map_entries(m)))
    return F.when(F.size(m) > 0, F.to_json(ordered))
