"""Epoch-millisecond conversions.

Service tables keep times as epoch milliseconds (BIGINT) and use 0 for
"not set".  The jobs run with the session time zone set to UTC, so the
resulting TIMESTAMP values and formatted text are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import ColumnOrName, as_col


def from_epoch_ms(col: ColumnOrName, zero_is_null: bool = True) -> Column:
    """Epoch milliseconds to TIMESTAMP; NULL stays NULL and, by default, 0 becomes NULL."""
    c = as_col(col)
    if zero_is_null:
        c = F.nullif(c, F.lit(0))
    return F.timestamp_millis(c)


def to_epoch_ms(col: ColumnOrName) -> Column:
    """TIMESTAMP (or timestamp text) to whole epoch milliseconds."""
    return F.unix_millis(as_col(col).cast("timestamp"))


def format_epoch_ms(col: ColumnOrName, fmt: str = "yyyy-MM-dd HH:mm:ss",
                    missing: str = "N/A") -> Column:
    """Epoch milliseconds as date-time text truncated to the second; `missing` for NULL or 0."""
    return F.coalesce(F.date_format(from_epoch_ms(col), fmt), F.lit(missing))


def epoch_ms_day(col: ColumnOrName) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(F.timestamp_millis(as_col(col)))


def epoch_ms_hour(col: ColumnOrName) -> Column:
    """Start of the UTC hour of an epoch-millisecond time, as TIMESTAMP."""
    return F.date_trunc("hour", F.timestamp_millis(as_col(col)))
