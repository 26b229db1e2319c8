"""Column expressions used inside the operators; all JVM-side, no Python UDFs."""

from .arrays import add_table, clean_features, name_part, or_empty, remove_at, three_part_name
from .text import is_blank, optional_id, strip_ws, tags_text
from .time import epoch_ms_day, epoch_ms_hour, format_epoch_ms, from_epoch_ms, to_epoch_ms

__all__ = ["add_table", "clean_features", "name_part", "or_empty", "remove_at", "three_part_name",
           "is_blank", "optional_id", "strip_ws", "tags_text",
           "epoch_ms_day", "epoch_ms_hour", "format_epoch_ms", "from_epoch_ms", "to_epoch_ms"]
