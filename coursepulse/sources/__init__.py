"""Sources: declared schemas, typed reads, validated loads and input checks."""

from coursepulse.sources.schemas import KEY_COLUMNS, SCHEMAS, TABLE_NAMES, UNIQUE_KEYS
from coursepulse.sources.tables import CourseTables, broadcast_checked, read_table, typed

__all__ = [
    "KEY_COLUMNS",
    "SCHEMAS",
    "TABLE_NAMES",
    "UNIQUE_KEYS",
    "CourseTables",
    "broadcast_checked",
    "read_table",
    "typed",
]
