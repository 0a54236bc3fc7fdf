"""Sources: stored tables and raw JSON reading messages."""
from vitalwatch.sources.tables import read_table, read_readings

__all__ = [
    "read_readings",
    "read_table",
]
