"""Column functions: parsing, grading and text rendering, all built-in Spark expressions."""

from vitalwatch.functions.levels import (
    LEVEL_NAMES,
    level_name,
    log_level_for,
    log_level_rank,
    severity_rank,
    highest_rank,
)
from vitalwatch.functions.parsing import blood_pressure_parts, parse_event_time

__all__ = [
    "LEVEL_NAMES",
    "blood_pressure_parts",
    "highest_rank",
    "level_name",
    "log_level_for",
    "log_level_rank",
    "parse_event_time",
    "severity_rank",
]
