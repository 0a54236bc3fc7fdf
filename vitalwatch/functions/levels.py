"""Alert levels, their ranks and the log levels alerts are written at."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert levels in rank order; rank = position + 1 (LOW 1 ... CRITICAL 4).
LEVEL_NAMES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]

# Log level each alert level is written at.
LOG_LEVEL_OF = {"LOW": "INFO", "MEDIUM": "WARNING", "HIGH": "ERROR", "CRITICAL": "CRITICAL"}

# Numeric log levels, as in Python's logging module, with the usual aliases.
LOG_LEVEL_RANKS = {
    "DEBUG": 10,
    "INFO": 20,
    "WARNING": 30,
    "WARN": 30,
    "ERROR": 40,
    "CRITICAL": 50,
    "FATAL": 50,
}


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def severity_rank(severity: Column) -> Column:
    """Rank of one finding's severity: upper-cased name's rank, 1 when unknown or null."""
    ranks = {name: i + 1 for i, name in enumerate(LEVEL_NAMES)}
    return F.coalesce(F.try_element_at(_literal_map(ranks), F.upper(severity)), F.lit(1))


def highest_rank(findings: Column) -> Column:
    """Highest severity rank over a findings array (1 for an all-unknown array)."""
    return F.array_max(F.transform(findings, lambda f: severity_rank(f["severity"])))


def level_name(rank: Column) -> Column:
    """Level name of a rank 1..4."""
    return F.element_at(F.array(*[F.lit(n) for n in LEVEL_NAMES]), rank.cast("int"))


def log_level_for(level: Column) -> Column:
    """Log level an alert level is routed to."""
    return F.try_element_at(_literal_map(LOG_LEVEL_OF), level)


def log_level_rank(name: str | None) -> int:
    """Numeric rank of a configured minimum log level; unknown names mean INFO."""
    if name is None:
        return LOG_LEVEL_RANKS["INFO"]
    return LOG_LEVEL_RANKS.get(name.upper(), LOG_LEVEL_RANKS["INFO"])


def log_level_rank_col(level: Column) -> Column:
    return F.try_element_at(_literal_map(LOG_LEVEL_RANKS), level)
