"""Parsing of the two text-typed measurements: blood pressure and event time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole pressure text: two signed whole numbers split by '/', white space
# around each allowed, anything after a further '/' ignored.
_PRESSURE = r"(?sU)^\s*([+-]?[0-9]+)\s*/\s*([+-]?[0-9]+)\s*(/.*)?$"

# The usual form, which needs neither Unicode classes nor a check for halves beyond 64 bits.
_PLAIN_PRESSURE = r"^[0-9]{1,18}/[0-9]{1,18}\z"

# ISO 8601 local time: date, 'T' or one space, time, up to six fraction digits.
_EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def blood_pressure_parts(text: Column | str) -> tuple[Column, Column]:
    """Systolic and diastolic of ``systolic/diastolic`` text.

    The text is split on '/'; the first two parts must each be a signed or
    unsigned whole number (white space around it is ignored). Further parts
    are ignored. Anything else, including null and a half beyond 64 bits, gives two nulls.
    """
    text = F.col(text) if isinstance(text, str) else text
    sys_ = F.regexp_extract(text, _PRESSURE, 1).try_cast("bigint")
    dia = F.regexp_extract(text, _PRESSURE, 2).try_cast("bigint")
    half = lambda k: F.when(text.rlike(_PLAIN_PRESSURE), F.substring_index(text, "/", k).try_cast("bigint"))
    return half(1).otherwise(F.when(dia.isNotNull(), sys_)), half(-1).otherwise(F.when(sys_.isNotNull(), dia))


def parse_event_time(text: Column | str) -> Column:
    """Event time of an ISO text, read as UTC; null unless the layout and calendar are valid.

    The explicit 'Z' makes the result independent of the session time zone,
    and the layout check rejects the looser forms Spark's cast would accept.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(_EVENT_TIME),
        F.concat(F.translate(text, " ", "T"), F.lit("Z")).try_cast("timestamp"),
    )
