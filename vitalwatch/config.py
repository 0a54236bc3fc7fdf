"""Normal and critical ranges per vital.

Ranges are configuration, not data: six rows at most, compiled into literal
bounds so every rule is a plain column comparison that Catalyst can fold and
keep inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

RANGE_VITALS = (
    "heart_rate",
    "temperature",
    "oxygen_saturation",
    "respiratory_rate",
    "blood_pressure_systolic",
    "blood_pressure_diastolic",
)


@dataclass(frozen=True)
class VitalRange:
    min: float
    max: float
    critical_min: float
    critical_max: float


@dataclass(frozen=True)
class VitalRanges:
    heart_rate: VitalRange
    temperature: VitalRange
    oxygen_saturation: VitalRange
    respiratory_rate: VitalRange
    blood_pressure_systolic: VitalRange
    blood_pressure_diastolic: VitalRange
    # Systolic minus diastolic above this raises a pulse-pressure finding.
    pulse_pressure_max: float = 50.0

    def get(self, vital: str) -> VitalRange:
        return getattr(self, vital)


# Default ranges (min, max, critical_min, critical_max) of the monitoring
# protocol; the vital_ranges table normally supplies the same values.
DEFAULT_RANGES = VitalRanges(
    heart_rate=VitalRange(60.0, 100.0, 40.0, 130.0),
    temperature=VitalRange(36.0, 37.5, 35.0, 38.5),
    oxygen_saturation=VitalRange(95.0, 100.0, 90.0, 100.0),
    respiratory_rate=VitalRange(12.0, 20.0, 10.0, 25.0),
    blood_pressure_systolic=VitalRange(90.0, 120.0, 80.0, 180.0),
    blood_pressure_diastolic=VitalRange(60.0, 80.0, 50.0, 110.0),
)


def ranges_from_table(table: DataFrame, base: VitalRanges = DEFAULT_RANGES) -> VitalRanges:
    """Read a ranges table (vital, min, max, critical_min, critical_max).

    The table is configuration with one row per known vital, so its size is
    bounded by the six names; anything larger is rejected before it reaches
    the driver. Vitals missing from the table keep the ``base`` range.
    """
    rows = (
        table.select("vital", "min", "max", "critical_min", "critical_max")
        .limit(len(RANGE_VITALS) + 1)
        .collect()
    )
    if len(rows) > len(RANGE_VITALS):
        raise ValueError("a ranges table holds at most one row per vital")
    found = {}
    for r in rows:
        if r["vital"] not in RANGE_VITALS:
            raise ValueError(f"unknown vital in ranges table: {r['vital']!r}")
        if r["vital"] in found:
            raise ValueError(f"vital listed twice in ranges table: {r['vital']!r}")
        found[r["vital"]] = VitalRange(
            float(r["min"]), float(r["max"]), float(r["critical_min"]), float(r["critical_max"])
        )
    merged = {v: found.get(v, base.get(v)) for v in RANGE_VITALS}
    return VitalRanges(**merged, pulse_pressure_max=base.pulse_pressure_max)
