"""Threshold detection: the 23 range rules as column expressions.

Each reading gets an ordered array of findings. Detection is a pure
projection (no shuffle, no Python) and works unchanged on batch and
streaming DataFrames.

Rules are grouped in 13 tiers. Per vital, the normal tier tests the low
bound, then the high bound; the critical tier does the same with the
critical bounds. Both tiers are tested, so a critical value gives a medium
and a high finding. Oxygen is tested on its low side only. The last tier is
pulse pressure (systolic minus diastolic above 50). Tier order is the order
of findings: heart rate, temperature, oxygen, respiratory rate, systolic,
diastolic, pulse pressure.

The four numeric vitals are skipped when null or NaN and, by default, when
zero (a zero reading counts as "not measured"); ``zero_is_missing=False``
tests zeros like any other value. Pressure rules need both halves of the
pressure text to parse; zeros are tested.

Evaluation happens in two steps. Plain comparisons give each tier a rule
code (or null), which stays inside whole-stage code generation; only the
codes that fired are then turned into finding structs by looking up vital,
reason, threshold and severity in small literal tables. That keeps the
generated code far below the JVM method size limit, which one struct
constructor per rule would exceed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.config import DEFAULT_RANGES, RANGE_VITALS, VitalRanges
from vitalwatch.functions.parsing import blood_pressure_parts
from vitalwatch.schema import FINDINGS, SNAPSHOT_FIELDS

MEDIUM = "medium"
HIGH = "high"
PULSE_PRESSURE_REASON = "abnormal systolic-diastolic difference"

# Parsed pressure halves, added once per reading so every rule refers to a
# column instead of repeating the parse.
SYS = "_bp_systolic"
DIA = "_bp_diastolic"

# Values a finding can carry, in this order, as one array per reading.
_VALUE_SLOTS = ["heart_rate", "temperature", "oxygen_saturation", "respiratory_rate", SYS, DIA, "pulse"]

NUMERIC_RULE_VITALS = ("heart_rate", "temperature", "oxygen_saturation", "respiratory_rate")
PRESSURE_RULE_VITALS = ("blood_pressure_systolic", "blood_pressure_diastolic", "pulse_pressure")


@dataclass(frozen=True)
class _Side:
    reason: str
    threshold: float


@dataclass(frozen=True)
class _Tier:
    vital: str
    slot: int
    severity: str
    low: _Side
    high: _Side | None


def _tiers(ranges: VitalRanges) -> list[_Tier]:
    tiers = []
    for slot, vital in enumerate(
        ["heart_rate", "temperature", "oxygen_saturation", "respiratory_rate",
         "blood_pressure_systolic", "blood_pressure_diastolic"]
    ):
        r = ranges.get(vital)
        low_only = vital == "oxygen_saturation"
        tiers.append(
            _Tier(vital, slot, MEDIUM, _Side("below normal", r.min),
                  None if low_only else _Side("above normal", r.max))
        )
        tiers.append(
            _Tier(vital, slot, HIGH, _Side("critically low", r.critical_min),
                  None if low_only else _Side("critically high", r.critical_max))
        )
    tiers.append(
        _Tier("pulse_pressure", 6, MEDIUM, _Side(PULSE_PRESSURE_REASON, ranges.pulse_pressure_max), None)
    )
    return tiers


def with_pressure(readings: DataFrame) -> DataFrame:
    """Adds the parsed systolic and diastolic columns the pressure rules read.

    The two halves come out of a one-row generator rather than a plain
    projection: Catalyst would otherwise substitute the regular expression
    into each of the twenty-odd rule comparisons that refer to them (and
    into every pushed-down filter), multiplying both work and generated code.
    """
    sys_, dia = blood_pressure_parts("blood_pressure")
    return readings.select("*", F.inline(F.array(F.struct(sys_.alias(SYS), dia.alias(DIA)))))


def _guard(vital: str, zero_is_missing: bool) -> Column:
    if vital == "pulse_pressure":
        return F.col(SYS).isNotNull() & F.col(DIA).isNotNull()
    if vital == "blood_pressure_systolic":
        return F.col(SYS).isNotNull()
    if vital == "blood_pressure_diastolic":
        return F.col(DIA).isNotNull()
    v = F.col(vital)
    guard = v.isNotNull() & ~F.isnan(v)
    if zero_is_missing:
        guard = guard & (v != 0)
    return guard


def _pulse_pressure() -> Column:
    """Systolic minus diastolic; exact unless the difference itself is beyond 64 bits."""
    sys_, dia = F.col(SYS), F.col(DIA)
    return F.coalesce(F.try_subtract(sys_, dia).cast("double"), sys_.cast("double") - dia.cast("double"))


def _value(vital: str) -> Column:
    if vital == "pulse_pressure":
        return _pulse_pressure()
    if vital == "blood_pressure_systolic":
        return F.col(SYS)
    if vital == "blood_pressure_diastolic":
        return F.col(DIA)
    return F.col(vital)


def _tier_code(index: int, tier: _Tier, zero_is_missing: bool) -> Column:
    """1-based rule code of the side that fired in this tier, or null.

    Code 2*index+1 is the low side (or the only side), 2*index+2 the high side.
    """
    guard = _guard(tier.vital, zero_is_missing)
    v = _value(tier.vital)
    if tier.vital == "pulse_pressure":
        return F.when(guard & (v > tier.low.threshold), F.lit(2 * index + 1))
    code = F.when(guard & (v < tier.low.threshold), F.lit(2 * index + 1))
    if tier.high is not None:
        code = code.when(guard & (v > tier.high.threshold), F.lit(2 * index + 2))
    return code


def _selected(ranges: VitalRanges, vitals: tuple[str, ...] | None) -> list[tuple[int, _Tier]]:
    return [(i, t) for i, t in enumerate(_tiers(ranges)) if vitals is None or t.vital in vitals]


def rule_codes_expr(
    ranges: VitalRanges = DEFAULT_RANGES, zero_is_missing: bool = True, vitals: tuple[str, ...] | None = None
) -> Column:
    """Array of the fired rule codes of each tier (null where a tier did not fire)."""
    return F.array(*[_tier_code(i, t, zero_is_missing) for i, t in _selected(ranges, vitals)])


def _tier_fires(tier: _Tier, zero_is_missing: bool) -> Column:
    v = _value(tier.vital)
    if tier.vital == "pulse_pressure":
        return v > tier.low.threshold
    fires = v < tier.low.threshold
    if tier.high is not None:
        fires = fires | (v > tier.high.threshold)
    return fires


def any_finding_expr(
    ranges: VitalRanges = DEFAULT_RANGES, zero_is_missing: bool = True, vitals: tuple[str, ...] | None = None
) -> Column:
    """True when at least one rule fires; plain boolean comparisons (cheap pre-filter)."""
    by_vital: dict[str, list[_Tier]] = {}
    for _, t in _selected(ranges, vitals):
        by_vital.setdefault(t.vital, []).append(t)
    out = None
    for vital, tiers in by_vital.items():
        fires = None
        for t in tiers:
            f = _tier_fires(t, zero_is_missing)
            fires = f if fires is None else fires | f
        term = _guard(vital, zero_is_missing) & fires
        out = term if out is None else out | term
    return F.coalesce(out, F.lit(False))


def _lookup_tables(ranges: VitalRanges):
    vital, slot, reason, threshold, severity = [], [], [], [], []
    for t in _tiers(ranges):
        for side in (t.low, t.high if t.high is not None else t.low):
            vital.append(t.vital)
            slot.append(t.slot + 1)
            reason.append(side.reason)
            threshold.append(float(side.threshold))
            severity.append(t.severity)
    return vital, slot, reason, threshold, severity


def findings_from_codes(codes: Column, values: Column, ranges: VitalRanges = DEFAULT_RANGES) -> Column:
    """Finding structs of the fired codes, in code order; ``values`` has the value of each of _VALUE_SLOTS."""
    vital, slot, reason, threshold, severity = _lookup_tables(ranges)

    def lit_array(xs):
        return F.array(*[F.lit(x) for x in xs])

    vital_a, slot_a, reason_a = lit_array(vital), lit_array(slot), lit_array(reason)
    threshold_a, severity_a = lit_array(threshold), lit_array(severity)
    return F.transform(
        F.array_compact(codes),
        lambda k: F.struct(
            F.element_at(vital_a, k).alias("vital"),
            F.element_at(values, F.element_at(slot_a, k)).alias("value"),
            F.element_at(reason_a, k).alias("reason"),
            F.element_at(threshold_a, k).alias("threshold"),
            F.element_at(severity_a, k).alias("severity"),
        ),
    ).cast(FINDINGS)


def add_findings(
    readings: DataFrame, name: str, ranges: VitalRanges, zero_is_missing: bool = True, vitals: tuple[str, ...] | None = None
) -> DataFrame:
    """Adds the ordered findings array to readings that have the parsed pressure columns of ``with_pressure``.

    Codes and values come out of a one-row generator. Catalyst would otherwise put
    them into the lookups, whose functions are interpreted together with their arguments.
    """
    values = F.array(*[F.col(c).cast("double") if c != "pulse" else _pulse_pressure() for c in _VALUE_SLOTS])
    codes = rule_codes_expr(ranges, zero_is_missing, vitals)
    coded = readings.select("*", F.inline(F.array(F.struct(codes.alias("_codes"), values.alias("_values")))))
    return coded.withColumn(name, findings_from_codes(F.col("_codes"), F.col("_values"), ranges)).drop("_codes", "_values")


def _checked(readings: DataFrame, vitals: tuple[str, ...], ranges: VitalRanges) -> DataFrame:
    return add_findings(with_pressure(readings), "findings", ranges, True, vitals).select("seq", "findings")


def check_heart_rate(readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES) -> DataFrame:
    """seq and the heart-rate findings of each reading."""
    return _checked(readings, ("heart_rate",), ranges)


def check_temperature(readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES) -> DataFrame:
    """seq and the temperature findings of each reading."""
    return _checked(readings, ("temperature",), ranges)


def check_oxygen(readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES) -> DataFrame:
    """seq and the oxygen findings of each reading (low side only)."""
    return _checked(readings, ("oxygen_saturation",), ranges)


def check_respiratory_rate(readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES) -> DataFrame:
    """seq and the respiratory-rate findings of each reading."""
    return _checked(readings, ("respiratory_rate",), ranges)


def check_systolic(readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES) -> DataFrame:
    """seq and the systolic findings of each reading; empty when the pressure does not parse."""
    return _checked(readings, ("blood_pressure_systolic",), ranges)


def check_diastolic(readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES) -> DataFrame:
    """seq and the diastolic findings of each reading; empty when the pressure does not parse."""
    return _checked(readings, ("blood_pressure_diastolic",), ranges)


def check_pulse_pressure(readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES) -> DataFrame:
    """seq and the pulse-pressure finding (systolic minus diastolic above 50), if any."""
    return _checked(readings, ("pulse_pressure",), ranges)


def parse_blood_pressure(readings: DataFrame) -> DataFrame:
    """seq, systolic and diastolic of each reading, both or neither."""
    sys_, dia = blood_pressure_parts("blood_pressure")
    return readings.select("seq", sys_.alias("systolic"), dia.alias("diastolic"))


def with_findings(
    readings: DataFrame,
    ranges: VitalRanges = DEFAULT_RANGES,
    zero_is_missing: bool = True,
    name: str = "findings",
) -> DataFrame:
    """Adds the ordered findings array to every reading."""
    return add_findings(with_pressure(readings), name, ranges, zero_is_missing).drop(SYS, DIA)


def detect_thresholds(
    readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES, zero_is_missing: bool = True
) -> DataFrame:
    """seq and the ordered findings of every reading (empty array when none fire)."""
    return add_findings(with_pressure(readings), "findings", ranges, zero_is_missing).select("seq", "findings")


def snapshot_expr() -> Column:
    """The five vital signs of a reading packed as a struct, values as stored."""
    return F.struct(*[F.col(c) for c in SNAPSHOT_FIELDS])


def anomalous_readings(
    readings: DataFrame,
    ranges: VitalRanges = DEFAULT_RANGES,
    zero_is_missing: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Detection results: readings with at least one finding, with snapshot and findings.

    The comparison filter runs first, so finding structs are only built for
    readings that keep them.
    """
    firing = with_pressure(readings).where(any_finding_expr(ranges, zero_is_missing))
    return add_findings(firing, "anomalies", ranges, zero_is_missing).select(
        "seq", "patient_id", "timestamp", *keep, snapshot_expr().alias("vitals"), "anomalies"
    )


def explode_findings(
    readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES, zero_is_missing: bool = True
) -> DataFrame:
    """One row per finding: seq, patient_id, 1-based pos and the finding's fields."""
    results = anomalous_readings(readings, ranges, zero_is_missing)
    return results.select("seq", "patient_id", F.posexplode("anomalies").alias("pos", "f")).select(
        "seq",
        "patient_id",
        (F.col("pos") + 1).cast("int").alias("pos"),
        "f.vital",
        "f.value",
        "f.reason",
        "f.threshold",
        "f.severity",
    )


def with_vital_states(readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES) -> tuple[DataFrame, dict[str, str]]:
    """Adds a column for each vital that the rules check, and returns their names by vital.

    It is 0 in range, 1 if the vital's worst finding is medium, 2 if it is high, and null if the rules skip the vital.
    """
    fires: dict[str, dict[str, Column]] = {}
    for tier in _tiers(ranges):
        fires.setdefault(tier.vital, {})[tier.severity] = _tier_fires(tier, True)
    states, never = {}, F.lit(False)
    for vital, by_severity in fires.items():
        state = F.when(by_severity.get(HIGH, never), 2).when(by_severity.get(MEDIUM, never), 1).otherwise(0)
        states[f"state_{vital}"] = F.when(_guard(vital, True), state).cast("byte")
    return with_pressure(readings).withColumns(states).drop(SYS, DIA), dict(zip(fires, states, strict=True))


def with_vital_values(readings: DataFrame) -> DataFrame:
    """Adds ``value_<vital>`` for each vital that has a range: the value that the rules check, null if they skip it."""
    value = lambda vital: F.when(_guard(vital, True), _value(vital).cast("double"))
    return with_pressure(readings).withColumns({f"value_{vital}": value(vital) for vital in RANGE_VITALS}).drop(SYS, DIA)


def vital_values(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, vital and value: a row for each vital with a range that a reading lets the rules check."""
    rows = [F.struct(F.lit(vital).alias("vital"), F.col(f"value_{vital}").alias("value")) for vital in RANGE_VITALS]
    return with_vital_values(readings).select(*keep, F.inline(F.array(*rows))).where("value is not null")
