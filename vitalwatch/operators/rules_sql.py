"""Independent DuckDB SQL for the threshold rules, used to test the Spark operators.

Every query reads the tables ``readings`` and ``vital_ranges``. The shared
``FINDINGS_CTE`` gives one row per reading with its parsed pressure and its
ordered ``findings`` list; the query constants add a final SELECT.
"""

_EMPTY = "[]::STRUCT(vital VARCHAR, value DOUBLE, reason VARCHAR, threshold DOUBLE, severity VARCHAR)[]"


def _finding(vital: str, value: str, reason: str, bound: str, severity: str) -> str:
    return (
        f"[{{'vital': '{vital}', 'value': CAST({value} AS DOUBLE), 'reason': '{reason}', "
        f"'threshold': CAST({bound} AS DOUBLE), 'severity': '{severity}'}}]"
    )


def _tier(vital: str, value: str, ok: str, rng: str, low: tuple, high: tuple | None, severity: str) -> str:
    out = f"CASE WHEN {ok} AND {value} < {rng}.{low[1]} THEN {_finding(vital, value, low[0], f'{rng}.{low[1]}', severity)}"
    if high:
        out += f" WHEN {ok} AND {value} > {rng}.{high[1]} THEN {_finding(vital, value, high[0], f'{rng}.{high[1]}', severity)}"
    return out + f" ELSE {_EMPTY} END"


def _vital(vital: str, value: str, ok: str, rng: str, low_only: bool = False) -> list[str]:
    return [
        _tier(vital, value, ok, rng, ("below normal", "min"), None if low_only else ("above normal", "max"), "medium"),
        _tier(vital, value, ok, rng, ("critically low", "critical_min"), None if low_only else ("critically high", "critical_max"), "high"),
    ]


def _numeric_ok(col: str, zero_is_missing: bool) -> str:
    ok = f"({col} IS NOT NULL AND NOT isnan({col})"
    return ok + (f" AND {col} <> 0)" if zero_is_missing else ")")


def _findings_list(zero_is_missing: bool = True, vitals: tuple | None = None) -> str:
    parts = []
    pick = vitals or (
        "heart_rate", "temperature", "oxygen_saturation", "respiratory_rate",
        "blood_pressure_systolic", "blood_pressure_diastolic", "pulse_pressure",
    )
    if "heart_rate" in pick:
        parts += _vital("heart_rate", "heart_rate", _numeric_ok("heart_rate", zero_is_missing), "hr")
    if "temperature" in pick:
        parts += _vital("temperature", "temperature", _numeric_ok("temperature", zero_is_missing), "te")
    if "oxygen_saturation" in pick:
        parts += _vital("oxygen_saturation", "oxygen_saturation", _numeric_ok("oxygen_saturation", zero_is_missing), "ox", low_only=True)
    if "respiratory_rate" in pick:
        parts += _vital("respiratory_rate", "respiratory_rate", _numeric_ok("respiratory_rate", zero_is_missing), "rr")
    if "blood_pressure_systolic" in pick:
        parts += _vital("blood_pressure_systolic", "sys", "(sys IS NOT NULL)", "sy")
    if "blood_pressure_diastolic" in pick:
        parts += _vital("blood_pressure_diastolic", "dia", "(dia IS NOT NULL)", "di")
    if "pulse_pressure" in pick:
        parts.append(
            f"CASE WHEN sys IS NOT NULL AND sys - dia > 50 THEN "
            f"{_finding('pulse_pressure', 'sys - dia', 'abnormal systolic-diastolic difference', '50', 'medium')} "
            f"ELSE {_EMPTY} END"
        )
    return "list_concat(" + ", ".join(parts) + ")"


# Pressure halves: split on '/', first two parts each an optional sign and
# digits with white space around; both or neither.
PARSED_PRESSURE_CTE = r"""
bp AS (
  SELECT *, string_split(blood_pressure, '/') AS bp_parts FROM readings
),
parsed AS (
  SELECT * EXCLUDE (bp_parts),
    CASE WHEN len(bp_parts) >= 2
          AND regexp_full_match(bp_parts[1], '\s*[+-]?[0-9]+\s*')
          AND regexp_full_match(bp_parts[2], '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(regexp_extract(bp_parts[1], '[+-]?[0-9]+') AS BIGINT) END AS sys0,
    CASE WHEN len(bp_parts) >= 2
          AND regexp_full_match(bp_parts[1], '\s*[+-]?[0-9]+\s*')
          AND regexp_full_match(bp_parts[2], '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(regexp_extract(bp_parts[2], '[+-]?[0-9]+') AS BIGINT) END AS dia0
  FROM bp
),
pressure AS (
  SELECT * EXCLUDE (sys0, dia0),
    CASE WHEN sys0 IS NOT NULL AND dia0 IS NOT NULL THEN sys0 END AS sys,
    CASE WHEN sys0 IS NOT NULL AND dia0 IS NOT NULL THEN dia0 END AS dia
  FROM parsed
)"""

_RANGES = """
hr AS (SELECT * FROM vital_ranges WHERE vital = 'heart_rate'),
te AS (SELECT * FROM vital_ranges WHERE vital = 'temperature'),
ox AS (SELECT * FROM vital_ranges WHERE vital = 'oxygen_saturation'),
rr AS (SELECT * FROM vital_ranges WHERE vital = 'respiratory_rate'),
sy AS (SELECT * FROM vital_ranges WHERE vital = 'blood_pressure_systolic'),
di AS (SELECT * FROM vital_ranges WHERE vital = 'blood_pressure_diastolic')"""


def findings_cte(zero_is_missing: bool = True, vitals: tuple | None = None) -> str:
    """WITH clause ending in ``f``: every reading column, sys, dia and ``findings``."""
    return (
        "WITH " + PARSED_PRESSURE_CTE.strip() + ",\n" + _RANGES.strip() + ",\n"
        "f AS (\n  SELECT pressure.*, " + _findings_list(zero_is_missing, vitals) + " AS findings\n"
        "  FROM pressure, hr, te, ox, rr, sy, di\n)\n"
    )


FINDINGS_CTE = findings_cte()

DETECT_THRESHOLDS_SQL = FINDINGS_CTE + "SELECT seq, findings FROM f"
DETECT_THRESHOLDS_ZERO_VALID_SQL = findings_cte(zero_is_missing=False) + "SELECT seq, findings FROM f"
CHECK_HEART_RATE_SQL = findings_cte(vitals=("heart_rate",)) + "SELECT seq, findings FROM f"
CHECK_TEMPERATURE_SQL = findings_cte(vitals=("temperature",)) + "SELECT seq, findings FROM f"
CHECK_OXYGEN_SQL = findings_cte(vitals=("oxygen_saturation",)) + "SELECT seq, findings FROM f"
CHECK_RESPIRATORY_RATE_SQL = findings_cte(vitals=("respiratory_rate",)) + "SELECT seq, findings FROM f"
CHECK_SYSTOLIC_SQL = findings_cte(vitals=("blood_pressure_systolic",)) + "SELECT seq, findings FROM f"
CHECK_DIASTOLIC_SQL = findings_cte(vitals=("blood_pressure_diastolic",)) + "SELECT seq, findings FROM f"
CHECK_PULSE_PRESSURE_SQL = findings_cte(vitals=("pulse_pressure",)) + "SELECT seq, findings FROM f"

PARSE_BLOOD_PRESSURE_SQL = "WITH " + PARSED_PRESSURE_CTE.strip() + "\nSELECT seq, sys AS systolic, dia AS diastolic FROM pressure"

ANOMALOUS_READINGS_SQL = FINDINGS_CTE + """SELECT seq, patient_id, timestamp,
  {'heart_rate': heart_rate, 'temperature': temperature, 'blood_pressure': blood_pressure,
   'oxygen_saturation': oxygen_saturation, 'respiratory_rate': respiratory_rate} AS vitals,
  findings AS anomalies
FROM f WHERE len(findings) > 0"""

EXPLODE_FINDINGS_SQL = FINDINGS_CTE + """SELECT seq, patient_id, CAST(pos AS INTEGER) AS pos,
  x.vital, x.value, x.reason, x.threshold, x.severity
FROM (SELECT seq, patient_id, generate_subscripts(findings, 1) AS pos, unnest(findings) AS x FROM f)"""

# Threshold alerts: one per reading with findings; HIGH if any high finding.
ALERTS_CTE = FINDINGS_CTE.rstrip() + """,
alerts AS (
  SELECT *, CASE WHEN list_contains(list_transform(findings, lambda x: upper(x.severity)), 'HIGH') THEN 'HIGH'
                 ELSE 'MEDIUM' END AS level
  FROM f WHERE len(findings) > 0
)
"""

ALERT_LEVELS_SQL = ALERTS_CTE + """SELECT seq, patient_id, level,
  CAST(CASE level WHEN 'HIGH' THEN 3 ELSE 2 END AS INTEGER) AS rank,
  CASE level WHEN 'HIGH' THEN 'ERROR' ELSE 'WARNING' END AS log_level
FROM alerts"""
