"""Independent DuckDB SQL for alert and report text.

DuckDB spells doubles the way Python does (135.0, 36.55, 1e+16, nan), which
is the spelling the messages use.
"""

from vitalwatch.operators.rules_sql import ALERTS_CTE, FINDINGS_CTE

_VALUE = """CASE WHEN x.value IS NULL THEN 'N/A'
  WHEN x.vital IN ('blood_pressure_systolic', 'blood_pressure_diastolic', 'pulse_pressure')
    THEN CAST(CAST(x.value AS BIGINT) AS VARCHAR)
  ELSE CAST(x.value AS VARCHAR) END"""

_THRESHOLD = """CASE WHEN x.threshold IS NULL THEN 'N/A'
  WHEN x.vital = 'temperature' THEN CAST(x.threshold AS VARCHAR)
  ELSE CAST(CAST(x.threshold AS BIGINT) AS VARCHAR) END"""

_SIGN = """CASE WHEN contains(x.reason, 'above') THEN '>' WHEN contains(x.reason, 'below') THEN '<' ELSE '!=' END"""

_FINDING_LINES = f"""array_to_string(list_transform(findings, lambda x, i: '  ' || CAST(i AS VARCHAR) || '. ' || x.vital || ' '
  || x.reason || ': ' || {_VALUE} || ' ' || {_SIGN} || ' ' || {_THRESHOLD} || chr(10)), '')"""


def _num(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'None')"


_VITAL_LINES = (
    "'Vital signs:' || chr(10)"
    f" || '  Heart rate: ' || {_num('heart_rate')} || ' bpm' || chr(10)"
    f" || '  Temperature: ' || {_num('temperature')} || ' °C' || chr(10)"
    " || '  Blood pressure: ' || coalesce(blood_pressure, 'None') || ' mmHg' || chr(10)"
    f" || '  Oxygen saturation: ' || {_num('oxygen_saturation')} || '%' || chr(10)"
    f" || '  Respiratory rate: ' || {_num('respiratory_rate')} || ' breaths/min' || chr(10)"
)

FORMAT_FINDINGS_SQL = ALERTS_CTE + f"SELECT seq, {_FINDING_LINES} AS text FROM alerts"

FORMAT_VITALS_SQL = f"SELECT seq, {_VITAL_LINES} AS text FROM readings"

FORMAT_ALERT_MESSAGE_SQL = ALERTS_CTE + f"""SELECT seq, level,
  '[' || level || '] Patient ' || coalesce(patient_id, 'None') || ' at ' || coalesce(timestamp, 'None') || chr(10)
  || {_FINDING_LINES} || chr(10) || {_VITAL_LINES} AS message
FROM alerts"""

FINDING_REPORT_SQL = FINDINGS_CTE + f"""SELECT seq,
  'Found anomaly for patient ' || coalesce(right(patient_id, 6), 'None') || ':' || chr(10)
  || array_to_string(list_transform(findings, lambda x: '  - ' || x.vital || ': ' || {_VALUE} || ' (' || x.reason || ')' || chr(10)), '')
  AS report
FROM f WHERE len(findings) > 0"""

SHORT_PATIENT_IDS_SQL = """SELECT patient_id, right(patient_id, 6) AS last6, string_split(patient_id, '-')[-1] AS last_part
FROM (SELECT DISTINCT patient_id FROM readings WHERE patient_id IS NOT NULL)"""
