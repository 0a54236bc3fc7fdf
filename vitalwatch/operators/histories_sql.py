"""Independent DuckDB SQL for patient histories."""

from vitalwatch.operators.rules_sql import FINDINGS_CTE

_TIME = r"""CASE WHEN regexp_full_match({0}.timestamp,
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?')
    THEN TRY_CAST(replace({0}.timestamp, ' ', 'T') AS TIMESTAMP) END"""

_TIMED_CTE = FINDINGS_CTE.rstrip() + f""",
timed AS (
  SELECT f.*, {_TIME.format('f')} AS event_time,
    CASE WHEN len(findings) = 0 THEN NULL
         WHEN list_contains(list_transform(findings, lambda x: x.severity), 'high') THEN 'HIGH' ELSE 'MEDIUM' END AS level
  FROM f
)"""

VITAL_EPISODES_SQL = _TIMED_CTE + """,
checked AS (
  SELECT seq, patient_id, event_time, v.vital,
    list_transform(list_filter(findings, lambda x: x.vital = v.vital), lambda x: x.severity) AS severities
  FROM timed, (SELECT unnest(['heart_rate', 'temperature', 'oxygen_saturation', 'respiratory_rate',
    'blood_pressure_systolic', 'blood_pressure_diastolic', 'pulse_pressure']) AS vital) v
  WHERE event_time IS NOT NULL AND CASE v.vital
    WHEN 'heart_rate' THEN heart_rate IS NOT NULL AND NOT isnan(heart_rate) AND heart_rate <> 0
    WHEN 'temperature' THEN temperature IS NOT NULL AND NOT isnan(temperature) AND temperature <> 0
    WHEN 'oxygen_saturation' THEN oxygen_saturation IS NOT NULL AND NOT isnan(oxygen_saturation) AND oxygen_saturation <> 0
    WHEN 'respiratory_rate' THEN respiratory_rate IS NOT NULL AND NOT isnan(respiratory_rate) AND respiratory_rate <> 0
    ELSE sys IS NOT NULL END
),
counted AS (
  SELECT *, count(*) FILTER (WHERE len(severities) = 0)
      OVER (PARTITION BY patient_id, vital ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS run,
    lead(event_time) OVER (PARTITION BY patient_id, vital ORDER BY event_time, seq) AS following
  FROM checked
)
SELECT patient_id, vital, arg_min(seq, (event_time, seq)) AS first_seq, min(event_time) AS started_at,
  arg_max({'t': following}, (event_time, seq)).t AS ended_at, count(*) AS n_readings,
  CASE WHEN bool_or(list_contains(severities, 'high')) THEN 'high' ELSE 'medium' END AS severity
FROM counted WHERE len(severities) > 0 GROUP BY patient_id, vital, run
"""

PATIENT_STATUS_SQL = _TIMED_CTE + """
SELECT patient_id, seq, event_time, heart_rate, temperature, blood_pressure, oxygen_saturation, respiratory_rate, level
FROM timed WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_time DESC, seq DESC) = 1
"""

REVIEW_OBSERVATIONS_SQL = _TIMED_CTE + f""",
asked AS (
  SELECT c.*, row_number() OVER () AS row, {_TIME.format('c')} AS asked_at,
    list_transform(anomalies, lambda x: coalesce(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], upper(x.severity)), 1)) AS ranks
  FROM clinician_findings c
),
beside AS (
  SELECT a.row, t.seq, t.event_time, t.level
  FROM asked a JOIN timed t ON a.patient_id = t.patient_id AND t.event_time <= a.asked_at
  QUALIFY row_number() OVER (PARTITION BY a.row ORDER BY t.event_time DESC, t.seq DESC) = 1
)
SELECT obs_id, ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][list_max(ranks)] AS clinician_level,
  seq, event_time AS reading_time, level AS detector_level
FROM asked LEFT JOIN beside USING (row)
"""
