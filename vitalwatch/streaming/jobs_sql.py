"""Independent DuckDB SQL for the stream alert jobs, whose final results equal these batch results."""

from vitalwatch.operators.rules_sql import ALERTS_CTE

_EVENT_TIME = r"""CASE WHEN regexp_full_match(timestamp,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
    THEN TRY_CAST(replace(timestamp, ' ', 'T') AS TIMESTAMP) END"""

STREAM_ALERTS_SQL = ALERTS_CTE + """SELECT seq, patient_id, timestamp,
  {'heart_rate': heart_rate, 'temperature': temperature, 'blood_pressure': blood_pressure,
   'oxygen_saturation': oxygen_saturation, 'respiratory_rate': respiratory_rate} AS vitals,
  findings AS anomalies, level
FROM alerts"""

STREAM_ALERT_MONITOR_SQL = ALERTS_CTE + f"""SELECT seq, patient_id, timestamp,
  {_EVENT_TIME} AS event_time,
  level, CAST(len(findings) AS INTEGER) AS n_findings
FROM alerts"""

_PATIENT = "nullif(lower(trim(patient_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '')"

OPEN_ALERTS_SQL = ALERTS_CTE.rstrip() + f""",
observed AS (SELECT {_PATIENT} AS patient, max({_EVENT_TIME}) AS last_time FROM clinician_findings GROUP BY patient),
timed AS (SELECT {_PATIENT} AS patient, {_EVENT_TIME} AS event_time, level FROM alerts)
SELECT patient AS patient_id, count(*) AS n_open, min(event_time) AS open_since,
  ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][max(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], level))] AS level
FROM timed LEFT JOIN observed USING (patient)
WHERE patient IS NOT NULL AND event_time IS NOT NULL AND (last_time IS NULL OR event_time > last_time)
GROUP BY patient
"""
