"""Independent DuckDB SQL for first deliveries."""

from vitalwatch.operators.windows_sql import EVENT_TIME_CTE

CURATE_READINGS_SQL = EVENT_TIME_CTE + """
SELECT * FROM timed
QUALIFY event_time IS NOT NULL AND row_number() OVER (
  PARTITION BY patient_id, timestamp, heart_rate + 0.0, temperature + 0.0, blood_pressure, oxygen_saturation + 0.0,
    respiratory_rate + 0.0, contains_anomaly, anomaly_vital
  ORDER BY seq) = 1
"""
