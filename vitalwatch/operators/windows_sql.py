"""Independent DuckDB SQL for event-time parsing and window aggregates."""

# Valid layout, then a calendar-checked cast; read as UTC.
EVENT_TIME_CTE = r"""
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
    THEN TRY_CAST(replace(timestamp, ' ', 'T') AS TIMESTAMP) END AS event_time
  FROM readings
)
"""

PARSE_EVENT_TIME_SQL = EVENT_TIME_CTE + "SELECT seq, event_time FROM timed"


def _averages(unit: str) -> str:
    return EVENT_TIME_CTE + f"""
SELECT date_trunc('{unit}', event_time) AS window_start,
       date_trunc('{unit}', event_time) + INTERVAL 1 {unit} AS window_end,
       patient_id,
       avg(heart_rate) AS avg_heart_rate, avg(temperature) AS avg_temperature,
       avg(oxygen_saturation) AS avg_oxygen, avg(respiratory_rate) AS avg_respiratory
FROM timed WHERE event_time IS NOT NULL
GROUP BY 1, 2, patient_id
"""


WINDOW_AVERAGES_SQL = _averages("minute")
WINDOW_AVERAGES_DAILY_SQL = _averages("day")

WINDOW_LABELLED_COUNTS_SQL = EVENT_TIME_CTE + """
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 minute AS window_end,
       patient_id, anomaly_vital, CAST(count(*) AS BIGINT) AS count
FROM timed WHERE contains_anomaly AND event_time IS NOT NULL
GROUP BY 1, 2, patient_id, anomaly_vital
"""
