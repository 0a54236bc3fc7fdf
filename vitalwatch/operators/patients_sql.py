"""Independent DuckDB SQL for patients across spellings: register, monitoring gaps, research release, calibrated ranges."""

from vitalwatch.operators.rules_sql import FINDINGS_CTE
from vitalwatch.operators.windows_sql import EVENT_TIME_CTE

_KEY = "nullif(lower(trim({0}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '')"

MONITORING_GAPS_SQL = EVENT_TIME_CTE.rstrip() + f""",
times AS (SELECT DISTINCT {_KEY.format("patient_id")} AS patient_id, event_time FROM timed WHERE event_time IS NOT NULL),
gaps AS (
  SELECT *, lag(event_time) OVER (PARTITION BY patient_id ORDER BY event_time) AS start,
    epoch_us(event_time) - epoch_us(start) AS gap
  FROM times WHERE patient_id IS NOT NULL
)
SELECT patient_id, count(*) AS n_times, max(event_time) AS last_time, max(gap) / 1e6 AS longest_gap_s,
  arg_max(start, (gap, -epoch_us(start))) FILTER (WHERE gap IS NOT NULL) AS gap_start, median(gap) / 1e6 AS usual_gap_s
FROM gaps GROUP BY patient_id
"""

RELEASED_COURSES_SQL = EVENT_TIME_CTE.rstrip() + f""",
pressures AS ({FINDINGS_CTE.strip()} SELECT seq, sys, dia FROM f),
kept AS (
  SELECT t.*, {_KEY.format("patient_id")} AS patient FROM timed t
  QUALIFY event_time IS NOT NULL AND patient IS NOT NULL AND row_number() OVER (
    PARTITION BY patient_id, timestamp, heart_rate + 0.0, temperature + 0.0, blood_pressure, oxygen_saturation + 0.0,
      respiratory_rate + 0.0, contains_anomaly, anomaly_vital ORDER BY seq) = 1
)
SELECT epoch_us(event_time) - epoch_us(min(event_time) OVER (PARTITION BY patient)) AS elapsed_us,
  heart_rate, temperature, sys AS systolic, dia AS diastolic, oxygen_saturation, respiratory_rate, contains_anomaly,
  CASE WHEN lower(anomaly_vital) IN (SELECT vital FROM vital_ranges) THEN lower(anomaly_vital) END AS anomaly_vital
FROM kept JOIN pressures USING (seq)
"""

CALIBRATE_RANGES_SQL = FINDINGS_CTE.rstrip() + """,
checked AS (
  SELECT v.vital, contains_anomaly AS yes, CASE v.vital WHEN 'heart_rate' THEN heart_rate WHEN 'temperature' THEN temperature
      WHEN 'oxygen_saturation' THEN oxygen_saturation WHEN 'respiratory_rate' THEN respiratory_rate
      WHEN 'blood_pressure_systolic' THEN CAST(sys AS DOUBLE) ELSE CAST(dia AS DOUBLE) END AS value
  FROM f, vital_ranges v
  WHERE value IS NOT NULL AND NOT isnan(value) AND (value <> 0 OR v.vital LIKE 'blood%')
    AND (NOT contains_anomaly OR (contains_anomaly AND lower(anomaly_vital) = v.vital))
),
steps AS (SELECT vital, value, count(*) FILTER (yes) AS yes, count(*) FILTER (NOT yes) AS no FROM checked GROUP BY vital, value),
summed AS (
  SELECT vital, value, CAST(sum(yes) OVER u AS HUGEINT) AS upto_yes, CAST(sum(no) OVER u AS HUGEINT) AS upto_no,
    upto_yes - yes AS below_yes, upto_no - no AS below_no,
    CAST(sum(yes) OVER e AS HUGEINT) AS all_yes, CAST(sum(no) OVER e AS HUGEINT) AS all_no
  FROM steps WINDOW u AS (PARTITION BY vital ORDER BY value), e AS (PARTITION BY vital)
),
pairs AS (
  SELECT a.vital, a.value AS low, b.value AS high, a.all_yes, a.all_no,
    a.below_yes + CASE a.vital WHEN 'oxygen_saturation' THEN 0 ELSE b.all_yes - b.upto_yes END AS hits,
    a.below_no + CASE a.vital WHEN 'oxygen_saturation' THEN 0 ELSE b.all_no - b.upto_no END AS alarms
  FROM summed a JOIN summed b ON a.vital = b.vital AND a.value <= b.value
  WHERE a.all_yes > 0 AND a.all_no > 0
  QUALIFY row_number() OVER (PARTITION BY a.vital ORDER BY hits * a.all_no - alarms * a.all_yes DESC, low, high DESC) = 1
),
totals AS (SELECT vital, sum(yes) AS n_labelled, sum(no) AS n_unlabelled FROM steps GROUP BY vital)
SELECT v.vital, low AS new_min, high AS new_max, coalesce(n_labelled, 0) AS n_labelled, hits, coalesce(n_unlabelled, 0) AS n_unlabelled,
  alarms AS false_alarms
FROM vital_ranges v LEFT JOIN totals USING (vital) LEFT JOIN pairs USING (vital)
"""
