"""Independent DuckDB SQL for the detector's features and training rows, used to test the Spark operators."""

from vitalwatch.operators.rules_sql import PARSED_PRESSURE_CTE

FEATURES_CTE = "WITH " + PARSED_PRESSURE_CTE.strip() + """,
feats AS (
  SELECT r.seq, r.patient_id,
    CASE WHEN r.heart_rate IS NULL OR isnan(r.heart_rate) THEN 0.0 ELSE r.heart_rate END AS heart_rate,
    CASE WHEN r.temperature IS NULL OR isnan(r.temperature) THEN 0.0 ELSE r.temperature END AS temperature,
    CASE WHEN r.respiratory_rate IS NULL OR isnan(r.respiratory_rate) THEN 0.0 ELSE r.respiratory_rate END AS respiratory_rate,
    CASE WHEN r.oxygen_saturation IS NULL OR isnan(r.oxygen_saturation) THEN 0.0 ELSE r.oxygen_saturation END AS oxygen_saturation,
    coalesce(CAST(p.sys AS DOUBLE), 0.0) AS systolic,
    coalesce(CAST(p.dia AS DOUBLE), 0.0) AS diastolic
  FROM readings r JOIN pressure p ON p.seq = r.seq
)
"""

EXTRACT_FEATURES_SQL = FEATURES_CTE + """SELECT seq, heart_rate, temperature, respiratory_rate,
  oxygen_saturation, systolic, diastolic FROM feats"""

TRAINING_SET_SQL = FEATURES_CTE + """, numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY seq) AS BIGINT) AS n FROM feats
), chosen AS (
  SELECT patient_id FROM numbered WHERE n = 10 ORDER BY seq LIMIT 1
)
SELECT seq, numbered.patient_id, n, heart_rate, temperature, respiratory_rate, oxygen_saturation, systolic, diastolic
FROM numbered JOIN chosen ON numbered.patient_id IS NOT DISTINCT FROM chosen.patient_id
WHERE n <= 10"""
