"""Independent DuckDB SQL for the readings profile, used to test the Spark operators."""

DESCRIBE_VITALS_SQL = """
SELECT 'heart_rate' AS vital, count(heart_rate) AS n, avg(heart_rate) AS mean, stddev_samp(heart_rate) AS stddev,
       min(heart_rate) AS min, max(heart_rate) AS max FROM readings
UNION ALL
SELECT 'temperature', count(temperature), avg(temperature), stddev_samp(temperature), min(temperature), max(temperature) FROM readings
UNION ALL
SELECT 'oxygen_saturation', count(oxygen_saturation), avg(oxygen_saturation), stddev_samp(oxygen_saturation),
       min(oxygen_saturation), max(oxygen_saturation) FROM readings
UNION ALL
SELECT 'respiratory_rate', count(respiratory_rate), avg(respiratory_rate), stddev_samp(respiratory_rate),
       min(respiratory_rate), max(respiratory_rate) FROM readings
"""

LABELLED_RATE_SQL = """
SELECT n_labelled, n_total,
       CASE WHEN n_total > 0 THEN round_even(CAST(100.0 * n_labelled AS DOUBLE) / n_total, 2) END AS pct
FROM (SELECT CAST(count_if(contains_anomaly) AS BIGINT) AS n_labelled, CAST(count(*) AS BIGINT) AS n_total FROM readings)
"""

LABELLED_BY_VITAL_SQL = """
SELECT anomaly_vital, CAST(count(*) AS BIGINT) AS n FROM readings WHERE contains_anomaly GROUP BY anomaly_vital
"""

READINGS_BY_PATIENT_SQL = "SELECT patient_id, CAST(count(*) AS BIGINT) AS n FROM readings GROUP BY patient_id"

PROJECT_VITALS_SQL = """
SELECT seq, heart_rate, temperature, oxygen_saturation, respiratory_rate,
  {'heart_rate': heart_rate, 'temperature': temperature, 'blood_pressure': blood_pressure,
   'oxygen_saturation': oxygen_saturation, 'respiratory_rate': respiratory_rate} AS vitals
FROM readings
"""

FILTER_LABELLED_SQL = "SELECT * FROM readings WHERE contains_anomaly"

PREVIEW_READINGS_SQL = "SELECT * FROM readings ORDER BY seq LIMIT 5"
