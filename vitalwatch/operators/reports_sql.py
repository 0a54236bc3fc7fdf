"""Independent DuckDB SQL for alert counts and reports, used to test the Spark operators."""

from vitalwatch.operators.rules_sql import ALERTS_CTE, FINDINGS_CTE

ALERTS_BY_PATIENT_SQL = ALERTS_CTE + "SELECT patient_id, CAST(count(*) AS BIGINT) AS n_alerts FROM alerts GROUP BY patient_id"

RUN_SUMMARY_SQL = FINDINGS_CTE + """SELECT CAST(count(*) AS BIGINT) AS n_readings,
  CAST(count_if(len(findings) > 0) AS BIGINT) AS n_with_findings,
  CAST(count_if(len(findings) > 0) AS BIGINT) AS n_alerts,
  CAST(count(DISTINCT CASE WHEN len(findings) > 0 THEN {'p': patient_id} END) AS BIGINT) AS n_alerted_patients
FROM f"""

_EXPLODED = FINDINGS_CTE.rstrip() + """,
x AS (
  SELECT seq, patient_id, generate_subscripts(findings, 1) AS pos, unnest(findings) AS fd FROM f
)
"""

FINDINGS_BY_VITAL_SQL = _EXPLODED + """SELECT fd.vital AS vital, fd.severity AS severity, CAST(count(*) AS BIGINT) AS n_findings
FROM x GROUP BY 1, 2"""

ALERT_LEVEL_COUNTS_SQL = ALERTS_CTE + """SELECT level, CAST(count(*) AS BIGINT) AS n_alerts,
  CAST(sum(len(findings)) AS BIGINT) AS n_findings FROM alerts GROUP BY level"""

# One row per alert and snapshot field holding a value (non-null, non-zero, non-empty).
_FIELDS = ALERTS_CTE.rstrip() + """,
fields AS (
  SELECT patient_id, seq, 'heart_rate' AS vital, 0 AS ord FROM alerts WHERE heart_rate IS NOT NULL AND heart_rate <> 0
  UNION ALL SELECT patient_id, seq, 'temperature', 1 FROM alerts WHERE temperature IS NOT NULL AND temperature <> 0
  UNION ALL SELECT patient_id, seq, 'blood_pressure', 2 FROM alerts WHERE blood_pressure IS NOT NULL AND blood_pressure <> ''
  UNION ALL SELECT patient_id, seq, 'oxygen_saturation', 3 FROM alerts WHERE oxygen_saturation IS NOT NULL AND oxygen_saturation <> 0
  UNION ALL SELECT patient_id, seq, 'respiratory_rate', 4 FROM alerts WHERE respiratory_rate IS NOT NULL AND respiratory_rate <> 0
),
counts AS (
  SELECT patient_id, vital, min(ord) AS ord, CAST(count(*) AS BIGINT) AS n, min(seq) AS first_seq FROM fields GROUP BY patient_id, vital
),
highest AS (
  SELECT patient_id, seq, timestamp, level FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY CASE level WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 3
                                 WHEN 'MEDIUM' THEN 2 ELSE 1 END DESC, seq) AS rn
    FROM alerts WHERE level <> 'LOW') WHERE rn = 1
),
ranked AS (
  SELECT c.*, CAST(row_number() OVER (PARTITION BY c.patient_id ORDER BY n DESC, first_seq, ord) AS INTEGER) AS rank
  FROM counts c WHERE EXISTS (SELECT 1 FROM highest h WHERE h.patient_id IS NOT DISTINCT FROM c.patient_id)
)
"""

ISSUE_COUNTS_SQL = _FIELDS + "SELECT patient_id, vital, n FROM counts"

HIGHEST_ALERT_SQL = _FIELDS + "SELECT patient_id, seq, timestamp, level FROM highest"

TOP_ISSUES_SQL = _FIELDS + "SELECT patient_id, rank, vital, n FROM ranked WHERE rank <= 3"

ALERT_REPORT_SQL = _FIELDS + """SELECT a.patient_id,
  CASE WHEN a.patient_id IS NOT NULL THEN string_split(a.patient_id, '-')[-1] END AS short_id,
  a.n_alerts, h.level AS highest_level, h.timestamp AS highest_timestamp,
  CASE WHEN h.level IS NOT NULL THEN coalesce(t.top, []::VARCHAR[]) END AS top_issues
FROM (SELECT patient_id, CAST(count(*) AS BIGINT) AS n_alerts FROM alerts GROUP BY patient_id) a
LEFT JOIN highest h ON h.patient_id IS NOT DISTINCT FROM a.patient_id
LEFT JOIN (SELECT patient_id, list(vital ORDER BY rank) AS top FROM ranked WHERE rank <= 3 GROUP BY patient_id) t
  ON t.patient_id IS NOT DISTINCT FROM a.patient_id"""

_FINDING_COUNTS = _EXPLODED.rstrip() + """,
fc AS (
  SELECT patient_id, fd.vital AS vital, CAST(count(*) AS BIGINT) AS n, min({'seq': seq, 'pos': pos}) AS first
  FROM x GROUP BY patient_id, fd.vital
)
"""

ISSUE_COUNTS_BY_FINDING_SQL = _FINDING_COUNTS + "SELECT patient_id, vital, n FROM fc"

TOP_ISSUES_BY_FINDING_SQL = _FINDING_COUNTS + """SELECT patient_id, rank, vital, n FROM (
  SELECT fc.*, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY n DESC, first.seq, first.pos) AS INTEGER) AS rank
  FROM fc WHERE EXISTS (SELECT 1 FROM f WHERE f.patient_id IS NOT DISTINCT FROM fc.patient_id AND len(f.findings) > 0)
) WHERE rank <= 3"""

RECENT_ALERTS_SQL = ALERTS_CTE + """SELECT patient_id, seq, timestamp, level,
  CAST(count(*) OVER (PARTITION BY patient_id) - rn + 1 AS INTEGER) AS pos
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY seq DESC) AS rn FROM alerts) WHERE rn <= 10"""

RECENT_ALERTS_FOR_PATIENT_SQL = ALERTS_CTE + """SELECT seq, timestamp, level,
  CAST(count(*) OVER () - rn + 1 AS INTEGER) AS pos
FROM (SELECT *, row_number() OVER (ORDER BY seq DESC) AS rn FROM alerts
      WHERE patient_id = (SELECT patient_id FROM readings ORDER BY seq LIMIT 1)) WHERE rn <= 10"""

HISTORY_ORDINAL_SQL = """SELECT seq, patient_id, n, n >= 10 AS scored FROM (
  SELECT seq, patient_id, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY seq) AS BIGINT) AS n FROM readings)"""

FILTER_LOG_LEVEL_SQL = ALERTS_CTE + "SELECT seq, CASE level WHEN 'HIGH' THEN 'ERROR' ELSE 'WARNING' END AS log_level FROM alerts"

# Alerts from recorded clinician findings: highest upper-cased severity, unknown ranks 1.
CLINICIAN_ALERTS_CTE = """
WITH graded AS (
  SELECT *, list_max(list_transform(anomalies, lambda a: coalesce(CASE upper(a.severity) WHEN 'LOW' THEN 1
      WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'CRITICAL' THEN 4 END, 1))) AS rank
  FROM clinician_findings WHERE len(anomalies) > 0
),
leveled AS (
  SELECT *, ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][rank] AS level FROM graded
)
"""

ROUTE_LOG_LEVEL_SQL = CLINICIAN_ALERTS_CTE + """SELECT obs_id, level,
  CASE level WHEN 'LOW' THEN 'INFO' WHEN 'MEDIUM' THEN 'WARNING' WHEN 'HIGH' THEN 'ERROR' ELSE 'CRITICAL' END AS log_level
FROM leveled"""

CLINICIAN_ALERT_JOB_SQL = CLINICIAN_ALERTS_CTE + """SELECT obs_id, patient_id, timestamp, level,
  CASE level WHEN 'LOW' THEN 'INFO' WHEN 'MEDIUM' THEN 'WARNING' WHEN 'HIGH' THEN 'ERROR' ELSE 'CRITICAL' END AS log_level,
  CAST(len(anomalies) AS INTEGER) AS n_findings
FROM leveled"""
