"""What the file sinks write, against text and rows written by hand; all readings are made up."""

import glob
from datetime import datetime, timezone
from vitalwatch.operators.alerts import threshold_alerts
from vitalwatch.schema import READINGS_TABLE_SCHEMA
from vitalwatch.sinks.jsonl import append_jsonl, read_archive

ROWS = [
    (1, "ward-é 7", "2026-03-02T10:00:00", 135.0, 36.6, "115/75", 98.0, 16.0, True, "heart_rate"),
    (2, None, "soon", float("nan"), None, 'a "quoted"\nline', 97.5, None, None, None),
    (3, "b", None, 72.5, 37.9, "110/70", 97.0, 15.0, False, None),
]
LOGGED = """\
2026-03-30 01:02:03,045 - PatientAlertSystem - ERROR - [HIGH] Patient ward-é 7 at 2026-03-02T10:00:00
  1. heart_rate above normal: 135.0 > 100
  2. heart_rate critically high: 135.0 != 130

Vital signs:
  Heart rate: 135.0 bpm
  Temperature: 36.6 °C
  Blood pressure: 115/75 mmHg
  Oxygen saturation: 98.0%
  Respiratory rate: 16.0 breaths/min

2026-03-30 01:02:03,045 - PatientAlertSystem - WARNING - [MEDIUM] Patient b at None
  1. temperature above normal: 37.9 > 37.5

Vital signs:
  Heart rate: 72.5 bpm
  Temperature: 37.9 °C
  Blood pressure: 110/70 mmHg
  Oxygen saturation: 97.0%
  Respiratory rate: 15.0 breaths/min

"""


def test_appended_archives_read_back(spark, tmp_path):
    rows, path = spark.createDataFrame(ROWS, READINGS_TABLE_SCHEMA), str(tmp_path / "archive")
    for times in (1, 2):
        before = {name: open(name).read() for name in glob.glob(f"{path}/part-*")}
        append_jsonl(rows, path)
        assert sorted(map(repr, read_archive(spark, path).collect())) == sorted(map(repr, rows.collect() * times))
        assert before == {name: open(name).read() for name in before}
    lines = [line for name in glob.glob(f"{path}/part-*") for line in open(name)]
    assert all(line.count('":') == len(READINGS_TABLE_SCHEMA) for line in lines)
