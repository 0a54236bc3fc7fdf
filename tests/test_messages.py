"""Message bodies hold one JSON object each; what is written parses back. All bodies and readings here are made up."""

import json
import logging
import math
import os

import pytest

from vitalwatch.functions.parsing import blood_pressure_parts
from vitalwatch.operators.rules import check_pulse_pressure, detect_thresholds
from vitalwatch.plans import on_tables as Q
from vitalwatch.schema import READING_FIELDS, READINGS_TABLE_SCHEMA
from vitalwatch.sinks.jsonl import encode_messages
from vitalwatch.sources.tables import read_readings

BODIES = {
    '{"patient_id": "a", "heart_rate": 72.5}': "a",
    ' \n {"patient_id": "a"} \t': "a",
    '{"patient_id": "a", "other": {"x": [1]}}': "a",
    '{"patient_id": "a"}{"patient_id": "b"}': None,
    '{"patient_id": "a"},{"patient_id": "b"}': None,
    '{"patient_id": "a"}]': None,
    '{"patient_id": "a"}}': None,
    '{"patient_id": "a"} x': None,
    '[{"patient_id": "a"}]': None,
    '{"patient_id": "a", "note": 1, "note": 2}': "a",
    '{"patient_id": "b", "patient_id": "a"}': "a",
    '{"patient_id": "a", "note": {"x": 1, "x": "2"}}': "a",
    '{"patient_id": "a", "heart_rate": "72.5"}': None,
    "": None,
}


@pytest.mark.parametrize(
    "text, parts",
    [
        ("1234567890123456789/80", (1234567890123456789, 80)),
        ("0000000000000000000000120/80", (120, 80)),
        ("99999999999999999999/80", (None, None)),
        ("120/99999999999999999999", (None, None)),
        ("120/80\n", (120, 80)),
        ("120/", (None, None)),
    ],
)
def test_pressures_of_many_digits(spark, text, parts):
    df = spark.createDataFrame([(text,)], "t string")
    assert tuple(df.select(*blood_pressure_parts("t")).first()) == parts


def test_findings_interpret_no_comparisons(spark):
    """Functions with a lambda are interpreted with their arguments, which would make each comparison slow."""
    found = detect_thresholds(spark.createDataFrame([], READINGS_TABLE_SCHEMA).repartition(2))
    lookups = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "transform(" in line]
    assert lookups and not any("CASE WHEN" in line for line in lookups)


def test_pulse_pressure_beyond_64_bits(spark):
    row = (1, "a", None, None, None, "9000000000000000000/-9000000000000000000", None, None, None, None)
    finding = check_pulse_pressure(spark.createDataFrame([row], READINGS_TABLE_SCHEMA)).first()
    assert 18e18 in list(finding.asDict(True).values()) or "1.8E19" in str(finding) or "1.8e+19" in str(finding)


def test_encoded_readings_parse_back(spark):
    odd = read_readings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).dropDuplicates(["seq"])
    sent = {r.seq: json.loads(r.value) for r in encode_messages(odd).collect()}
    same = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
    for row in odd.collect():
        assert all(same(row[f], sent[row.seq][f]) for f in READING_FIELDS), row


def test_reports_log_their_totals(spark, sf_small, caplog):
    with caplog.at_level(logging.INFO, logger="vitalwatch.plans.on_tables"):
        Q.finding_report(spark, sf_small)
    readings = read_readings(spark, sf_small).count()
    assert caplog.messages[0].startswith(f"{readings} readings, ")
