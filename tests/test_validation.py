"""Line validation: hand-made lines for each error code, and a full cross-check
of the landing tables against a plain-Python statement of the contract."""

import json
import math
from datetime import datetime, timezone

import pytest

from groundtrack import session
from groundtrack.contract import NUMERIC_BOUNDS
from groundtrack.operators.ingest import validated_lines
from groundtrack.sources import tables

from brute import check

# A made-up reading a quarter of the way up every allowed range.
BASE = {
    "satellite_id": "SAT-317",
    "timestamp": "2025-02-12T00:00:00+00:00",
    "operating_mode": "CHARGING",
    **{name: low + (high - low) / 4 for name, (low, high) in NUMERIC_BOUNDS.items()},
}


def line(**changes):
    record = dict(BASE)
    for key, value in changes.items():
        if value is ...:
            record.pop(key)
        else:
            record[key] = value
    return json.dumps(record)


# A key written twice keeps its last value.
LATITUDE_TWICE = line()[:-1] + ', "latitude": 1.0}'

CASES = [
    (line(), None, None),
    *[(line(**{name: bound}), None, None) for name, bounds in NUMERIC_BOUNDS.items() for bound in bounds],
    *[(line(**{name: math.nextafter(low, -math.inf)}), name, "range") for name, (low, _) in NUMERIC_BOUNDS.items()],
    *[(line(**{name: math.nextafter(high, math.inf)}), name, "range") for name, (_, high) in NUMERIC_BOUNDS.items()],
    (line(operating_mode="nominal"), "operating_mode", "enum"),
    (line(operating_mode=3), "operating_mode", "type"),
    (line(satellite_id="SAT-31"), "satellite_id", "pattern"),
    (line(satellite_id="SAT-042\n"), "satellite_id", "pattern"),
    (line(satellite_id=" SAT-042"), "satellite_id", "pattern"),
    (line(satellite_id="SAT-０４２"), None, None),
    (line(satellite_id=None), "satellite_id", "type"),
    (line(timestamp="2999-01-01T00:00:00Z"), "timestamp", "future_timestamp"),
    (line(timestamp="2025-02-12T00:00:00"), "timestamp", "naive_timestamp"),
    (line(timestamp="2025-02-12"), "timestamp", "naive_timestamp"),
    (line(timestamp=1739318400), None, None),
    (line(timestamp="yesterday"), "timestamp", "type"),
    (line(battery_voltage=...), "battery_voltage", "missing"),
    (line(battery_voltage="7.812"), None, None),
    (line(battery_voltage="not-a-number"), "battery_voltage", "type"),
    (line(battery_voltage=""), "battery_voltage", "type"),
    (line(battery_voltage=[7.8]), "battery_voltage", "type"),
    (line(battery_voltage={}), "battery_voltage", "type"),
    (line(battery_voltage=True), "battery_voltage", "type"),
    (line(battery_voltage=0), None, None),
    (line(battery_voltage=20), None, None),
    (line(debug=1), "debug", "extra_field"),
    (line(debug=1, latitude=200.0), "latitude", "range"),
    (line()[:-1], None, "malformed_json"),
    (line() + " x", None, "malformed_json"),
    (line() + "}", None, "malformed_json"),
    ("[1]", None, "not_object"),
    ("null", None, "not_object"),
    ("42", None, "not_object"),
    (line(battery_voltage=math.nan), "battery_voltage", "range"),
    (line(battery_voltage=-math.inf), "battery_voltage", "range"),
    (LATITUDE_TWICE, None, None),
    ("{'satellite_id': 'SAT-001'}", None, "malformed_json"),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    session.configure(spark)
    rows = [("made-up/file.jsonl", i + 1, text) for i, (text, _, _) in enumerate(CASES)]
    # Four blank or white-space-only lines that must give no row.
    rows += [("made-up/file.jsonl", 100, ""), ("made-up/file.jsonl", 101, " \t\r"), ("made-up/file.jsonl", 102, "　")]
    df = spark.createDataFrame(rows, "source_file string, line_number long, raw string")
    out = validated_lines(df, datetime(2025, 5, 1, tzinfo=timezone.utc)).orderBy("line_number").collect()
    return out


def test_blank_lines_are_not_received(verdicts):
    assert [r.line_number for r in verdicts] == list(range(1, len(CASES) + 1))


@pytest.mark.parametrize("index", range(len(CASES)))
def test_first_error(verdicts, index):
    text, field, code = CASES[index]
    row = verdicts[index]
    assert (row.error_field, row.error_code) == (field, code), text
    assert row.valid == (code is None)
    assert check(text)[:2] == (field, code)


def test_values_are_typed(verdicts):
    row = verdicts[0]
    assert row.timestamp == datetime(2025, 2, 12)
    assert row.battery_voltage == BASE["battery_voltage"] and row.operating_mode == "CHARGING"
    assert verdicts[CASES.index((line(battery_voltage="7.812"), None, None))].battery_voltage == 7.812
    assert verdicts[CASES.index((LATITUDE_TWICE, None, None))].latitude == 1.0


def test_offsets_give_the_same_instant(spark):
    session.configure(spark)
    texts = [line(timestamp="2025-02-12T02:00:00+02:00"), line(timestamp="2025-02-12T00:00:00Z")]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "source_file string, line_number long, raw string")
    stamps = {r.timestamp for r in validated_lines(df).collect()}
    assert stamps == {datetime(2025, 2, 12)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_landing_table_matches_plain_python(spark, request, folder):
    session.configure(spark)
    lines = tables.telemetry_lines(spark, request.getfixturevalue(folder))
    rows = validated_lines(lines, datetime(2025, 5, 1, tzinfo=timezone.utc)).collect()
    assert rows
    for r in rows:
        field, code, parsed = check(r.text)
        assert (r.error_field, r.error_code) == (field, code), r.text
        if parsed is not None:
            assert r.satellite_id == parsed["satellite_id"]
            assert r.timestamp.replace(tzinfo=timezone.utc) == parsed["timestamp"].astimezone(timezone.utc)
            assert r.battery_voltage == parsed["battery_voltage"]
            assert r.longitude == parsed["longitude"]
