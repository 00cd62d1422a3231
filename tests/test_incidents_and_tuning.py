"""Tuned thresholds, the landing feed's fields and generated feeds, against plain-Python versions."""

import json
import random
from collections import defaultdict
from datetime import datetime, timezone

import duckdb
import pytest

from groundtrack.operators import ingest, landing_reports, tuning
from groundtrack.plans import generation, landing
from groundtrack.sources.landing import WHITE_SPACE, line_scan


def f1(judged, rules):
    flagged = [any(r[m] > t if d == ">" else r[m] < t for m, d, t in rules) for r in judged]
    incidents = sum(r["is_incident"] for r in judged)
    hits = sum(f and r["is_incident"] for f, r in zip(flagged, judged))
    return 2 * hits / (sum(flagged) + incidents) if sum(flagged) + incidents else 0.0


def tuned_by_trying(judged, rules):
    """Made-up rules (metric, direction, threshold) tuned one at a time, trying every value."""
    rules, before = list(rules), None
    while rules != before:
        before = list(rules)
        for i, (metric, direction, now) in enumerate(rules):
            sign = 1 if direction == ">" else -1
            tries = {now, *(r[metric] for r in judged)}
            rules[i] = max(((metric, direction, t) for t in tries), key=lambda x: (f1(judged, rules[:i] + [x] + rules[i + 1 :]), sign * x[2]))
    return rules


def test_thresholds_match_trying_every_value(spark):
    draw = random.Random(5)
    judged = []
    for _ in range(150):
        bad = draw.random() < 0.3
        judged.append(
            {
                "is_incident": bad if draw.random() < 0.9 else not bad,
                "cpu_temperature": float(round(draw.gauss(80 if bad else 60, 12))),
                "battery_voltage": round(draw.gauss(7.2 if bad else 7.8, 0.4), 1),
            }
        )
    profiles = {
        "both": [("cpu_temperature", ">", 85.0), ("battery_voltage", "<", 7.1)],
        "hot": [("cpu_temperature", ">", 200.0)],
        "twice": [("cpu_temperature", ">", 85.0), ("cpu_temperature", "<", 0.0), ("battery_voltage", "<", 7.0)],
    }
    rules = spark.createDataFrame(
        [(p, i, *rule) for p, rules in profiles.items() for i, rule in enumerate(rules)],
        "profile string, rule_order int, metric string, direction string, threshold double",
    )
    got = tuning.tune_profiles(spark.createDataFrame(judged), rules).collect()
    for name, given in profiles.items():
        want = tuned_by_trying(judged, given)
        rows = sorted((r for r in got if r.profile == name), key=lambda r: r.rule_order)
        assert [(r.metric, r.direction, r.tuned_threshold) for r in rows] == want
        assert {r.f1 for r in rows} == {f1(judged, given)} and {r.tuned_f1 for r in rows} == {f1(judged, want)}
    nothing = tuning.tune_profiles(spark.createDataFrame(judged).limit(0), rules).collect()
    assert all(r.threshold == r.tuned_threshold and r.f1 == r.tuned_f1 == 0 for r in nothing)


TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def fields_by_reading(lines):
    found = defaultdict(list)
    for raw, station, received in lines:
        try:
            document = json.loads((raw or "").strip(WHITE_SPACE))
        except ValueError:
            continue
        if isinstance(document, dict):
            for key, value in document.items():
                found[key, TYPES[type(value)]].append((station, received))
    return {
        key: (
            len(rows),
            len({s for s, _ in rows if s is not None}),
            min((t for _, t in rows if t is not None), default=None),
            max((t for _, t in rows if t is not None), default=None),
        )
        for key, rows in found.items()
    }


def as_fields(df):
    return {(r[0], r[1]): tuple(r)[2:] for r in df.collect()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_landing_fields_match_reading_every_line(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = duckdb.sql(f"SELECT raw, station, received_at::TIMESTAMP FROM (SELECT raw, station, received_at AT TIME ZONE 'UTC' AS received_at FROM '{folder}/telemetry_lines.parquet')")
    assert as_fields(landing.landing_fields(spark, folder)) == fields_by_reading(rows.fetchall())


def test_fields_of_made_up_lines(spark):
    lines = [
        r'{"a": 1, "a": "x", "bA": [NaN], "": {}, "n": -Infinity}',
        r'{"x:NaN,": null, "A": true, "s": "say \": NaN, \""}',
        '{"a": 1} {"a": 2}', "[1]", "", "NaN", '{"a": 1NaN}',
    ]
    rows = [("f", i, "ALPHA" if i else None, None, raw) for i, raw in enumerate(lines)]
    df = spark.createDataFrame(rows, "source_file string, line_number long, station string, received_at timestamp, raw string")
    want = fields_by_reading([(r[4], r[2], r[3]) for r in rows])
    assert ("x:NaN,", "null") in want
    assert as_fields(landing_reports.landing_fields(line_scan(df))) == want
    # A quarantined line names its unknown field as written, also one that holds a bare word.
    reading = {
        "satellite_id": "SAT-001", "timestamp": "2025-01-01T00:00:00Z", "operating_mode": "SAFE", "x:NaN,": 1,
        **dict.fromkeys(["battery_voltage", "battery_temperature", "solar_panel_current", "cpu_temperature"], 1),
        **dict.fromkeys(["attitude_error_deg", "angular_velocity", "signal_strength_db", "latitude", "longitude"], 0),
    }
    one = df.limit(1).selectExpr("source_file", "line_number", "station", "received_at").crossJoin(spark.createDataFrame([(json.dumps(reading),)], "raw string"))
    assert ingest.validated_lines(one, datetime(2025, 5, 1, tzinfo=timezone.utc)).first().error_field == "x:NaN,"


def test_generated_feeds_are_counted_as_ingested(spark, tmp_path):
    requests = [(1, 3, 4000, 7, 0.0, 0.0, 0.0), (2, 3, 4000, 7, 0.2, 0.1, 0.1), (3, 2, 0, 1, None, None, None), (4, 0, 5, 1, None, None, None)]
    schema = "request_id long, satellites int, records long, seed long, anomaly_probability double, invalid_probability double, duplicate_probability double"
    table = spark.createDataFrame(requests, schema).selectExpr("request_id", "timestamp'2025-01-01' AS requested_at", "* EXCEPT (request_id)")
    table.write.parquet(f"{tmp_path}/generation_requests.parquet")
    got = {r.request_id: r for r in generation.generate_then_ingest(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert {k: tuple(got[k])[1:] for k in (1, 3)} == {1: (4000, 4000, 0, 0, 0), 3: (0, 0, 0, 0, 0)} and set(got) == {1, 2, 3}
    r = got[2]
    assert r.received == 4000 == r.valid + r.invalid + r.duplicates
    for count, expected in ((r.invalid, 400), (r.duplicates, 0.1 * (4000 - r.invalid)), (r.anomalies, 0.2 * r.valid)):
        assert abs(count - expected) <= 5 * expected**0.5 + 5
    kept = spark.read.parquet(f"{tmp_path}/out/stored_readings")
    assert {row.request_id: row["count"] for row in kept.groupBy("request_id").count().collect()} == {1: 4000, 2: r.valid}
