"""Reports give what plain Python counts over the same rows."""

from collections import Counter, defaultdict
from datetime import datetime

import brute
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from groundtrack import contract
from groundtrack.operators import anomalies, readings
from groundtrack.plans import landing, stored

KEY = ("satellite_id", "timestamp")
COMPARED = [*contract.NUMERIC_FIELDS, "operating_mode"]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(spark, folder):
    """Non-blank landing lines in order, with the plain-Python verdict."""
    found = spark.read.parquet(f"{folder}/telemetry_lines.parquet").select("source_file", "line_number", "station", "raw").collect()
    found = sorted((r for r in found if r.raw is not None and r.raw.strip()), key=lambda r: (r.source_file.encode(), r.line_number))
    return [(r, *brute.check(r.raw.strip())) for r in found]


@pytest.fixture(scope="module")
def stored_rows(spark, folder):
    rows = spark.read.parquet(f"{folder}/stored_readings.parquet").select(*contract.READING_FIELDS).distinct().collect()
    return {(r.satellite_id, r.timestamp): r for r in rows}


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rejection_breakdown(spark, folder, lines):
    rejected = Counter((r.station, field, code) for r, field, code, _ in lines if code)
    of_station = Counter(r.station for r, _, code, _ in lines if code)
    want = [(*key, n, pytest.approx(n / of_station[key[0]])) for key, n in rejected.items()]
    got = landing.rejection_breakdown(spark, folder).select("station", "error_field", "error_code", "rejected", "share")
    assert found(got) == sorted(want, key=lambda row: str((*row[:4], row[4].expected)))


def test_station_quality_daily(spark, folder, lines):
    seen, counts = set(), defaultdict(lambda: [0, 0, 0])
    for r, _, code, parsed in lines:
        total = counts[r.station, datetime.strptime(r.source_file.split("/")[1], "%Y-%m-%d").date()]
        total[0] += 1
        if code:
            total[1] += 1
        else:
            key = tuple(parsed[k] for k in KEY)
            total[2] += key in seen
            seen.add(key)
    got = landing.station_quality_daily(spark, folder).collect()
    assert {(r.station, r.receive_date): [r.received, r.invalid, r.duplicates] for r in got} == counts
    assert all(r.reject_rate == r.invalid / r.received and r.duplicate_rate == r.duplicates / r.received for r in got)


def test_store_conflicts(spark, folder, stored_rows):
    want = []
    for r in landing.accepted_readings(spark, folder).collect():
        held = stored_rows.get((r.satellite_id, r.timestamp))
        differing = sum(r[c] != held[c] for c in COMPARED) if held else 0
        if differing:
            want.append((*(r[k] for k in KEY), held.battery_voltage, r.battery_voltage, held.operating_mode, r.operating_mode, differing))
    assert found(landing.store_conflicts(spark, folder)) == sorted(want, key=str)


def test_fleet_health(spark, folder, stored_rows):
    by_metric = Counter(r.metric for r in stored.threshold_anomalies(spark, folder).collect())
    r = stored.fleet_health(spark, folder).first()
    assert (r.satellites, r.telemetry_rows) == (len({key[0] for key in stored_rows}), len(stored_rows))
    assert (r.anomalies, r.anomalies_by_metric) == (sum(by_metric.values()), dict(by_metric))


def test_fleet_health_of_an_empty_store(spark):
    empty = spark.createDataFrame([], contract.READING_SCHEMA)
    r = readings.fleet_health(readings.fleet_summary(empty), anomalies.threshold_anomalies(empty)).collect()
    assert [tuple(x) for x in r] == [(0, 0, 0, {})]


def test_custom_detector(spark, folder, stored_rows):
    def coldest(df):
        low = df.groupBy("satellite_id").agg(F.min_by("timestamp", "cpu_temperature").alias("timestamp"), F.min("cpu_temperature").alias("value"))
        return low.select(*KEY, F.lit("cpu_temperature").alias("metric"), "value", F.lit(0.0).alias("threshold"), F.lit("<").alias("direction"))

    got = stored.custom_detector(spark, folder, coldest).collect()
    lowest = defaultdict(lambda: 1000.0)
    for (satellite, _), r in stored_rows.items():
        lowest[satellite] = min(lowest[satellite], r.cpu_temperature)
    assert {r.satellite_id: r.value for r in got} == lowest
    with pytest.raises(TypeError, match="detector returned"):
        stored.custom_detector(spark, folder, lambda df: df.select("satellite_id"))
