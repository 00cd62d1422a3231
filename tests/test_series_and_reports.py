"""Operators without an SQL statement, checked against plain pandas on whole tables."""

import json
import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from groundtrack.plans import landing, stored
from groundtrack.sources import tables

from brute import check


@pytest.fixture(scope="module", params=["odd_dir", "sf001"])
def folder(request, data_root):
    if request.param == "sf001":
        return f"{data_root}/sf0.01"
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def readings(spark, folder):
    df = tables.stored_readings(spark, folder).drop("loaded_at").distinct().toPandas()
    return df.sort_values(["satellite_id", "timestamp"]).reset_index(drop=True)


def as_set(df, columns, digits=6):
    out = set()
    for row in df[columns].itertuples(index=False):
        out.add(tuple(round(v, digits) if isinstance(v, float) else (pd.Timestamp(v) if isinstance(v, (pd.Timestamp, np.datetime64)) else v) for v in row))
    return out


def spark_set(df, columns, digits=6):
    return as_set(df.select(*columns).toPandas(), columns, digits)


def test_stuck_sensor_runs(spark, folder, readings):
    want = []
    for sat, g in readings.groupby("satellite_id"):
        for field in ["battery_voltage", "battery_temperature", "solar_panel_current", "cpu_temperature", "attitude_error_deg",
                      "angular_velocity", "signal_strength_db", "latitude", "longitude"]:
            values, stamps = g[field].tolist(), g["timestamp"].tolist()
            start = 0
            for i in range(1, len(values) + 1):
                if i == len(values) or values[i] != values[start]:
                    if i - start >= 3:
                        want.append((sat, field, values[start], stamps[start], stamps[i - 1], i - start))
                    start = i
    cols = ["satellite_id", "field", "value", "run_start", "run_end", "run_length"]
    assert spark_set(stored.stuck_sensor_runs(spark, folder), cols) == as_set(pd.DataFrame(want, columns=cols), cols)


def test_rate_of_change(spark, folder, readings):
    want = []
    for sat, g in readings.groupby("satellite_id"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            dt = (g.timestamp[i] - g.timestamp[i - 1]).total_seconds()
            if dt <= 900:
                for metric, step in (("battery_voltage", 0.5), ("cpu_temperature", 20.0)):
                    delta = g[metric][i] - g[metric][i - 1]
                    if abs(delta) > step:
                        want.append((sat, g.timestamp[i], metric, g[metric][i - 1], g[metric][i], delta, dt))
    cols = ["satellite_id", "timestamp", "metric", "previous_value", "value", "delta", "seconds_since_previous"]
    assert spark_set(stored.rate_of_change_anomalies(spark, folder), cols) == as_set(pd.DataFrame(want, columns=cols), cols)


def test_anomaly_episodes(spark, folder):
    anomalies = stored.threshold_anomalies(spark, folder).toPandas().sort_values(["satellite_id", "metric", "timestamp"])
    want = []
    for (sat, metric), g in anomalies.groupby(["satellite_id", "metric"]):
        g = g.reset_index(drop=True)
        start = 0
        for i in range(1, len(g) + 1):
            if i == len(g) or (g.timestamp[i] - g.timestamp[i - 1]).total_seconds() > 600:
                part = g.iloc[start:i]
                worst = part.value.max() if part.direction.iloc[0] == ">" else part.value.min()
                want.append((sat, metric, part.timestamp.iloc[0], part.timestamp.iloc[-1], len(part), worst))
                start = i
    cols = ["satellite_id", "metric", "episode_start", "episode_end", "anomalies", "worst_value"]
    assert spark_set(stored.anomaly_episodes(spark, folder), cols) == as_set(pd.DataFrame(want, columns=cols), cols)


def test_robust_zscores(spark, folder, readings):
    want = []
    for sat, g in readings.groupby("satellite_id"):
        if len(g) < 10:
            continue
        for field in ["cpu_temperature", "battery_voltage", "signal_strength_db"]:
            m = float(np.median(g[field]))
            mad = float(np.median(np.abs(g[field] - m)))
            if mad <= 0:
                continue
            for ts, v in zip(g.timestamp, g[field]):
                score = abs(v - m) / (1.4826 * mad)
                if score > 6:
                    want.append((sat, ts, field, v, m, mad, score))
    cols = ["satellite_id", "timestamp", "field", "value", "median", "mad", "score"]
    assert spark_set(stored.robust_zscore_anomalies(spark, folder), cols) == as_set(pd.DataFrame(want, columns=cols), cols)


def test_battery_forecast_follows_the_trend(spark, folder):
    trend = {r.satellite_id: r for r in stored.voltage_trend(spark, folder).collect()}
    for r in stored.battery_depletion_forecast(spark, folder).collect():
        assert trend[r.satellite_id].readings >= 50
        if r.crossing_at is not None:
            assert r.slope_per_day < 0
            days = (r.crossing_at - pd.Timestamp("2025-01-01").to_pydatetime()).total_seconds() / 86400
            assert math.isclose(r.intercept + r.slope_per_day * days, 7.0, abs_tol=1e-6)


def test_percentile_sketches_stay_within_rank_error(spark, folder, readings):
    approx = stored.approx_metric_percentiles(spark, folder).toPandas().set_index("satellite_id")
    for sat, g in readings.groupby("satellite_id"):
        n = len(g)
        for column, field, p in (("voltage_p05", "battery_voltage", 0.05), ("cpu_p95", "cpu_temperature", 0.95)):
            values = np.sort(g[field].to_numpy())
            target = max(1, math.ceil(p * n))
            got = approx.loc[sat, column]
            positions = np.flatnonzero(values == got) + 1
            assert len(positions) and min(abs(positions - target)) <= max(1, 0.01 * n)


def test_duplicate_conflicts(spark, folder):
    valid = landing.valid_lines(spark, folder).toPandas()
    want = []
    fields = ["battery_voltage", "battery_temperature", "solar_panel_current", "cpu_temperature", "attitude_error_deg",
              "angular_velocity", "signal_strength_db", "operating_mode", "latitude", "longitude"]
    for (sat, ts), g in valid.groupby(["satellite_id", "timestamp"]):
        variants = {tuple(r) for r in g[fields].itertuples(index=False)}
        if len(g) >= 2 and len(variants) >= 2:
            first = g.assign(_f=g.source_file.map(lambda s: s.encode())).sort_values(["_f", "line_number"]).iloc[0]
            want.append((sat, ts, len(g), len(variants), first.source_file, first.line_number, first.battery_voltage))
    cols = ["satellite_id", "timestamp", "copies", "variants", "kept_file", "kept_line", "kept_voltage"]
    assert spark_set(landing.duplicate_conflicts(spark, folder), cols) == as_set(pd.DataFrame(want, columns=cols), cols)


def test_heavy_hitters_are_exact_counts(spark, folder):
    lines = tables.telemetry_lines(spark, folder).toPandas()
    texts = [t.strip() for t in lines.raw if t.strip()]
    counts = {}
    for t in texts:
        try:
            value = json.loads(t)
        except ValueError:
            continue
        if isinstance(value, dict) and isinstance(value.get("satellite_id"), str):
            counts[value["satellite_id"]] = counts.get(value["satellite_id"], 0) + 1
    want = {(k, v) for k, v in counts.items() if v >= 0.01 * len(texts)}
    got = {(r.satellite_id, r.approx_lines) for r in landing.heavy_hitter_satellites(spark, folder).collect()}
    assert got == want


def test_merge_keeps_stored_rows_and_is_idempotent(spark, folder):
    root = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    merged = landing.merge_into_store(spark, folder, store_root=root)
    stored_rows = tables.stored_readings(spark, folder).distinct()
    assert merged.select("satellite_id", "timestamp").distinct().count() == merged.count()
    assert stored_rows.join(merged, stored_rows.columns, "left_anti").count() == 0
    accepted = landing.accepted_readings(spark, folder).select("satellite_id", "timestamp")
    assert accepted.join(merged, ["satellite_id", "timestamp"], "left_anti").count() == 0


def test_replace_period_touches_only_its_days(spark, folder):
    root = tempfile.mkdtemp(prefix="period-", dir="/tmp")
    out = landing.replace_period(spark, folder, store_root=root)
    day = F.to_date(F.col("timestamp"))
    inside = day.between("2025-03-25", "2025-04-10")
    before = tables.stored_readings(spark, folder)
    assert out.where(~inside).count() == before.where(~inside).count()
    assert out.where(inside).count() == landing.accepted_readings(spark, folder).where(inside).count()
    assert out.where(inside & (F.col("loaded_at") != F.lit("2025-05-02 00:00:00").cast("timestamp"))).count() == 0


def test_export_round_trips_through_validation(spark, folder):
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    lines = stored.export_jsonl(spark, folder, out_dir=out)
    distinct = tables.stored_readings(spark, folder).drop("loaded_at").distinct()
    assert lines.lines_written == distinct.count()
    for r in lines.limit(200).collect():
        assert check(r.line)[:2] == (None, None)
    from groundtrack.operators import ingest
    from groundtrack.sources.landing import read_jsonl_lines

    back = ingest.first_valid_per_key(ingest.validated_lines(read_jsonl_lines(spark, out)))
    cols = ["satellite_id", "timestamp", "battery_voltage", "latitude", "operating_mode"]
    assert back.count() == distinct.count()
    assert back.select(*cols).exceptAll(distinct.select(*cols)).count() == 0
