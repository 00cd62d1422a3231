"""Landing-feed reports checked against plain pandas over the whole odd and sf0.01 tables."""

import math

import numpy as np
import pandas as pd
import pytest

from groundtrack.plans import landing


@pytest.fixture(scope="module", params=["odd_dir", "sf001"])
def folder(request, data_root):
    if request.param == "sf001":
        return f"{data_root}/sf0.01"
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def valid(spark, folder):
    df = landing.valid_lines(spark, folder).select(
        "source_file", "line_number", "station", "received_at", "satellite_id", "timestamp"
    ).toPandas()
    df["delay"] = (df.received_at - df.timestamp).dt.total_seconds()
    df["receive_day"] = df.received_at.dt.date
    df["path_day"] = pd.to_datetime(df.source_file.str.extract(r"(\d{4}-\d{2}-\d{2})")[0]).dt.date
    return df


def nearest(values, p):
    values = np.sort(values)
    return values[max(1, math.ceil(p * len(values))) - 1]


def test_station_latency_percentiles(spark, folder, valid):
    got = {(r.station, r.receive_date): r for r in landing.station_latency_percentiles(spark, folder).collect()}
    rows = valid.dropna(subset=["received_at"])
    groups = rows.groupby(["station", "receive_day"])
    assert len(got) == groups.ngroups
    for (station, day), g in groups:
        r = got[(station, day)]
        assert r.lines == len(g)
        assert math.isclose(r.p50_delay, nearest(g.delay, 0.5), abs_tol=1e-6)
        assert math.isclose(r.p95_delay, nearest(g.delay, 0.95), abs_tol=1e-6)
        assert math.isclose(r.max_delay, g.delay.max(), abs_tol=1e-6)


def test_late_arrivals(spark, folder, valid):
    rows = valid.dropna(subset=["received_at"])
    want = {}
    for (station, day), g in rows.groupby(["station", "receive_day"]):
        want[(station, day)] = (len(g), int((g.delay > 3600).sum()), int((g.delay > 86400).sum()))
    got = {(r.station, r.receive_date): (r.valid_lines, r.late_lines, r.very_late_lines) for r in landing.late_arrivals(spark, folder).collect()}
    assert got == want


def test_approx_latency_quantiles_rank_error(spark, folder, valid):
    rows = valid.dropna(subset=["received_at"])
    for r in landing.approx_latency_quantiles(spark, folder).collect():
        values = np.sort(rows[rows.station == r.station].delay.to_numpy())
        n = len(values)
        assert r.lines == n
        for p, got in ((0.5, r.q50), (0.95, r.q95), (0.99, r.q99)):
            positions = np.flatnonzero(np.isclose(values, got, atol=1e-6)) + 1
            assert len(positions) and min(abs(positions - math.ceil(p * n))) <= 0.01 * n + 1


def test_approx_distinct_estimates(spark, folder, valid):
    for r in landing.approx_distinct_keys(spark, folder).collect():
        g = valid[valid.path_day == r.receive_date]
        exact = g[["satellite_id", "timestamp"]].drop_duplicates().shape[0]
        assert r.valid_lines == len(g)
        assert abs(r.approx_keys - exact) <= (2 if exact < 60 else 0.03 * exact)
    for r in landing.approx_distinct_satellites_daily(spark, folder).collect():
        g = valid[(valid.path_day == r.receive_date) & (valid.station == r.station)]
        exact = g.satellite_id.nunique()
        assert r.valid_lines == len(g)
        assert abs(r.approx_satellites - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_contact_passes(spark, folder, valid):
    rows = valid.dropna(subset=["received_at"]).sort_values(["station", "satellite_id", "received_at"])
    want = set()
    for (station, sat), g in rows.groupby(["station", "satellite_id"]):
        times, stamps = g.received_at.tolist(), g.timestamp.tolist()
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or (times[i] - times[i - 1]).total_seconds() > 600:
                want.add((station, sat, times[start], times[i - 1], i - start, len(set(stamps[start:i]))))
                start = i
    got = {(r.station, r.satellite_id, pd.Timestamp(r.pass_start), pd.Timestamp(r.pass_end), r.lines, r.readings)
           for r in landing.contact_passes(spark, folder).collect()}
    assert got == want
