"""Each job with an SQL statement of its result returns the same rows as DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from groundtrack.plans import stored

TABLES = ["stored_readings", "telemetry_lines", "incident_labels", "detector_profiles", "generation_requests"]

# Means rounded to 3 decimals may round an exact half either way.
ROUNDED = {"fleet_summary": 2, "satellite_summary": 2}


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_change_points_match_sql_statement(spark, folder, duck):
    want = sorted(duck.sql(stored.CHANGE_POINTS_SQL).fetchall())
    got = sorted(tuple(r) for r in stored.change_points(spark, folder).collect())
    assert [tuple(map(_norm, r[:4])) for r in got] == [tuple(map(_norm, r[:4])) for r in want]
    assert [x for r in got for x in r[4:]] == pytest.approx([x for r in want for x in r[4:]])
