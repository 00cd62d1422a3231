"""Instants in every ISO 8601 precision, and windows longer than a day."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from groundtrack.operators.sequences import trailing_window
from groundtrack.operators.validation import _timestamp


@pytest.mark.parametrize(
    ("text", "micros"), [("2025-02-12T10:15Z", 0), ("2025-02-12T15:45+05:30", 0), ("2025-02-12T10:15:00.1234567Z", 123456)]
)
def test_instants_of_any_precision(spark, text, micros):
    value = F.parse_json(F.lit(f'"{text}"'))
    got = spark.range(1).select(F.unix_micros(_timestamp(value, F.lit("STRING"))[0])).first()[0]
    assert got == int(datetime(2025, 2, 12, 10, 15, tzinfo=timezone.utc).timestamp()) * 1_000_000 + micros


def test_window_over_several_days(spark):
    rows = [("a", datetime(2025, 1, 1, 12) + timedelta(days=i)) for i in range(5)]
    df = spark.createDataFrame(rows, "id string, at timestamp")
    got = trailing_window(df, ["id"], "at", 3 * 86_400, {"n": F.count("*")}).orderBy("at").collect()
    assert [r.n for r in got] == [1, 2, 3, 3, 3]
