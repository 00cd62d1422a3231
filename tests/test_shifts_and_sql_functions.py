"""Change points, joint outliers and the functions offered to SQL text."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from groundtrack.functions import sql
from groundtrack.plans import stored


def test_sql_functions_classify_like_enrich(spark, small_dir, odd_dir):
    sql.register(spark)
    for folder in (small_dir, odd_dir):
        enriched = stored.enrich(spark, folder)
        calls = """battery_health(battery_voltage, battery_temperature) = battery_health
            AND thermal_status(cpu_temperature) = thermal_status AND signal_quality(signal_strength_db) = signal_quality
            AND attitude_stable(attitude_error_deg) = attitude_stable"""
        assert enriched.where(f"NOT ({calls})").isEmpty()
        listed = enriched.selectExpr(
            "broken_rules(cpu_temperature, battery_voltage, attitude_error_deg, signal_strength_db) AS metrics"
        ).select(F.explode("metrics").alias("metric"))
        counts = {r.metric: r.anomalies for r in stored.anomaly_counts(spark, folder).collect()}
        assert {r.metric: r["count"] for r in listed.groupBy("metric").count().collect()} == counts


def test_health_matrix_sums_to_all_readings(spark, small_dir):
    matrix = stored.sql_health_matrix(spark, small_dir)
    totals = matrix.agg(F.sum("readings"), F.sum("anomalous_readings")).first()
    anomalous = stored.threshold_anomalies(spark, small_dir).select("satellite_id", "timestamp").distinct().count()
    assert tuple(totals) == (stored.distinct_readings(spark, small_dir).count(), anomalous)
    plan = matrix._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "battery_health(" not in plan
