"""Threshold anomaly detection and pluggable detectors.

A detector is any ``DataFrame -> DataFrame`` callable that returns rows of the
anomaly shape. Threshold rules are evaluated in one pass: each reading emits
an array of one struct per rule, ``inline`` expands it and a filter keeps the
violations, all inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtrack import contract
from groundtrack.contract import Rule

Detector = Callable[[DataFrame], DataFrame]


def _violates(value: Column, direction: str, threshold: float) -> Column:
    return value > F.lit(threshold) if direction == ">" else value < F.lit(threshold)


def breaks_any(rules: Iterable[Rule] = contract.DEFAULT_RULES) -> Column:
    """Whether a reading violates at least one of the rules; a missing value violates none."""
    broken = [F.coalesce(_violates(F.col(r.metric), r.direction, r.threshold), F.lit(False)) for r in rules]
    return reduce(or_, broken, F.lit(False))


def threshold_anomalies(
    readings: DataFrame,
    rules: Iterable[Rule] = contract.DEFAULT_RULES,
    keep: Iterable[str] = ("satellite_id", "timestamp"),
) -> DataFrame:
    """One row per reading and violated rule: the ``keep`` columns, metric, value, threshold, direction."""
    rules = tuple(rules)
    entries = [
        F.struct(
            F.lit(r.metric).alias("metric"),
            F.col(r.metric).cast("double").alias("value"),
            F.lit(float(r.threshold)).alias("threshold"),
            F.lit(r.direction).alias("direction"),
            F.coalesce(_violates(F.col(r.metric), r.direction, r.threshold), F.lit(False)).alias("_hit"),
        )
        for r in rules
    ]
    if not entries:
        return readings.sparkSession.createDataFrame([], contract.ANOMALY_SCHEMA)
    return (
        readings.select(*keep, F.inline(F.array(*entries)))
        .where(F.col("_hit"))
        .drop("_hit")
    )


def profile_rules(profiles: DataFrame) -> DataFrame:
    """The distinct rules of a detector profile table, typed."""
    return profiles.select(
        "profile",
        F.col("rule_order").cast("int").alias("rule_order"),
        "metric",
        "direction",
        F.col("threshold").cast("double").alias("threshold"),
    ).distinct()


def profile_limits(rules: DataFrame) -> DataFrame:
    """Per (profile, metric) the limits a value must cross to break any of its rules: ``above``, ``below``."""
    return rules.groupBy("profile", "metric").agg(
        F.min(F.when(F.col("direction") == ">", F.col("threshold"))).alias("above"),
        F.max(F.when(F.col("direction") == "<", F.col("threshold"))).alias("below"),
    )


def measurements(readings: DataFrame, keep: Iterable[str] = ("satellite_id", "timestamp")) -> DataFrame:
    """One row per reading and numeric field it has: the ``keep`` columns, ``metric`` and ``value``."""
    fields = [f for f in contract.NUMERIC_FIELDS if f in readings.columns]
    entries = [F.struct(F.lit(f).alias("metric"), F.col(f).cast("double").alias("value")) for f in fields]
    return readings.select(*keep, F.inline(F.array(*entries)))


def past_limits(readings: DataFrame, limits: DataFrame, keep: Iterable[str] = ("satellite_id", "timestamp")) -> DataFrame:
    """One row per reading, profile and metric whose value breaks at least one rule of the profile."""
    broken = (F.col("value") > F.col("above")) | (F.col("value") < F.col("below"))
    return measurements(readings, keep).join(limits, "metric").where(broken).select("profile", "metric", *keep)


def anomalies_by_profile(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (profile, rule_order, reading) violating that rule.

    Values meet the rules of their metric in a join. Spark sends a small rule
    table to every task, so the readings stay where they are, and shuffles a
    large one.
    """
    above = (F.col("direction") == ">") & (F.col("value") > F.col("threshold"))
    below = (F.col("direction") == "<") & (F.col("value") < F.col("threshold"))
    return measurements(readings).join(rules, "metric").where(above | below).select(
        "profile", "rule_order", "satellite_id", "timestamp", "metric", "value", "threshold", "direction"
    )


def run_detector(readings: DataFrame, detector: Detector) -> DataFrame:
    """Apply a caller-supplied detector and check it returns the anomaly shape."""
    result = readings.transform(detector)
    expected = [(f.name, f.dataType) for f in contract.ANOMALY_SCHEMA.fields]
    actual = [(f.name, f.dataType) for f in result.schema.fields]
    if actual != expected:
        raise TypeError(f"detector returned {result.schema.simpleString()}, expected {contract.ANOMALY_SCHEMA.simpleString()}")
    return result

