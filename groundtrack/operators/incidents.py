"""Incidents built from anomalies and operator verdicts: the case list and what came before a verdict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtrack.operators.anomalies import breaks_any
from groundtrack.operators.labels import KEY
from groundtrack.operators.sequences import sessions

MICROS_PER_DAY = 86_400_000_000


def incident_cases(anomalies: DataFrame, resolved: DataFrame, max_gap_seconds: float = 3600) -> DataFrame:
    """A satellite's anomalous readings, grouped into cases by quiet periods longer than ``max_gap_seconds``.

    A case is confirmed by any incident verdict on its readings, dismissed once
    all of them were judged harmless, and open until then.
    """
    readings = anomalies.groupBy(*KEY).agg(F.collect_set("metric").alias("broken"))
    tagged = sessions(readings, ["satellite_id"], "timestamp", max_gap_seconds, name="case_start")
    judged = tagged.join(resolved.select(*KEY, "is_incident"), KEY, "left")
    confirmed = F.coalesce(F.bool_or("is_incident"), F.lit(False))
    return judged.groupBy("satellite_id", "case_start").agg(
        F.max("timestamp").alias("case_end"),
        F.count(F.lit(1)).alias("readings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("broken")))).alias("metrics"),
        F.count("is_incident").alias("reviewed"),
        F.when(confirmed, "confirmed").when(F.count("is_incident") < F.count(F.lit(1)), "open").otherwise("dismissed").alias("status"),
    )


# How the readings of a stretch of time are summed up, and how two stretches are put together.
_SUMMARY = {
    "readings": (F.count, F.sum, "at"),
    "anomalous_readings": (F.sum, F.sum, "anomalous"),
    "voltages": (F.count, F.sum, "battery_voltage"),
    "voltage_sum": (F.sum, F.sum, "battery_voltage"),
    "max_cpu_temperature": (F.max, F.max, "cpu_temperature"),
    "max_attitude_error_deg": (F.max, F.max, "attitude_error_deg"),
    "min_signal_strength_db": (F.min, F.min, "signal_strength_db"),
    "latest": (F.max, F.max, "at"),
}


def _day(micros: str) -> Column:
    return F.floor(F.col(micros) / F.lit(MICROS_PER_DAY))


def incident_lead_up(resolved: DataFrame, readings: DataFrame, days: int = 7) -> DataFrame:
    """Per verdict, what its satellite reported in the ``days`` before the reviewed reading.

    That time is the end of its first day, the whole days after it and the
    start of the verdict's own day. The two ends come from running summaries of
    one satellite's day, the rest from a table of daily summaries, so no reading
    is copied per verdict and no task holds more than a satellite's day.
    """
    if days < 1:
        raise ValueError("the time before a verdict is at least one day")
    values = ["battery_voltage", "cpu_temperature", "attitude_error_deg", "signal_strength_db"]
    reported = readings.select(
        "satellite_id", F.unix_micros("timestamp").alias("at"), *values, breaks_any().cast("long").alias("anomalous")
    ).withColumn("day", _day("at"))
    verdicts = resolved.select("satellite_id", F.unix_micros("timestamp").alias("judged_at"), "is_incident")

    bounds = F.inline(
        F.array(
            F.struct(F.col("judged_at").alias("place"), F.lit(True).alias("is_end")),
            F.struct((F.col("judged_at") - days * MICROS_PER_DAY).alias("place"), F.lit(False).alias("is_end")),
        )
    )
    probes = verdicts.select("satellite_id", "judged_at", bounds).withColumn("day", _day("place"))
    events = reported.withColumn("place", F.col("at")).unionByName(probes, allowMissingColumns=True)
    one_day = Window.partitionBy("satellite_id", "day")
    before = one_day.orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    since = one_day.orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, 0)
    ends = events.select(
        "satellite_id",
        "judged_at",
        *[F.when(F.col("is_end"), add(c).over(before)).otherwise(add(c).over(since)).alias(n) for n, (add, _, c) in _SUMMARY.items()],
    ).where(F.col("judged_at").isNotNull())

    parts = ends
    if days > 1:
        daily = reported.groupBy("satellite_id", "day").agg(*[add(c).alias(n) for n, (add, _, c) in _SUMMARY.items()])
        between = F.explode(F.sequence(_day("judged_at") - (days - 1), _day("judged_at") - 1)).alias("day")
        whole_days = verdicts.select("satellite_id", "judged_at", between).join(daily, ["satellite_id", "day"])
        parts = parts.unionByName(whole_days.drop("day"))
    merged = parts.groupBy("satellite_id", "judged_at").agg(*[merge(n).alias(n) for n, (_, merge, _) in _SUMMARY.items()])
    return verdicts.join(merged, ["satellite_id", "judged_at"], "left").select(
        "satellite_id",
        F.timestamp_micros("judged_at").alias("timestamp"),
        "is_incident",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("anomalous_readings", F.lit(0)).alias("anomalous_readings"),
        F.when(F.col("voltages") > 0, F.col("voltage_sum") / F.col("voltages")).alias("mean_battery_voltage"),
        "max_cpu_temperature",
        "max_attitude_error_deg",
        "min_signal_strength_db",
        ((F.col("judged_at") - F.col("latest")) / F.lit(1e6)).alias("seconds_since_previous"),
    )
