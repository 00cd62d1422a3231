"""Per-satellite time-series reports: gaps, mode changes, runs, episodes, jumps.

All of them look at consecutive readings of one satellite; the bucketed
helpers in ``sequences`` keep a busy satellite spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtrack import contract
from groundtrack.functions.timecols import seconds_between, utc_hour
from groundtrack.operators.sequences import session_start, sessions, trailing_window, with_neighbor

SAT = ["satellite_id"]


def telemetry_gaps(readings: DataFrame, min_gap_seconds: float = 6 * 3600) -> DataFrame:
    """Consecutive readings more than ``min_gap_seconds`` apart: gap_start, gap_end, gap_seconds."""
    paired = with_neighbor(readings.select("satellite_id", "timestamp"), SAT, "timestamp", [])
    gap = seconds_between("prev_timestamp", "timestamp")
    return paired.where(gap > min_gap_seconds).select(
        "satellite_id",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def mode_transitions(readings: DataFrame) -> DataFrame:
    """Readings whose operating mode differs from the satellite's previous reading."""
    paired = with_neighbor(readings.select("satellite_id", "timestamp", "operating_mode"), SAT, "timestamp", ["operating_mode"])
    return paired.where(
        F.col("prev_timestamp").isNotNull() & ~F.col("operating_mode").eqNullSafe(F.col("prev_operating_mode"))
    ).select(
        "satellite_id",
        "timestamp",
        F.col("prev_operating_mode").alias("from_mode"),
        F.col("operating_mode").alias("to_mode"),
        seconds_between("prev_timestamp", "timestamp").alias("seconds_since_previous"),
    )


def mode_dwell_time(readings: DataFrame) -> DataFrame:
    """Seconds each satellite spends per mode, a mode lasting until the next reading."""
    paired = with_neighbor(readings.select("satellite_id", "timestamp", "operating_mode"), SAT, "timestamp", [], "next")
    dwell = F.coalesce(seconds_between("timestamp", "next_timestamp"), F.lit(0.0))
    per_mode = paired.groupBy("satellite_id", "operating_mode").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(dwell).alias("dwell_seconds")
    )
    per_sat = Window.partitionBy("satellite_id")
    total = F.sum("dwell_seconds").over(per_sat)
    return per_mode.select(
        "satellite_id",
        "operating_mode",
        "readings",
        "dwell_seconds",
        F.when(total > 0, F.col("dwell_seconds") / total).alias("dwell_share"),
    )


def rolling_mean(readings: DataFrame, column: str = "battery_voltage", window_seconds: int = 3600) -> DataFrame:
    """Mean and count of ``column`` over each satellite's trailing window (t - length, t]."""
    rolled = trailing_window(
        readings.select("satellite_id", "timestamp", column),
        SAT,
        "timestamp",
        window_seconds,
        {"rolling_mean": F.avg(column), "rolling_count": F.count(F.lit(1))},
    )
    return rolled.select("satellite_id", "timestamp", column, "rolling_mean", "rolling_count")


def anomaly_episodes(anomalies: DataFrame, max_gap_seconds: float = 600) -> DataFrame:
    """Episodes of one satellite's anomalies on one metric, split by quiet periods."""
    by = ["satellite_id", "metric"]
    tagged = sessions(anomalies.select(*by, "timestamp", "value", "direction"), by, "timestamp", max_gap_seconds, name="episode_start")
    return tagged.groupBy(*by, "episode_start").agg(
        F.max("timestamp").alias("episode_end"),
        F.count(F.lit(1)).alias("anomalies"),
        F.when(F.first("direction") == ">", F.max("value")).otherwise(F.min("value")).alias("worst_value"),
    ).select("satellite_id", "metric", "episode_start", "episode_end", "anomalies", "worst_value")


def stuck_sensor_runs(readings: DataFrame, fields: Sequence[str] = contract.NUMERIC_FIELDS, min_run: int = 3) -> DataFrame:
    """Maximal runs of equal consecutive values of one field, at least ``min_run`` long."""
    base = readings.select("satellite_id", "timestamp", *fields)
    paired = with_neighbor(base, SAT, "timestamp", list(fields))
    starts = {f"_start_{f}": F.col("prev_timestamp").isNull() | ~(F.col(f) == F.col(f"prev_{f}")) for f in fields}
    tagged = session_start(paired.select("satellite_id", "timestamp", *fields, "prev_timestamp", *[f"prev_{f}" for f in fields]), SAT, "timestamp", starts)
    entries = [
        F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value"), F.col(f"_start_{f}").alias("run_start"))
        for f in fields
    ]
    long = tagged.select("satellite_id", "timestamp", F.inline(F.array(*entries)))
    runs = long.groupBy("satellite_id", "field", "run_start").agg(
        F.first("value").alias("value"), F.max("timestamp").alias("run_end"), F.count(F.lit(1)).alias("run_length")
    )
    return runs.where(F.col("run_length") >= min_run).select(
        "satellite_id", "field", "value", "run_start", "run_end", "run_length"
    )


def rate_of_change(
    readings: DataFrame,
    steps: dict[str, float] | None = None,
    window_seconds: float = 900,
) -> DataFrame:
    """Readings whose value jumps more than its step from the previous reading within the window."""
    steps = steps or {"battery_voltage": 0.5, "cpu_temperature": 20.0}
    paired = with_neighbor(readings.select("satellite_id", "timestamp", *steps), SAT, "timestamp", list(steps))
    elapsed = seconds_between("prev_timestamp", "timestamp")
    entries = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"prev_{m}").alias("previous_value"),
            F.col(m).alias("value"),
            (F.col(m) - F.col(f"prev_{m}")).alias("delta"),
            F.lit(float(step)).alias("_step"),
        )
        for m, step in steps.items()
    ]
    compared = paired.where(F.col("prev_timestamp").isNotNull() & (elapsed <= window_seconds)).select(
        "satellite_id", "timestamp", elapsed.alias("seconds_since_previous"), F.inline(F.array(*entries))
    )
    return compared.where(F.abs("delta") > F.col("_step")).select(
        "satellite_id", "timestamp", "metric", "previous_value", "value", "delta", "seconds_since_previous"
    )


def contact_passes(lines: DataFrame, max_gap_seconds: float = 600) -> DataFrame:
    """Passes of one satellite over one station, split by gaps in receive time."""
    by = ["station", "satellite_id"]
    tagged = sessions(lines.select(*by, "received_at", "timestamp"), by, "received_at", max_gap_seconds, name="pass_start")
    # Distinct instants per pass: a (pass, instant) pre-aggregate first.
    per_instant = tagged.groupBy(*by, "pass_start", "timestamp").agg(
        F.count(F.lit(1)).alias("_lines"), F.max("received_at").alias("_last")
    )
    return per_instant.groupBy(*by, "pass_start").agg(
        F.max("_last").alias("pass_end"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("readings"),
    ).select("station", "satellite_id", "pass_start", "pass_end", "lines", "readings")


HOURLY_FIELDS = ("battery_voltage", "cpu_temperature", "attitude_error_deg", "signal_strength_db")


def hourly_series(readings: DataFrame, max_carry_hours: int = 6) -> DataFrame:
    """Hourly means per satellite; up to ``max_carry_hours`` silent hours repeat the last known ones.

    Readings are averaged before the series are ordered, so a satellite's
    window holds one row per hour however much it sends.
    """
    hours = readings.groupBy("satellite_id", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(f).alias(f) for f in HOURLY_FIELDS]
    )
    following = F.lead("hour").over(Window.partitionBy("satellite_id").orderBy("hour"))
    silent = (F.unix_seconds(following) - F.unix_seconds("hour")) / 3600 - 1
    carried = F.least(F.coalesce(silent, F.lit(0)), F.lit(max_carry_hours)).cast("int")
    steps = hours.withColumn("carried", carried).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("carried"))))
    return steps.select(
        "satellite_id",
        F.timestamp_seconds(F.unix_seconds("hour") + F.col("step") * 3600).alias("hour"),
        F.when(F.col("step") == 0, F.col("readings")).otherwise(0).alias("readings"),
        *HOURLY_FIELDS,
    )
