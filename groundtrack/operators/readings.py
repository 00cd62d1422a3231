"""Reports over the stored readings table.

Stored rows may repeat exactly (retried loads); every report starts from
``distinct_readings``, a hash aggregate on all columns with map-side combine.
Per-reading anomaly flags are computed inline from the rules, so reports
that count anomalous readings need no join back to the anomaly rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtrack import contract
from groundtrack.contract import Rule
from groundtrack.functions import health
from groundtrack.functions.timecols import instant_literal, seconds_between, utc_date


def distinct_readings(stored: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct stored reading.

    Copies of a reading are identical rows, so the distinct may run over the
    key and just the ``columns`` a report needs; the scan then reads only
    those columns.
    """
    if columns is None:
        wanted = list(contract.READING_FIELDS)
    else:
        wanted = list(dict.fromkeys(["satellite_id", "timestamp", *columns]))
    return stored.select(*wanted).distinct()


def rule_hits(rules: Iterable[Rule] = contract.DEFAULT_RULES) -> list[tuple[Rule, Column]]:
    """(rule, 0/1 column) for each rule: 1 when the reading violates it."""
    out = []
    for r in rules:
        hit = F.col(r.metric) > F.lit(r.threshold) if r.direction == ">" else F.col(r.metric) < F.lit(r.threshold)
        out.append((r, F.coalesce(hit, F.lit(False)).cast("int")))
    return out


def with_anomaly_flags(readings: DataFrame, rules: Iterable[Rule] = contract.DEFAULT_RULES) -> DataFrame:
    """Add ``anomaly_rows`` (rules violated) and ``anomalous`` (at least one)."""
    hits = [h for _, h in rule_hits(rules)]
    count = sum(hits[1:], hits[0]) if hits else F.lit(0)
    return readings.withColumn("anomaly_rows", count).withColumn("anomalous", F.col("anomaly_rows") > 0)


def enrich(readings: DataFrame) -> DataFrame:
    """The twelve fields plus battery_health, thermal_status, signal_quality, attitude_stable."""
    return readings.select(
        *contract.READING_FIELDS,
        health.battery_health().alias("battery_health"),
        health.thermal_status().alias("thermal_status"),
        health.signal_quality().alias("signal_quality"),
        health.attitude_stable().alias("attitude_stable"),
    )


def fleet_summary(readings: DataFrame) -> DataFrame:
    """Per satellite: readings, mean voltage (3 decimals), peak CPU, degraded-signal readings."""
    return (
        readings.groupBy("satellite_id")
        .agg(
            F.count(F.lit(1)).alias("telemetry_count"),
            round3(F.avg("battery_voltage")).alias("avg_battery_voltage"),
            F.max("cpu_temperature").alias("max_cpu_temperature"),
            F.count_if(F.col("signal_strength_db") < -105.0).alias("degraded_signal_count"),
        )
        .orderBy("satellite_id")
    )


def round3(value: Column) -> Column:
    """Round to 3 decimals through the scaled double, so halves follow their binary value."""
    return F.round(value * 1000) / 1000


def only_satellite(readings: DataFrame, satellite: str | None) -> DataFrame:
    """Restrict to one exact id; an absent or empty id keeps every satellite."""
    if not satellite:
        return readings
    return readings.where(F.col("satellite_id") == F.lit(satellite))


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Anomaly rows per metric, sorted by metric."""
    return anomalies.groupBy("metric").agg(F.count(F.lit(1)).alias("anomalies")).orderBy("metric")


def fleet_health(summary: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One row: satellites, telemetry_rows, anomalies and anomalies_by_metric; zeros when empty.

    The anomaly figures are scalar subqueries over the per-metric counts, so
    the two one-row aggregates meet without a join.
    """
    per_metric = anomalies.groupBy("metric").agg(F.count(F.lit(1)).alias("n"))
    total = per_metric.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    by_metric = per_metric.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric", "n"))))).scalar()
    return summary.agg(
        F.count(F.lit(1)).alias("satellites"),
        F.coalesce(F.sum("telemetry_count"), F.lit(0)).cast("bigint").alias("telemetry_rows"),
    ).select(
        "satellites",
        "telemetry_rows",
        total.alias("anomalies"),
        F.coalesce(by_metric, F.create_map().cast("map<string,bigint>")).alias("anomalies_by_metric"),
    )


def anomaly_rate_by_satellite(readings: DataFrame, rules: Iterable[Rule] = contract.DEFAULT_RULES) -> DataFrame:
    flagged = with_anomaly_flags(readings, rules)
    return flagged.groupBy("satellite_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("anomalous").alias("anomalous_readings"),
        F.sum("anomaly_rows").cast("bigint").alias("anomaly_rows"),
        (F.count_if("anomalous") / F.count(F.lit(1))).cast("double").alias("anomaly_rate"),
    )


def top_anomalous_satellites(rates: DataFrame, k: int = 10, min_readings: int = 20) -> DataFrame:
    """The k highest anomaly rates among satellites with enough readings (a top-k report)."""
    ranked = rates.where(F.col("readings") >= min_readings).orderBy(
        F.col("anomaly_rate").desc(), F.col("anomalous_readings").desc(), F.col("satellite_id").asc()
    )
    top = ranked.limit(k)
    order = Window.orderBy(F.col("anomaly_rate").desc(), F.col("anomalous_readings").desc(), F.col("satellite_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "satellite_id", "readings", "anomalous_readings", "anomaly_rate"
    )


def health_class_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("satellite_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("battery_health") == "CRITICAL").alias("battery_critical"),
        F.count_if(F.col("battery_health") == "DEGRADED").alias("battery_degraded"),
        F.count_if(F.col("battery_health") == "HEALTHY").alias("battery_healthy"),
        F.count_if(F.col("thermal_status") == "CRITICAL").alias("thermal_critical"),
        F.count_if(F.col("thermal_status") == "HOT").alias("thermal_hot"),
        F.count_if(F.col("thermal_status") == "NOMINAL").alias("thermal_nominal"),
        F.count_if(F.col("signal_quality") == "LOST").alias("signal_lost"),
        F.count_if(F.col("signal_quality") == "WEAK").alias("signal_weak"),
        F.count_if(F.col("signal_quality") == "GOOD").alias("signal_good"),
        F.count_if("attitude_stable").alias("stable"),
    )


def daily_fleet_summary(readings: DataFrame, rules: Iterable[Rule] = contract.DEFAULT_RULES) -> DataFrame:
    flagged = with_anomaly_flags(readings, rules).withColumn("day", utc_date("timestamp"))
    return flagged.groupBy("satellite_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("battery_voltage").alias("avg_battery_voltage"),
        F.min("battery_voltage").alias("min_battery_voltage"),
        F.max("cpu_temperature").alias("max_cpu_temperature"),
        F.count_if(F.col("signal_strength_db") < -105.0).alias("degraded_signal_count"),
        F.count_if("anomalous").alias("anomalous_readings"),
    )


def fleet_health_daily(readings: DataFrame) -> DataFrame:
    """Per UTC day: satellites, readings, anomaly rows and one count per default rule."""
    hits = rule_hits(contract.DEFAULT_RULES)
    daily = readings.select("satellite_id", utc_date("timestamp").alias("day"), *[h.alias(f"_{r.metric}") for r, h in hits])
    # Distinct satellites per day: a (day, satellite) pre-aggregate keeps a busy
    # satellite from concentrating rows before the day-level count.
    per_sat = daily.groupBy("day", "satellite_id").agg(
        F.count(F.lit(1)).alias("_readings"), *[F.sum(f"_{r.metric}").alias(f"_{r.metric}") for r, _ in hits]
    )
    per_rule = [F.coalesce(F.sum(f"_{r.metric}"), F.lit(0)).cast("bigint").alias(f"{r.metric}_anomalies") for r, _ in hits]
    out = per_sat.groupBy("day").agg(
        F.count(F.lit(1)).alias("satellites"),
        F.sum("_readings").cast("bigint").alias("readings"),
        *per_rule,
    )
    total = sum((F.col(f"{r.metric}_anomalies") for r, _ in hits[1:]), F.col(f"{hits[0][0].metric}_anomalies"))
    return out.select(
        "day",
        "satellites",
        "readings",
        total.alias("anomalies"),
        *[f"{r.metric}_anomalies" for r, _ in hits],
    )


def mode_share_rollup(readings: DataFrame) -> DataFrame:
    """Counts per (satellite, mode), per mode and in total, each with its share of all readings."""
    rolled = readings.rollup("operating_mode", "satellite_id").agg(
        F.count(F.lit(1)).alias("readings"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "satellite_mode").when(F.col("_gid") == 1, "mode").otherwise("total")
    total = readings.agg(F.count(F.lit(1))).scalar()
    return rolled.select(
        level.alias("level"),
        "satellite_id",
        "operating_mode",
        "readings",
        (F.col("readings") / total).cast("double").alias("share"),
    )


def store_duplicate_audit(stored: DataFrame) -> DataFrame:
    """Readings stored more than once: copies, first/last loaded_at, identical."""
    others = [c for c in stored.columns if c not in ("satellite_id", "timestamp")]
    # All copies agree on a column when it is never null and its min equals its
    # max, or when it is always null.
    same = [
        (F.count(c) == 0) | ((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)))
        for c in others
    ]
    identical = same[0]
    for s in same[1:]:
        identical = identical & s
    return (
        stored.groupBy("satellite_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            identical.alias("identical"),
        )
        .where(F.col("copies") > 1)
    )


def latest_state(enriched: DataFrame) -> DataFrame:
    """Each satellite's reading with the greatest timestamp, with every column."""
    cols = [c for c in enriched.columns if c != "satellite_id"]
    latest = enriched.groupBy("satellite_id").agg(F.max_by(F.struct(*cols), F.col("timestamp")).alias("_row"))
    return latest.select("satellite_id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def geo_anomaly_grid(readings: DataFrame, rules: Iterable[Rule] = contract.DEFAULT_RULES) -> DataFrame:
    """Readings and anomalous readings per 10-degree cell; the poles and 180 fall in the last cells."""
    flagged = with_anomaly_flags(readings, rules)
    lat_cell = F.least(F.floor(F.col("latitude") / 10) * 10, F.lit(80)).cast("int")
    lon_cell = F.least(F.floor(F.col("longitude") / 10) * 10, F.lit(170)).cast("int")
    return (
        flagged.select(lat_cell.alias("lat_cell"), lon_cell.alias("lon_cell"), "anomalous")
        .groupBy("lat_cell", "lon_cell")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if("anomalous").alias("anomalous_readings"))
        .withColumn("anomaly_rate", (F.col("anomalous_readings") / F.col("readings")).cast("double"))
    )


def store_freshness(stored: DataFrame, as_of: datetime) -> DataFrame:
    """Per satellite, the load delay of its newest reading and the time since its last load."""
    latest = stored.groupBy("satellite_id").agg(
        F.max(F.struct("timestamp", "loaded_at")).alias("newest"), F.max("loaded_at").alias("last_loaded_at")
    )
    return latest.select(
        "satellite_id",
        F.col("newest.timestamp").alias("newest_reading"),
        "newest.loaded_at",
        seconds_between("newest.timestamp", "newest.loaded_at").alias("load_lag_seconds"),
        "last_loaded_at",
        seconds_between(F.col("last_loaded_at"), instant_literal(as_of)).alias("seconds_since_load"),
    )
