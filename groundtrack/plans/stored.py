"""Jobs over the stored readings table. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack import contract, session
from groundtrack.functions import health
from groundtrack.functions import sql as sql_functions
from groundtrack.operators import anomalies as anomaly_ops
from groundtrack.operators import readings as reports
from groundtrack.operators import series, shifts, statistics, store_ops
from groundtrack.plans.common import AS_OF, distinct_readings, store_at, stored
from groundtrack.sources import sinks, tables

# ---------------------------------------------------------------- SQL statements
# Each constant states, in DuckDB SQL over the same tables, what the job of the
# same name returns.

_DISTINCT = "WITH r AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM stored_readings)"

_ANOMALIES = """
a AS (
  SELECT satellite_id, timestamp, 'cpu_temperature' AS metric, cpu_temperature AS value, 85.0::DOUBLE AS threshold, '>' AS direction FROM r WHERE cpu_temperature > 85
  UNION ALL SELECT satellite_id, timestamp, 'battery_voltage', battery_voltage, 7.1::DOUBLE, '<' FROM r WHERE battery_voltage < 7.1
  UNION ALL SELECT satellite_id, timestamp, 'attitude_error_deg', attitude_error_deg, 5.0::DOUBLE, '>' FROM r WHERE attitude_error_deg > 5
  UNION ALL SELECT satellite_id, timestamp, 'signal_strength_db', signal_strength_db, -120.0::DOUBLE, '<' FROM r WHERE signal_strength_db < -120
)"""

ENRICH_SQL = f"""{_DISTINCT}
SELECT *,
  CASE WHEN battery_voltage < 7.0 OR battery_temperature NOT BETWEEN -10 AND 55 THEN 'CRITICAL'
       WHEN battery_voltage < 7.4 OR battery_temperature NOT BETWEEN 0 AND 45 THEN 'DEGRADED'
       ELSE 'HEALTHY' END AS battery_health,
  CASE WHEN cpu_temperature >= 90 THEN 'CRITICAL' WHEN cpu_temperature >= 75 THEN 'HOT' ELSE 'NOMINAL' END AS thermal_status,
  CASE WHEN signal_strength_db < -125 THEN 'LOST' WHEN signal_strength_db < -105 THEN 'WEAK' ELSE 'GOOD' END AS signal_quality,
  attitude_error_deg < 5.0 AS attitude_stable
FROM r"""

FLEET_SUMMARY_SQL = f"""{_DISTINCT}
SELECT satellite_id, count(*)::BIGINT AS telemetry_count, round(avg(battery_voltage), 3) AS avg_battery_voltage,
       max(cpu_temperature) AS max_cpu_temperature, count_if(signal_strength_db < -105)::BIGINT AS degraded_signal_count
FROM r GROUP BY satellite_id ORDER BY satellite_id"""

SATELLITE_SUMMARY_SQL = f"""{_DISTINCT}
SELECT satellite_id, count(*)::BIGINT AS telemetry_count, round(avg(battery_voltage), 3) AS avg_battery_voltage,
       max(cpu_temperature) AS max_cpu_temperature, count_if(signal_strength_db < -105)::BIGINT AS degraded_signal_count
FROM r WHERE satellite_id = 'SAT-042' GROUP BY satellite_id"""

STORE_STATUS_SQL = "SELECT count(*)::BIGINT AS rows FROM stored_readings"

THRESHOLD_ANOMALIES_SQL = f"{_DISTINCT}, {_ANOMALIES} SELECT * FROM a"

ANOMALY_COUNTS_SQL = f"{_DISTINCT}, {_ANOMALIES} SELECT metric, count(*)::BIGINT AS anomalies FROM a GROUP BY metric ORDER BY metric"

ANOMALY_RATE_BY_SATELLITE_SQL = f"""{_DISTINCT}, {_ANOMALIES},
f AS (SELECT satellite_id, timestamp, count(*) AS n FROM a GROUP BY ALL)
SELECT r.satellite_id, count(*)::BIGINT AS readings, count(f.n)::BIGINT AS anomalous_readings,
       coalesce(sum(f.n), 0)::BIGINT AS anomaly_rows, (count(f.n) / count(*))::DOUBLE AS anomaly_rate
FROM r LEFT JOIN f USING (satellite_id, timestamp) GROUP BY r.satellite_id"""

HEALTH_CLASS_COUNTS_SQL = f"""WITH e AS ({ENRICH_SQL})
SELECT satellite_id, count(*)::BIGINT AS readings,
  count_if(battery_health = 'CRITICAL')::BIGINT AS battery_critical, count_if(battery_health = 'DEGRADED')::BIGINT AS battery_degraded,
  count_if(battery_health = 'HEALTHY')::BIGINT AS battery_healthy, count_if(thermal_status = 'CRITICAL')::BIGINT AS thermal_critical,
  count_if(thermal_status = 'HOT')::BIGINT AS thermal_hot, count_if(thermal_status = 'NOMINAL')::BIGINT AS thermal_nominal,
  count_if(signal_quality = 'LOST')::BIGINT AS signal_lost, count_if(signal_quality = 'WEAK')::BIGINT AS signal_weak,
  count_if(signal_quality = 'GOOD')::BIGINT AS signal_good, count_if(attitude_stable)::BIGINT AS stable
FROM e GROUP BY satellite_id"""

STORE_DUPLICATE_AUDIT_SQL = """
SELECT satellite_id, timestamp, count(*)::BIGINT AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT (battery_voltage, battery_temperature, solar_panel_current, cpu_temperature, attitude_error_deg,
                       angular_velocity, signal_strength_db, operating_mode, latitude, longitude, loaded_at)) = 1 AS identical
FROM stored_readings GROUP BY satellite_id, timestamp HAVING count(*) > 1"""

COMPACT_STORE_SQL = "SELECT DISTINCT * FROM stored_readings"

MULTI_ANOMALY_READINGS_SQL = f"""{_DISTINCT}, {_ANOMALIES}
SELECT satellite_id, timestamp, count(*)::INTEGER AS anomaly_count, list_sort(list(metric)) AS metrics
FROM a GROUP BY satellite_id, timestamp HAVING count(*) >= 2"""

ANOMALY_COOCCURRENCE_SQL = f"""{_DISTINCT}, {_ANOMALIES}
SELECT x.metric AS metric_a, y.metric AS metric_b, count(*)::BIGINT AS readings, count(DISTINCT x.satellite_id)::BIGINT AS satellites
FROM a x JOIN a y ON x.satellite_id = y.satellite_id AND x.timestamp = y.timestamp AND x.metric < y.metric
GROUP BY 1, 2"""

GEO_ANOMALY_GRID_SQL = f"""{_DISTINCT}, {_ANOMALIES},
f AS (SELECT DISTINCT satellite_id, timestamp FROM a)
SELECT least(floor(latitude / 10) * 10, 80)::INTEGER AS lat_cell, least(floor(longitude / 10) * 10, 170)::INTEGER AS lon_cell,
       count(*)::BIGINT AS readings, count(f.satellite_id)::BIGINT AS anomalous_readings,
       (count(f.satellite_id) / count(*))::DOUBLE AS anomaly_rate
FROM r LEFT JOIN f USING (satellite_id, timestamp) GROUP BY 1, 2"""

TELEMETRY_GAPS_SQL = f"""{_DISTINCT},
p AS (SELECT satellite_id, lag(timestamp) OVER (PARTITION BY satellite_id ORDER BY timestamp) AS gap_start, timestamp AS gap_end FROM r)
SELECT satellite_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 21600000000"""

MODE_TRANSITIONS_SQL = f"""{_DISTINCT},
p AS (SELECT satellite_id, timestamp, operating_mode AS to_mode,
             lag(operating_mode) OVER w AS from_mode, lag(timestamp) OVER w AS prev_ts
      FROM r WINDOW w AS (PARTITION BY satellite_id ORDER BY timestamp))
SELECT satellite_id, timestamp, from_mode, to_mode, (epoch_us(timestamp) - epoch_us(prev_ts)) / 1e6 AS seconds_since_previous
FROM p WHERE prev_ts IS NOT NULL AND from_mode <> to_mode"""

LATEST_STATE_SQL = f"""WITH e AS ({ENRICH_SQL})
SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY timestamp DESC) = 1"""

DAILY_FLEET_SUMMARY_SQL = f"""{_DISTINCT}, {_ANOMALIES},
f AS (SELECT DISTINCT satellite_id, timestamp FROM a)
SELECT r.satellite_id, (r.timestamp AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS readings,
       avg(battery_voltage) AS avg_battery_voltage, min(battery_voltage) AS min_battery_voltage,
       max(cpu_temperature) AS max_cpu_temperature, count_if(signal_strength_db < -105)::BIGINT AS degraded_signal_count,
       count(f.satellite_id)::BIGINT AS anomalous_readings
FROM r LEFT JOIN f USING (satellite_id, timestamp) GROUP BY 1, 2"""

MODE_DWELL_TIME_SQL = f"""{_DISTINCT},
p AS (SELECT satellite_id, operating_mode,
             coalesce((epoch_us(lead(timestamp) OVER (PARTITION BY satellite_id ORDER BY timestamp)) - epoch_us(timestamp)) / 1e6, 0) AS dwell
      FROM r),
m AS (SELECT satellite_id, operating_mode, count(*)::BIGINT AS readings, sum(dwell)::DOUBLE AS dwell_seconds FROM p GROUP BY 1, 2)
SELECT *, CASE WHEN sum(dwell_seconds) OVER (PARTITION BY satellite_id) > 0
               THEN dwell_seconds / sum(dwell_seconds) OVER (PARTITION BY satellite_id) END AS dwell_share
FROM m"""

ROLLING_VOLTAGE_MEAN_SQL = f"""{_DISTINCT}
SELECT satellite_id, timestamp, battery_voltage,
       avg(battery_voltage) OVER w AS rolling_mean, count(*) OVER w AS rolling_count
FROM r WINDOW w AS (PARTITION BY satellite_id ORDER BY epoch_us(timestamp) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)"""

METRIC_PERCENTILES_SQL = f"""{_DISTINCT},
s AS (SELECT satellite_id, count(*) AS n FROM r GROUP BY 1),
v AS (SELECT satellite_id, battery_voltage, row_number() OVER (PARTITION BY satellite_id ORDER BY battery_voltage) AS k FROM r),
c AS (SELECT satellite_id, cpu_temperature, row_number() OVER (PARTITION BY satellite_id ORDER BY cpu_temperature) AS k FROM r),
g AS (SELECT satellite_id, signal_strength_db, row_number() OVER (PARTITION BY satellite_id ORDER BY signal_strength_db) AS k FROM r)
SELECT s.satellite_id, s.n::BIGINT AS readings,
  (SELECT battery_voltage FROM v WHERE v.satellite_id = s.satellite_id AND k = greatest(1, ceil(0.05 * s.n))) AS voltage_p05,
  (SELECT battery_voltage FROM v WHERE v.satellite_id = s.satellite_id AND k = greatest(1, ceil(0.5 * s.n))) AS voltage_p50,
  (SELECT cpu_temperature FROM c WHERE c.satellite_id = s.satellite_id AND k = greatest(1, ceil(0.5 * s.n))) AS cpu_p50,
  (SELECT cpu_temperature FROM c WHERE c.satellite_id = s.satellite_id AND k = greatest(1, ceil(0.95 * s.n))) AS cpu_p95,
  (SELECT signal_strength_db FROM g WHERE g.satellite_id = s.satellite_id AND k = greatest(1, ceil(0.05 * s.n))) AS signal_p05,
  (SELECT signal_strength_db FROM g WHERE g.satellite_id = s.satellite_id AND k = greatest(1, ceil(0.5 * s.n))) AS signal_p50
FROM s"""

VOLTAGE_TREND_SQL = f"""{_DISTINCT},
p AS (SELECT satellite_id, (epoch_us(timestamp) - epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00')) / 86400e6 AS x, battery_voltage AS y FROM r)
SELECT satellite_id, count(*)::BIGINT AS readings, regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM p GROUP BY satellite_id HAVING count(*) >= 2"""

MODE_SHARE_ROLLUP_SQL = f"""{_DISTINCT},
t AS (SELECT count(*) AS total FROM r)
SELECT CASE grouping(operating_mode, satellite_id) WHEN 0 THEN 'satellite_mode' WHEN 1 THEN 'mode' ELSE 'total' END AS level,
       satellite_id, operating_mode, count(*)::BIGINT AS readings, (count(*) / any_value(t.total))::DOUBLE AS share
FROM r, t GROUP BY ROLLUP (operating_mode, satellite_id)"""

FLEET_HEALTH_DAILY_SQL = f"""{_DISTINCT}, {_ANOMALIES},
d AS (SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT satellite_id)::BIGINT AS satellites, count(*)::BIGINT AS readings FROM r GROUP BY 1),
x AS (SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS day, count(*) AS anomalies,
             count_if(metric = 'cpu_temperature') AS c, count_if(metric = 'battery_voltage') AS b,
             count_if(metric = 'attitude_error_deg') AS t, count_if(metric = 'signal_strength_db') AS s FROM a GROUP BY 1)
SELECT d.day, satellites, readings, coalesce(anomalies, 0)::BIGINT AS anomalies,
       coalesce(c, 0)::BIGINT AS cpu_temperature_anomalies, coalesce(b, 0)::BIGINT AS battery_voltage_anomalies,
       coalesce(t, 0)::BIGINT AS attitude_error_deg_anomalies, coalesce(s, 0)::BIGINT AS signal_strength_db_anomalies
FROM d LEFT JOIN x USING (day)"""

_UNPIVOT = """
u AS (UNPIVOT r ON battery_voltage, battery_temperature, solar_panel_current, cpu_temperature, attitude_error_deg,
      angular_velocity, signal_strength_db, latitude, longitude INTO NAME metric VALUE value),
p AS (SELECT DISTINCT * FROM detector_profiles),
v AS (SELECT p.profile, p.rule_order, u.satellite_id, u.timestamp, u.metric, u.value, p.threshold, p.direction
      FROM u JOIN p ON u.metric = p.metric
      WHERE (p.direction = '>' AND u.value > p.threshold) OR (p.direction = '<' AND u.value < p.threshold))"""

THRESHOLD_ANOMALIES_BY_PROFILE_SQL = f"{_DISTINCT}, {_UNPIVOT} SELECT * FROM v"

PROFILE_COMPARISON_SQL = f"""{_DISTINCT}, {_UNPIVOT},
f AS (SELECT DISTINCT profile, metric, satellite_id, timestamp FROM v),
pairs AS (SELECT DISTINCT profile, metric FROM p),
t AS (SELECT count(*) AS n FROM r)
SELECT pairs.profile, pairs.metric, count(f.timestamp)::BIGINT AS flagged_readings,
       count(DISTINCT f.satellite_id)::BIGINT AS flagged_satellites, (count(f.timestamp) / any_value(t.n))::DOUBLE AS flagged_share
FROM pairs CROSS JOIN t LEFT JOIN f ON pairs.profile = f.profile AND pairs.metric = f.metric
GROUP BY pairs.profile, pairs.metric"""

TOP_ANOMALOUS_SATELLITES_SQL = f"""WITH rates AS ({ANOMALY_RATE_BY_SATELLITE_SQL})
SELECT row_number() OVER (ORDER BY anomaly_rate DESC, anomalous_readings DESC, satellite_id)::INTEGER AS rank,
       satellite_id, readings, anomalous_readings, anomaly_rate
FROM rates WHERE readings >= 20 ORDER BY rank LIMIT 10"""

RATE_OF_CHANGE_ANOMALIES_SQL = f"""{_DISTINCT},
p AS (SELECT satellite_id, timestamp, battery_voltage, cpu_temperature,
             lag(timestamp) OVER w AS pt, lag(battery_voltage) OVER w AS pv, lag(cpu_temperature) OVER w AS pc
      FROM r WINDOW w AS (PARTITION BY satellite_id ORDER BY timestamp)),
q AS (SELECT *, (epoch_us(timestamp) - epoch_us(pt)) / 1e6 AS dt FROM p
      WHERE pt IS NOT NULL AND epoch_us(timestamp) - epoch_us(pt) <= 900000000)
SELECT satellite_id, timestamp, 'battery_voltage' AS metric, pv AS previous_value, battery_voltage AS value,
       battery_voltage - pv AS delta, dt AS seconds_since_previous FROM q WHERE abs(battery_voltage - pv) > 0.5
UNION ALL
SELECT satellite_id, timestamp, 'cpu_temperature', pc, cpu_temperature, cpu_temperature - pc, dt FROM q WHERE abs(cpu_temperature - pc) > 20"""

ROBUST_ZSCORE_ANOMALIES_SQL = f"""{_DISTINCT},
u AS (UNPIVOT (SELECT satellite_id, timestamp, cpu_temperature, battery_voltage, signal_strength_db FROM r)
      ON cpu_temperature, battery_voltage, signal_strength_db INTO NAME field VALUE value),
n AS (SELECT satellite_id, count(*) AS k FROM r GROUP BY 1),
m AS (SELECT satellite_id, field, median(value) AS median FROM u GROUP BY 1, 2),
d AS (SELECT u.*, m.median, abs(u.value - m.median) AS dev FROM u JOIN m USING (satellite_id, field)),
s AS (SELECT satellite_id, field, median(dev) AS mad FROM d GROUP BY 1, 2)
SELECT d.satellite_id, d.timestamp, d.field, d.value, d.median, s.mad, d.dev / (1.4826 * s.mad) AS score
FROM d JOIN s USING (satellite_id, field) JOIN n USING (satellite_id)
WHERE n.k >= 10 AND s.mad > 0 AND d.dev / (1.4826 * s.mad) > 6"""

ANOMALY_EPISODES_SQL = f"""{_DISTINCT}, {_ANOMALIES},
g AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                       OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 600000000 THEN 1 ELSE 0 END AS starts
      FROM a WINDOW w AS (PARTITION BY satellite_id, metric ORDER BY timestamp)),
h AS (SELECT *, sum(starts) OVER (PARTITION BY satellite_id, metric ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS episode FROM g)
SELECT satellite_id, metric, min(timestamp) AS episode_start, max(timestamp) AS episode_end, count(*)::BIGINT AS anomalies,
       CASE WHEN any_value(direction) = '>' THEN max(value) ELSE min(value) END AS worst_value
FROM h GROUP BY satellite_id, metric, episode"""

STORE_FRESHNESS_SQL = """
SELECT satellite_id, max(timestamp) AS newest_reading, arg_max(loaded_at, timestamp) AS loaded_at,
       (epoch_us(arg_max(loaded_at, timestamp)) - epoch_us(max(timestamp))) / 1e6 AS load_lag_seconds,
       max(loaded_at) AS last_loaded_at,
       (epoch_us(TIMESTAMPTZ '2025-05-01 00:00:00+00') - epoch_us(max(loaded_at))) / 1e6 AS seconds_since_load
FROM stored_readings GROUP BY satellite_id"""

HOURLY_SERIES_SQL = """
WITH r AS (SELECT DISTINCT satellite_id, timestamp, battery_voltage, cpu_temperature, attitude_error_deg, signal_strength_db
           FROM stored_readings),
h AS (SELECT satellite_id, date_trunc('hour', timestamp) AS hour, count(*)::BIGINT AS readings, avg(battery_voltage) AS v,
             avg(cpu_temperature) AS c, avg(attitude_error_deg) AS a, avg(signal_strength_db) AS s
      FROM r GROUP BY ALL),
n AS (SELECT *, lead(hour) OVER (PARTITION BY satellite_id ORDER BY hour) AS following FROM h)
SELECT satellite_id, hour, readings, v AS battery_voltage, c AS cpu_temperature, a AS attitude_error_deg, s AS signal_strength_db FROM n
UNION ALL
SELECT satellite_id, hour + to_hours(k), 0, v, c, a, s FROM n, range(1, 7) t(k) WHERE hour + to_hours(k) < following"""

SENSOR_DRIFT_SQL = """
WITH r AS (SELECT DISTINCT satellite_id, timestamp, battery_voltage, battery_temperature, solar_panel_current, cpu_temperature,
                  attitude_error_deg, angular_velocity, signal_strength_db FROM stored_readings),
v AS (UNPIVOT r ON battery_voltage, battery_temperature, solar_panel_current, cpu_temperature, attitude_error_deg,
      angular_velocity, signal_strength_db INTO NAME field VALUE value),
c AS (SELECT satellite_id, field, value, count(*) FILTER (timestamp < TIMESTAMPTZ '2025-03-01 00:00:00+00') AS old,
             count(*) FILTER (timestamp >= TIMESTAMPTZ '2025-03-01 00:00:00+00') AS new FROM v GROUP BY ALL),
w AS (SELECT *, sum(old) OVER up AS old_up, sum(new) OVER up AS new_up,
             sum(old) OVER (PARTITION BY satellite_id, field) AS old_all, sum(new) OVER (PARTITION BY satellite_id, field) AS new_all
      FROM c WINDOW up AS (PARTITION BY satellite_id, field ORDER BY value))
SELECT satellite_id, field, max(old_all)::BIGINT AS baseline_readings, max(new_all)::BIGINT AS recent_readings,
       max(abs(old_up / old_all - new_up / new_all))::DOUBLE AS drift
FROM w WHERE old_all > 0 AND new_all > 0 GROUP BY satellite_id, field"""

# ---------------------------------------------------------------- jobs

# Columns each family of reports reads; the scan prunes everything else.
RULE_COLUMNS = ["cpu_temperature", "battery_voltage", "attitude_error_deg", "signal_strength_db"]
SUMMARY_COLUMNS = ["battery_voltage", "cpu_temperature", "signal_strength_db"]
HEALTH_COLUMNS = ["battery_voltage", "battery_temperature", "cpu_temperature", "signal_strength_db", "attitude_error_deg"]


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings with the four health columns."""
    return reports.enrich(distinct_readings(spark, data_dir))


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-satellite reading count, mean voltage, peak CPU and degraded-signal count."""
    return reports.fleet_summary(distinct_readings(spark, data_dir, SUMMARY_COLUMNS))


def satellite_summary(spark: SparkSession, data_dir: str, satellite: str | None = "SAT-042") -> DataFrame:
    """The fleet summary of one satellite id; the filter reaches the Parquet scan."""
    readings = reports.distinct_readings(reports.only_satellite(stored(spark, data_dir), satellite), SUMMARY_COLUMNS)
    return reports.fleet_summary(readings)


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the stored table, exact repeats included."""
    session.configure(spark)
    return tables.stored_readings(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


def threshold_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct reading and violated default rule."""
    return anomaly_ops.threshold_anomalies(distinct_readings(spark, data_dir, RULE_COLUMNS))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.anomaly_counts(threshold_anomalies(spark, data_dir))


def fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = distinct_readings(spark, data_dir, RULE_COLUMNS + ["signal_strength_db"])
    return reports.fleet_health(reports.fleet_summary(readings), anomaly_ops.threshold_anomalies(readings))


def threshold_anomalies_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = anomaly_ops.profile_rules(tables.read_table(spark, data_dir, "detector_profiles"))
    return anomaly_ops.anomalies_by_profile(distinct_readings(spark, data_dir), rules)


def profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (profile, metric): readings and satellites flagged, and the flagged share."""
    limits = anomaly_ops.profile_limits(anomaly_ops.profile_rules(tables.read_table(spark, data_dir, "detector_profiles")))
    readings = distinct_readings(spark, data_dir)
    per_sat = anomaly_ops.past_limits(readings, limits).groupBy("profile", "metric", "satellite_id").agg(F.count(F.lit(1)).alias("_n"))
    per_pair = per_sat.groupBy("profile", "metric").agg(
        F.sum("_n").cast("bigint").alias("flagged_readings"), F.count(F.lit(1)).alias("flagged_satellites")
    )
    total = readings.agg(F.count(F.lit(1))).scalar()
    return limits.select("profile", "metric").join(per_pair, ["profile", "metric"], "left").select(
        "profile",
        "metric",
        F.coalesce("flagged_readings", F.lit(0)).cast("bigint").alias("flagged_readings"),
        F.coalesce("flagged_satellites", F.lit(0)).cast("bigint").alias("flagged_satellites"),
        F.when(total > 0, F.coalesce("flagged_readings", F.lit(0)) / total).cast("double").alias("flagged_share"),
    )


def multi_anomaly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings breaking two or more default rules, with the sorted rule metrics."""
    anomalies = threshold_anomalies(spark, data_dir)
    per_reading = anomalies.groupBy("satellite_id", "timestamp").agg(
        F.count(F.lit(1)).cast("int").alias("anomaly_count"), F.sort_array(F.collect_list("metric")).alias("metrics")
    )
    return per_reading.where(F.col("anomaly_count") >= 2)


def anomaly_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of default rules broken by the same reading: readings and satellites."""
    rules = contract.DEFAULT_RULES
    names = sorted(r.metric for r in rules)
    hits = {r.metric: h for r, h in reports.rule_hits(rules)}
    readings = distinct_readings(spark, data_dir, RULE_COLUMNS)
    entries = [
        F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), ((hits[a] + hits[b]) == 2).alias("_both"))
        for i, a in enumerate(names)
        for b in names[i + 1:]
    ]
    pairs = readings.select("satellite_id", F.inline(F.array(*entries))).where("_both")
    per_sat = pairs.groupBy("metric_a", "metric_b", "satellite_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_sat.groupBy("metric_a", "metric_b").agg(
        F.sum("_n").cast("bigint").alias("readings"), F.count(F.lit(1)).alias("satellites")
    )


def geo_anomaly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_anomaly_grid(distinct_readings(spark, data_dir, RULE_COLUMNS + ["latitude", "longitude"]))


def anomaly_rate_by_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.anomaly_rate_by_satellite(distinct_readings(spark, data_dir, RULE_COLUMNS))


def top_anomalous_satellites(spark: SparkSession, data_dir: str, k: int = 10, min_readings: int = 20) -> DataFrame:
    return reports.top_anomalous_satellites(anomaly_rate_by_satellite(spark, data_dir), k, min_readings)


_PERCENTILE_COLUMNS = {
    "voltage_p05": ("battery_voltage", 0.05),
    "voltage_p50": ("battery_voltage", 0.5),
    "cpu_p50": ("cpu_temperature", 0.5),
    "cpu_p95": ("cpu_temperature", 0.95),
    "signal_p05": ("signal_strength_db", 0.05),
    "signal_p50": ("signal_strength_db", 0.5),
}


def _per_satellite_percentiles(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    readings = distinct_readings(spark, data_dir, SUMMARY_COLUMNS)
    long = statistics.unpivot(readings, ["satellite_id"], ["battery_voltage", "cpu_temperature", "signal_strength_db"])
    probs = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    if exact:
        stats = statistics.nearest_rank(long, ["satellite_id", "field"], "value", probs)
    else:
        stats = statistics.approx_percentiles(long, ["satellite_id", "field"], "value", probs)
    wide = statistics.pivot_fields(
        stats,
        ["satellite_id"],
        {"readings": ("battery_voltage", "n"), **{name: (f, f"p{int(round(p * 100)):02d}") for name, (f, p) in _PERCENTILE_COLUMNS.items()}},
    )
    return wide.select("satellite_id", F.col("readings").cast("bigint"), *_PERCENTILE_COLUMNS)


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of voltage, CPU and signal per satellite."""
    return _per_satellite_percentiles(spark, data_dir, exact=True)


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentiles of voltage, CPU and signal per satellite."""
    return _per_satellite_percentiles(spark, data_dir, exact=False)


def health_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = distinct_readings(spark, data_dir, HEALTH_COLUMNS)
    return reports.health_class_counts(readings.select(
        "satellite_id",
        health.battery_health().alias("battery_health"),
        health.thermal_status().alias("thermal_status"),
        health.signal_quality().alias("signal_quality"),
        health.attitude_stable().alias("attitude_stable"),
    ))


def daily_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_fleet_summary(distinct_readings(spark, data_dir, RULE_COLUMNS))


def fleet_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fleet_health_daily(distinct_readings(spark, data_dir, RULE_COLUMNS))


def mode_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mode_share_rollup(distinct_readings(spark, data_dir, ["operating_mode"]))


def store_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_duplicate_audit(stored(spark, data_dir))


def compact_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rewrite the days of the store that hold exact repeated rows without them; returns the store."""
    store = store_at(spark, data_dir, store_root, compacted=True)
    store_ops.compact_days(store)
    return store.read()


MISSION_START = contract.EPOCH


def voltage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.linear_trend(distinct_readings(spark, data_dir, ["battery_voltage"]), MISSION_START)


def battery_depletion_forecast(
    spark: SparkSession,
    data_dir: str,
    critical: float = 7.0,
    min_readings: int = 50,
    horizon_end: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc),
    risk_before: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc),
) -> DataFrame:
    trend = statistics.linear_trend(distinct_readings(spark, data_dir, ["battery_voltage"]), MISSION_START, min_readings=min_readings)
    return statistics.crossing_forecast(trend, MISSION_START, critical, horizon_end, risk_before)


def robust_zscore_anomalies(spark: SparkSession, data_dir: str, z: float = 6.0, min_readings: int = 10) -> DataFrame:
    fields = ["cpu_temperature", "battery_voltage", "signal_strength_db"]
    return statistics.robust_zscores(distinct_readings(spark, data_dir, fields), fields, z, min_readings)


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_state(enrich(spark, data_dir))


def telemetry_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: float = 6 * 3600) -> DataFrame:
    return series.telemetry_gaps(distinct_readings(spark, data_dir, []), min_gap_seconds)


def mode_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.mode_transitions(distinct_readings(spark, data_dir, ["operating_mode"]))


def mode_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.mode_dwell_time(distinct_readings(spark, data_dir, ["operating_mode"]))


def rolling_voltage_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_mean(distinct_readings(spark, data_dir, ["battery_voltage"]), "battery_voltage", 3600)


def anomaly_episodes(spark: SparkSession, data_dir: str, max_gap_seconds: float = 600) -> DataFrame:
    return series.anomaly_episodes(threshold_anomalies(spark, data_dir), max_gap_seconds)


def stuck_sensor_runs(spark: SparkSession, data_dir: str, min_run: int = 3) -> DataFrame:
    return series.stuck_sensor_runs(distinct_readings(spark, data_dir), contract.NUMERIC_FIELDS, min_run)


def rate_of_change_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rate_of_change(distinct_readings(spark, data_dir, ["battery_voltage", "cpu_temperature"]), {"battery_voltage": 0.5, "cpu_temperature": 20.0}, 900)


def voltage_drop_detector(readings: DataFrame, max_drop: float = 0.3, window_seconds: float = 3600) -> DataFrame:
    """An example cross-row detector: voltage below the previous reading by more than ``max_drop``
    volts within ``window_seconds``. It returns rows of the anomaly shape, metric battery_voltage,
    threshold the previous value minus ``max_drop``, direction '<'."""
    jumps = series.rate_of_change(readings, {"battery_voltage": max_drop}, window_seconds)
    drops = jumps.where(F.col("delta") < 0)
    return drops.select(
        "satellite_id",
        "timestamp",
        "metric",
        F.col("value").cast("double").alias("value"),
        (F.col("previous_value") - F.lit(max_drop)).cast("double").alias("threshold"),
        F.lit("<").alias("direction"),
    )


def custom_detector(
    spark: SparkSession,
    data_dir: str,
    detector: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run a caller-supplied detector over the distinct stored readings (default: voltage drops)."""
    return anomaly_ops.run_detector(distinct_readings(spark, data_dir), detector or voltage_drop_detector)


def export_jsonl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct stored readings as JSON Lines into ``out_dir`` (replaced as a whole).

    Returns the written lines read back; the number written is also logged on
    the returned DataFrame's ``lines_written`` attribute.
    """
    target = out_dir or f"{session.workspace(spark)}/export_jsonl"
    lines = sinks.reading_lines(distinct_readings(spark, data_dir))
    written = sinks.write_jsonl(lines, target)
    result = spark.read.text(target).select(F.col("value").alias("line"))
    result.lines_written = written
    return result


def store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per satellite, how late its newest reading was loaded and how long ago its last load was."""
    return reports.store_freshness(stored(spark, data_dir), AS_OF)


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per satellite, short silences filled from the last known hour."""
    return series.hourly_series(distinct_readings(spark, data_dir, series.HOURLY_FIELDS))


def sensor_drift(spark: SparkSession, data_dir: str, recent_from: datetime = datetime(2025, 3, 1, tzinfo=timezone.utc)) -> DataFrame:
    """How far each satellite's recent values have moved from its earlier ones, per sensor."""
    return statistics.sensor_drift(distinct_readings(spark, data_dir, statistics.DRIFT_FIELDS), recent_from)


CHANGE_POINTS_SQL = f"""{_DISTINCT},
v AS (UNPIVOT (SELECT satellite_id, timestamp, {", ".join(statistics.DRIFT_FIELDS)} FROM r)
      ON {", ".join(statistics.DRIFT_FIELDS)} INTO NAME field VALUE value),
s AS (SELECT *, row_number() OVER p AS k, sum(value) OVER p AS head, lead(timestamp) OVER p AS changed_at,
             count(*) OVER a AS n, sum(value) OVER a AS total, stddev_pop(value) OVER a AS sd,
             min(value) OVER a < max(value) OVER a AS varies
      FROM v WINDOW a AS (PARTITION BY satellite_id, field), p AS (PARTITION BY satellite_id, field ORDER BY timestamp)),
g AS (SELECT *, abs(head - k * total / n) AS gap FROM s WHERE varies AND k < n),
m AS (SELECT *, max(gap) OVER (PARTITION BY satellite_id, field) AS most FROM g)
SELECT satellite_id, field, n AS readings, changed_at, head / k AS mean_before, (total - head) / (n - k) AS mean_after,
       gap / (sd * sqrt(n)) AS strength
FROM m WHERE gap >= most * (1 - 1e-6) QUALIFY row_number() OVER (PARTITION BY satellite_id, field ORDER BY k) = 1"""


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sensor's level shifted most, to date the start of ageing or damage."""
    return shifts.change_points(distinct_readings(spark, data_dir, statistics.DRIFT_FIELDS))


def joint_outliers(spark: SparkSession, data_dir: str, min_distance: float = 5.0) -> DataFrame:
    """Readings whose sensor values are unusual together, even if each looks normal."""
    return shifts.joint_outliers(distinct_readings(spark, data_dir, statistics.DRIFT_FIELDS), min_distance)


HEALTH_MATRIX_STATEMENT = """
SELECT battery_health(battery_voltage, battery_temperature) AS battery_health,
       thermal_status(cpu_temperature) AS thermal_status,
       signal_quality(signal_strength_db) AS signal_quality,
       attitude_stable(attitude_error_deg) AS attitude_stable,
       count(*) AS readings,
       count(DISTINCT satellite_id) AS satellites,
       count_if(is_anomalous(cpu_temperature, battery_voltage, attitude_error_deg, signal_strength_db)) AS anomalous_readings
FROM {readings}
GROUP BY ALL"""


def sql_health_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per combination of health classes, by an SQL statement that calls the named functions."""
    fields = ["battery_voltage", "battery_temperature", "cpu_temperature", "signal_strength_db", "attitude_error_deg"]
    readings = distinct_readings(spark, data_dir, fields)
    sql_functions.register(spark)
    return spark.sql(HEALTH_MATRIX_STATEMENT, readings=readings)
