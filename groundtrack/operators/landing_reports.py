"""Reports over validated landing lines: delivery delay, quality per station, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtrack import contract
from groundtrack.functions.timecols import seconds_between, utc_date
from groundtrack.operators import statistics
from groundtrack.operators.validation import with_document

VALUE_FIELDS = (*contract.NUMERIC_FIELDS, contract.OPERATING_MODE)

# The receive date is the YYYY-MM-DD segment of the landing path.
_DATE_SEGMENT = r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)"


def path_receive_date(source_file: str = "source_file"):
    """The date segment of a landing path (landing/<date>/<station>/<name>) as a date."""
    return F.try_to_date(F.regexp_extract(F.col(source_file), _DATE_SEGMENT, 2), "yyyy-MM-dd")


def _with_delay(valid: DataFrame) -> DataFrame:
    received = valid.where(F.col("received_at").isNotNull())
    return received.withColumn("delay", seconds_between("timestamp", "received_at"))


def station_latency_percentiles(valid: DataFrame) -> DataFrame:
    """Per station and UTC receive day: lines, nearest-rank p50/p95 delay and the largest delay."""
    delays = _with_delay(valid).withColumn("receive_date", utc_date("received_at"))
    by = ["station", "receive_date"]
    ranks = statistics.nearest_rank(delays, by, "delay", {"p50_delay": 0.5, "p95_delay": 0.95})
    peak = delays.groupBy(*by).agg(F.max("delay").alias("max_delay"))
    return ranks.join(peak, by).select(
        "station", "receive_date", F.col("n").alias("lines"), "p50_delay", "p95_delay", "max_delay"
    )


def approx_latency_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: lines and sketch-based q50/q95/q99 of the delay."""
    delays = _with_delay(valid)
    out = statistics.approx_percentiles(delays, ["station"], "delay", {"q50": 0.5, "q95": 0.95, "q99": 0.99}, accuracy)
    return out.select("station", F.col("n").alias("lines"), "q50", "q95", "q99")


def late_arrivals(valid: DataFrame, late_after_seconds: float = 3600, very_late_seconds: float = 86400) -> DataFrame:
    """Per station and UTC receive day with valid received lines: valid, late and very late lines, late share."""
    delays = _with_delay(valid).withColumn("receive_date", utc_date("received_at"))
    out = delays.groupBy("station", "receive_date").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_lines"),
        F.count_if(F.col("delay") > very_late_seconds).alias("very_late_lines"),
    )
    return out.withColumn("late_share", (F.col("late_lines") / F.col("valid_lines")).cast("double"))


def approx_distinct_satellites_daily(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per station and receive date (from the path): valid lines and an HLL estimate of distinct ids."""
    dated = valid.withColumn("receive_date", path_receive_date())
    return dated.groupBy("station", "receive_date").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.approx_count_distinct("satellite_id", rsd).alias("approx_satellites"),
    )


def approx_distinct_keys(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per receive date (from the path): valid lines and an HLL estimate of distinct readings."""
    dated = valid.withColumn("receive_date", path_receive_date())
    return dated.groupBy("receive_date").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.approx_count_distinct(F.xxhash64("satellite_id", F.unix_micros("timestamp")), rsd).alias("approx_keys"),
    )


def heavy_hitter_satellites(scanned: DataFrame, share: float = 0.01) -> DataFrame:
    """Satellite ids sending at least ``share`` of all non-blank lines, with their line counts.

    Counts are exact per id (a hash aggregate that combines on the map side),
    which meets any approximate bound; the total comes from a one-row aggregate.
    """
    values = with_document(scanned.select("text")).select(F.try_variant_get("document", "$.satellite_id", "variant").alias("_v"))
    sid = F.when(F.schema_of_variant("_v") == "STRING", F.try_variant_get("_v", "$", "string"))
    ids = values.select(sid.alias("satellite_id"))
    per_id = ids.groupBy("satellite_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    # The total is a scalar subquery: computed once, then used as a constant.
    total = per_id.agg(F.sum("approx_lines")).scalar()
    heavy = F.when(F.col("satellite_id").isNull(), F.lit(False)).otherwise(F.col("approx_lines") >= F.lit(share) * total)
    return per_id.where(heavy).select("satellite_id", "approx_lines")


def station_quality_daily(file_stats: DataFrame) -> DataFrame:
    """Per station and receive date: received, invalid, duplicates and their rates."""
    dated = file_stats.withColumn("receive_date", path_receive_date())
    out = dated.groupBy("station", "receive_date").agg(
        F.sum("received").cast("bigint").alias("received"),
        F.sum("invalid").cast("bigint").alias("invalid"),
        F.sum("duplicates").cast("bigint").alias("duplicates"),
    )
    return out.where(F.col("received") > 0).select(
        "station",
        "receive_date",
        "received",
        "invalid",
        "duplicates",
        (F.col("invalid") / F.col("received")).cast("double").alias("reject_rate"),
        (F.col("duplicates") / F.col("received")).cast("double").alias("duplicate_rate"),
    )


def rejection_breakdown(validated: DataFrame) -> DataFrame:
    """Rejected lines per (station, error_field, error_code) and their share of the station's rejects."""
    rejected = validated.where(~F.col("valid"))
    out = rejected.groupBy("station", "error_field", "error_code").agg(F.count(F.lit(1)).alias("rejected"))
    per_station = Window.partitionBy("station")
    return out.withColumn("share", (F.col("rejected") / F.sum("rejected").over(per_station)).cast("double"))


def duplicate_conflicts(valid: DataFrame) -> DataFrame:
    """Keys with two or more valid lines whose values differ, and the copy the ingest kept."""
    key = ["satellite_id", "timestamp"]
    # Level 1: one row per (key, value combination), with its first line.
    variants = valid.groupBy(*key, *VALUE_FIELDS).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min(F.struct("source_file", "line_number", "battery_voltage")).alias("_first"),
    )
    # Level 2: per key.
    per_key = variants.groupBy(*key).agg(
        F.sum("_lines").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        F.min("_first").alias("_kept"),
    )
    return per_key.where(F.col("variants") >= 2).select(
        *key,
        "copies",
        "variants",
        F.col("_kept.source_file").alias("kept_file"),
        F.col("_kept.line_number").alias("kept_line"),
        F.col("_kept.battery_voltage").alias("kept_voltage"),
    )


def store_conflicts(accepted: DataFrame, stored_distinct: DataFrame) -> DataFrame:
    """Accepted readings whose key is stored with different values, and how many fields differ."""
    key = ["satellite_id", "timestamp"]
    line = accepted.select(*key, *[F.col(f).alias(f"l_{f}") for f in VALUE_FIELDS])
    store = stored_distinct.select(*key, *[F.col(f).alias(f"s_{f}") for f in VALUE_FIELDS])
    both = line.join(store, key)
    diffs = [(~F.col(f"l_{f}").eqNullSafe(F.col(f"s_{f}"))).cast("int") for f in VALUE_FIELDS]
    differing = diffs[0]
    for d in diffs[1:]:
        differing = differing + d
    return both.select(
        *key,
        F.col("s_battery_voltage").alias("stored_voltage"),
        F.col("l_battery_voltage").alias("line_voltage"),
        F.col("s_operating_mode").alias("stored_mode"),
        F.col("l_operating_mode").alias("line_mode"),
        differing.cast("int").alias("differing_fields"),
    ).where(F.col("differing_fields") > 0)


def lost_readings(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """Readings named by rejected lines that no valid line and no stored row holds.

    ``checked`` are validated lines with the names of rejects. One pass over
    them tells both how often a reading was rejected and whether it was ever
    valid.
    """
    rejected = ~F.col("valid")
    lines = checked.select(
        F.coalesce("satellite_id", "named_satellite").alias("satellite_id"),
        F.coalesce("timestamp", "named_instant").alias("timestamp"),
        "valid",
        F.when(rejected, F.col("received_at")).alias("received_at"),
        F.when(rejected, F.struct("source_file", "line_number", "error_field", "error_code")).alias("reject"),
    ).where(F.col("satellite_id").isNotNull() & F.col("timestamp").isNotNull())
    per_reading = lines.groupBy("satellite_id", "timestamp").agg(
        F.count("reject").alias("rejected_lines"),
        F.count_if("valid").alias("valid_lines"),
        F.min("received_at").alias("first_received_at"),
        F.min("reject").alias("first"),
    )
    lost = per_reading.where("valid_lines = 0").join(
        stored.select("satellite_id", "timestamp"), ["satellite_id", "timestamp"], "left_anti"
    )
    return lost.select(
        "satellite_id", "timestamp", "rejected_lines", "first_received_at", "first.error_field", "first.error_code"
    )


def landing_fields(scanned: DataFrame) -> DataFrame:
    """Fields of the lines' JSON objects by type: lines, stations, and first and last time received.

    Only the outermost object's own keys are listed, and a repeated key counts
    with its last value. Lines that aren't one JSON object are left out.
    """
    documents = with_document(scanned).where(F.col("document").isNotNull())
    fields = documents.select("station", "received_at", F.explode(F.try_variant_get("document", "$", "map<string,variant>")).alias("field", "value"))
    kind = F.schema_of_variant("value")
    json_type = (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.isNull() | (kind == "VOID"), "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )
    by_station = fields.groupBy("field", json_type.alias("json_type"), "station").agg(
        F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    return by_station.groupBy("field", "json_type").agg(
        F.sum("lines").alias("lines"),
        F.count("station").alias("stations"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
    )
