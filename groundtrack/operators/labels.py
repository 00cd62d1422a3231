"""Operator reviews: resolving verdicts, orphans and detector agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtrack.operators.anomalies import past_limits, profile_limits

KEY = ["satellite_id", "timestamp"]


def resolve_labels(labels: DataFrame) -> DataFrame:
    """One verdict per reading: the decided review with the latest reviewed_at (then label_id) wins."""
    decided = labels.where(F.col("is_incident").isNotNull())
    return decided.groupBy(*KEY).agg(
        F.max_by(F.struct("is_incident", "reviewer"), F.struct("reviewed_at", "label_id")).alias("_last"),
        F.count(F.lit(1)).alias("reviews"),
        ((F.count_if("is_incident") > 0) & (F.count_if(~F.col("is_incident")) > 0)).alias("conflicting"),
    ).select(
        *KEY,
        F.col("_last.is_incident").alias("is_incident"),
        F.col("_last.reviewer").alias("last_reviewer"),
        "reviews",
        "conflicting",
    )


def label_orphans(labels: DataFrame, stored: DataFrame) -> DataFrame:
    """Reviews whose (satellite_id, timestamp) matches no stored reading."""
    keys = stored.select(*KEY).distinct()
    return labels.join(keys, KEY, "left_anti").select("label_id", *KEY, "reviewer", "is_incident")


def judged_readings(resolved: DataFrame, readings: DataFrame) -> DataFrame:
    """Resolved verdicts of readings that exist in the store, with the readings' values."""
    return readings.join(resolved.select(*KEY, "is_incident"), KEY)


def detector_agreement(judged: DataFrame, rules: DataFrame) -> DataFrame:
    """Per profile: judged readings, confusion counts, precision and recall against verdicts."""
    past = past_limits(judged, profile_limits(rules), (*KEY, "is_incident"))
    hits = past.select("profile", *KEY, "is_incident").distinct().groupBy("profile").agg(
        F.count_if("is_incident").alias("true_pos"), F.count_if(~F.col("is_incident")).alias("false_pos")
    )
    total = judged.agg(F.count(F.lit(1))).scalar()
    incident_total = judged.agg(F.count_if("is_incident")).scalar()
    # Every profile is reported, also when it flags nothing or no judged reading exists.
    counts = rules.select("profile").distinct().join(hits, "profile", "left").select(
        "profile",
        total.alias("judged"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("true_pos", "false_pos")],
        incident_total.alias("_incidents"),
    )
    counts = counts.select(
        "profile",
        "judged",
        "true_pos",
        "false_pos",
        (F.col("_incidents") - F.col("true_pos")).alias("false_neg"),
        (F.col("judged") - F.col("_incidents") - F.col("false_pos")).alias("true_neg"),
    )
    flagged = F.col("true_pos") + F.col("false_pos")
    incidents = F.col("true_pos") + F.col("false_neg")
    return counts.select(
        "*",
        F.when(flagged > 0, F.col("true_pos") / flagged).cast("double").alias("precision"),
        F.when(incidents > 0, F.col("true_pos") / incidents).cast("double").alias("recall"),
    )
