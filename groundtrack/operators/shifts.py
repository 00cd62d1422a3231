"""Level shifts of single sensors, and readings that are unusual in combination."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtrack.functions.timecols import utc_date
from groundtrack.operators.statistics import DRIFT_FIELDS

# Gaps this close to the largest, as a share of it, count as equal to it.
TIE = 1e-6

# A correlation matrix whose smallest eigenvalue lies below this has no usable inverse.
SINGULAR = 1e-10


def change_points(readings: DataFrame, fields: tuple[str, ...] = DRIFT_FIELDS) -> DataFrame:
    """When the level of each satellite's sensors shifted most: ``changed_at``, the means around it and ``strength``.

    The sum of a series' first k values is compared with k times its mean. The
    shift lies where they differ most. Running sums are taken within a day and
    moved by the sum of all earlier days, so no task holds a whole satellite.
    Series with one value throughout have no row.
    """
    days = readings.withColumn("day", utc_date("timestamp"))
    daily = days.groupBy("satellite_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_at"), *[F.sum(f).alias(f) for f in fields]
    )
    series = Window.partitionBy("satellite_id").orderBy("day")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    before = daily.select(
        "satellite_id",
        "day",
        F.lead("first_at").over(series).alias("next_day_at"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in ("n", *fields)],
    )
    whole = readings.groupBy("satellite_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.struct(F.sum(f).alias("sum"), F.stddev_pop(f).alias("sd"), (F.min(f) < F.max(f)).alias("varies")).alias(f"all_{f}") for f in fields],
    )
    inside = Window.partitionBy("satellite_id", "day").orderBy("timestamp", *fields)
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    sums = days.select(
        "satellite_id",
        "day",
        F.lead("timestamp").over(inside).alias("next_at"),
        F.count(F.lit(1)).over(running).alias("k"),
        *[F.sum(f).over(running).alias(f) for f in fields],
    )
    k = F.col("before_n") + F.col("k")
    placed = (
        sums.join(before, ["satellite_id", "day"])
        .join(whole, "satellite_id")
        .where(k < F.col("readings"))
        .select(
            "satellite_id",
            "readings",
            k.alias("k"),
            F.coalesce("next_at", "next_day_at").alias("changed_at"),
            *[
                F.struct((F.col(f"before_{f}") + F.col(f)).alias("head"), F.col(f"all_{f}").alias("whole")).alias(f)
                for f in fields
            ],
        )
    )

    def gap(field: str) -> Column:
        return F.abs(F.col(field).head - F.col("k") * F.col(field).whole.sum / F.col("readings"))

    largest = placed.groupBy("satellite_id").agg(*[F.max(gap(f)).alias(f"most_{f}") for f in fields])
    # The first place whose gap is as good as the largest.
    chosen = placed.join(largest, "satellite_id").groupBy("satellite_id", "readings").agg(
        *[
            F.min(F.when(gap(f) >= F.col(f"most_{f}") * (1 - TIE), F.struct("k", "changed_at", gap(f).alias("gap"), F.col(f).alias("sums")))).alias(f)
            for f in fields
        ]
    )
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("at")) for f in fields])
    total = F.col("at.sums.whole.sum")
    return chosen.select("satellite_id", "readings", F.inline(entries)).where("at.sums.whole.varies").select(
        "satellite_id",
        "field",
        "readings",
        "at.changed_at",
        (F.col("at.sums.head") / F.col("at.k")).alias("mean_before"),
        ((total - F.col("at.sums.head")) / (F.col("readings") - F.col("at.k"))).alias("mean_after"),
        (F.col("at.gap") / (F.col("at.sums.whole.sd") * F.sqrt("readings"))).alias("strength"),
    )


def joint_outliers(readings: DataFrame, min_distance: float = 5.0, fields: tuple[str, ...] = DRIFT_FIELDS) -> DataFrame:
    """Readings whose values are far from the fleet's centre by Mahalanobis distance.

    Means and covariances come from one aggregate. They are turned into weights
    with which each reading's distance is a plain sum of squares.
    ``largest_deviation`` is the farthest any single field lies out, in standard
    deviations. Fields with one value throughout are left out. Where fields
    determine one another there is no distance and so no row.
    """
    pairs = [(a, b) for i, a in enumerate(fields) for b in fields[:i]]
    row = readings.agg(
        *[F.struct(F.avg(f).alias("mean"), F.stddev_samp(f).alias("sd"), (F.min(f) < F.max(f)).alias("varies")).alias(f) for f in fields],
        *[F.covar_samp(a, b).alias(f"{a}~{b}") for a, b in pairs],
    ).first()
    used = [f for f in fields if row[f].varies]
    correlation = np.eye(len(used))
    for i, a in enumerate(used):
        for j, b in enumerate(used[:i]):
            correlation[i, j] = correlation[j, i] = row[f"{a}~{b}"] / (row[a].sd * row[b].sd)
    if not used or np.linalg.eigvalsh(correlation)[0] < SINGULAR:
        usable, weights = F.lit(False), np.eye(len(used))
    else:
        usable, weights = F.lit(True), np.linalg.inv(np.linalg.cholesky(correlation))
    scores = [(F.col(f) - row[f].mean) / row[f].sd for f in used]
    scaled = readings.where(usable).select("satellite_id", "timestamp", *[s.alias(f) for s, f in zip(scores, used)])
    zero = F.lit(0.0)
    parts = [reduce(Column.__add__, [F.col(f) * float(w) for f, w in zip(used[: i + 1], line)]) for i, line in enumerate(weights)]
    distance = F.sqrt(reduce(Column.__add__, [p * p for p in parts], zero))
    deviation = F.greatest(zero, zero, *[F.abs(F.col(f)) for f in used])
    return scaled.select("satellite_id", "timestamp", distance.alias("distance"), deviation.alias("largest_deviation")).where(
        F.col("distance") > min_distance
    )
