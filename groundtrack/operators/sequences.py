"""Ordered-series building blocks that stay balanced when one series is huge.

A satellite's readings form one time series, and one satellite may send a
large share of all rows. A window partitioned by satellite alone would put
that whole series into one task. These helpers partition by the series key
*and* a time bucket (the UTC day by default), work inside each bucket, and
stitch bucket edges together through a small table with one row per
(series, bucket). Results are exactly those of an unbucketed window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtrack.functions.timecols import utc_date

BUCKET = "_bucket"


def day_bucket(order: str) -> Column:
    return utc_date(order)


def with_neighbor(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    columns: Sequence[str],
    direction: str = "previous",
    bucket: Column | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Add the previous (or next) row's ``order`` and ``columns`` within each series.

    New columns are ``<prefix><name>`` (prefix ``prev_`` or ``next_``); they
    are null for the first (last) row of a series. ``order`` must be non-null
    and unique within a series.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix or ("prev_" if direction == "previous" else "next_")
    carried = [order, *[c for c in columns if c != order]]
    bucketed = df.withColumn(BUCKET, bucket if bucket is not None else day_bucket(order))
    inner = Window.partitionBy(*by, BUCKET).orderBy(order)
    shift, other = (F.lag, F.lead) if direction == "previous" else (F.lead, F.lag)
    local = bucketed.select(
        *bucketed.columns,
        *[shift(c).over(inner).alias(f"_n_{c}") for c in carried],
        other(order).over(inner).alias("_o"),
    )
    # ``order`` is never null, so a missing neighbour marks the bucket's edge:
    # ``_edge`` is the end that needs a carried value, ``_o`` null the end
    # that supplies one. The edge table comes from the windowed rows, so it
    # shares their shuffle instead of reading the input again.
    local = local.withColumn("_edge", F.col(f"_n_{order}").isNull())
    ends = local.where(F.col("_o").isNull()).select(*by, BUCKET, F.struct(*carried).alias("_end"))
    across = Window.partitionBy(*by).orderBy(BUCKET)
    carry = ends.select(*by, BUCKET, shift("_end").over(across).alias("_carry"))
    joined = local.join(carry, [*by, BUCKET], "left")
    out = joined.select(
        *df.columns,
        BUCKET,
        *[F.when(F.col("_edge"), F.col(f"_carry.{c}")).otherwise(F.col(f"_n_{c}")).alias(f"{prefix}{c}") for c in carried],
    )
    return out.drop(BUCKET)


def session_start(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    starts: dict[str, Column],
    bucket: Column | None = None,
) -> DataFrame:
    """For each name -> start condition, add the ``order`` value of the latest row at or before
    this one (within the series) where the condition holds.

    The first row of a series must satisfy its condition for every row to get a start.
    """
    bucketed = df.withColumn(BUCKET, bucket if bucket is not None else day_bucket(order))
    marks = {name: F.when(cond, F.col(order)) for name, cond in starts.items()}
    bucketed = bucketed.select(*bucketed.columns, *[m.alias(f"_mark_{n}") for n, m in marks.items()])
    inner = Window.partitionBy(*by, BUCKET).orderBy(order)
    running = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select(
        *bucketed.columns,
        *[F.max(f"_mark_{n}").over(running).alias(f"_local_{n}") for n in marks],
        F.lead(order).over(inner).alias("_next"),
    )
    # At a bucket's last row the running maximum is the bucket's maximum.
    per_bucket = local.where(F.col("_next").isNull()).select(*by, BUCKET, *[F.col(f"_local_{n}").alias(f"_bmax_{n}") for n in marks])
    earlier = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*by, BUCKET, *[F.max(f"_bmax_{n}").over(earlier).alias(f"_carry_{n}") for n in marks])
    joined = local.join(carry, [*by, BUCKET], "left")
    return joined.select(
        *df.columns, *[F.coalesce(F.col(f"_local_{n}"), F.col(f"_carry_{n}")).alias(n) for n in marks]
    )


def sessions(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    max_gap_seconds: float,
    bucket: Column | None = None,
    name: str = "session_start",
) -> DataFrame:
    """Tag each row with the start of its session: a new session begins at a series'
    first row and whenever more than ``max_gap_seconds`` passed since the previous row."""
    with_prev = with_neighbor(df, by, order, [], "previous", bucket, prefix="_sp_")
    gap = (F.unix_micros(F.col(order)) - F.unix_micros(F.col(f"_sp_{order}"))) / 1e6
    is_start = F.col(f"_sp_{order}").isNull() | (gap > F.lit(float(max_gap_seconds)))
    tagged = session_start(with_prev, by, order, {name: is_start}, bucket)
    return tagged.drop(f"_sp_{order}")


def trailing_window(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    length_seconds: int,
    aggregates: dict[str, Column],
) -> DataFrame:
    """Aggregate each row's series over the half-open interval (order - length, order].

    Each row is copied as context into every later day that the window spans,
    so each bucket holds every row its windows need.
    """
    length_micros = int(length_seconds) * 1_000_000
    micros = F.unix_micros(F.col(order))
    day = F.floor(micros / F.lit(86_400_000_000))
    days_spanned = -(-length_micros // 86_400_000_000)
    own = df.select(*df.columns, day.alias(BUCKET), F.lit(False).alias("_context"))
    context = df.select(
        *df.columns, F.explode(F.sequence(day + 1, day + days_spanned)).alias(BUCKET), F.lit(True).alias("_context")
    ).where(micros > F.col(BUCKET) * F.lit(86_400_000_000) - F.lit(length_micros))
    both = own.unionByName(context)
    window = (
        Window.partitionBy(*by, BUCKET)
        .orderBy(F.unix_micros(F.col(order)))
        .rangeBetween(-(length_micros - 1), 0)
    )
    out = both.select(*both.columns, *[agg.over(window).alias(name) for name, agg in aggregates.items()])
    return out.where(~F.col("_context")).drop(BUCKET, "_context")
