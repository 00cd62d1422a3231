"""Inputs shared by the jobs, read from a data folder of Parquet tables."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from groundtrack import session
from groundtrack.operators import ingest, readings, store_ops
from groundtrack.sources import tables
from groundtrack.sources.day_store import DayStore

# The landing feed ends here; readings observed later are in its future.
AS_OF = datetime(2025, 5, 1, tzinfo=timezone.utc)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer tasks than the session has cores.

    Large inputs already split into many tasks and are left alone; a small
    file with few row groups would otherwise leave most cores idle during
    CPU-heavy parsing.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    return tables.stored_readings(spark, data_dir)


def store_at(spark: SparkSession, data_dir: str, root: str | None, compacted: bool = False) -> DayStore:
    """The store to change; a new one in the workspace without ``root``.

    A store without any version yet starts with the stored readings of
    ``data_dir``, without exact repeated rows if ``compacted``.
    """
    session.configure(spark)
    store = DayStore(spark, root or f"{session.workspace(spark)}/stores/{uuid.uuid4().hex}")
    if not store.exists():
        rows = stored(spark, data_dir)
        store.replace(store_ops.compact(rows) if compacted else rows, distinct=compacted)
    return store


def distinct_readings(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Distinct stored readings, optionally only the key and ``columns``."""
    return readings.distinct_readings(stored(spark, data_dir), columns)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    return spread(tables.telemetry_lines(spark, data_dir))


def validated(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, **options) -> DataFrame:
    return ingest.validated_lines(landing_lines(spark, data_dir), as_of, **options)


def valid_lines(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    from pyspark.sql import functions as F

    return validated(spark, data_dir, as_of).where(F.col("valid"))


def accepted(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return ingest.first_valid_per_key(validated(spark, data_dir, as_of))
