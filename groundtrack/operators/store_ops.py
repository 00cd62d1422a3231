"""Changes to the stored table: compaction, merge of new readings, period replacement."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtrack import contract
from groundtrack.functions.timecols import instant_literal, utc_date
from groundtrack.sources.day_store import DayStore

KEY = ["satellite_id", "timestamp"]
STORED_COLUMNS = [*contract.READING_FIELDS, "loaded_at"]


def compact(stored: DataFrame) -> DataFrame:
    """The stored table without exact repeated rows."""
    return stored.select(*STORED_COLUMNS).distinct()


def compact_days(store: DayStore) -> None:
    """Drop exact repeated rows from the days that may hold some."""
    repeated = store.repeated_days()
    if repeated:
        store.replace_days(compact(store.read(repeated)), repeated, distinct=True)


def merge_new_readings(
    store: DayStore, accepted: DataFrame, load_time: datetime, days: Iterable[date] | None = None
) -> dict[date, int]:
    """Insert readings whose key the store lacks; returns how many each day gained.

    Only the days of ``accepted`` are looked up; ``days`` names them if they are
    known. New readings are added beside those a day holds, and only days with
    exact repeats or very many folders are rewritten. Stored keys keep their
    stored row. As the result depends on the two inputs alone, a merge that runs
    again or is restarted after a stop gives the same table.
    """
    if days is None:
        days = {r[0] for r in accepted.select(utc_date("timestamp")).distinct().collect()}
    known = store.read(days).select(*KEY)
    new = accepted.select(*contract.READING_FIELDS).join(known, KEY, "left_anti").withColumn("loaded_at", instant_literal(load_time))
    renewed = store.repeated_days() | store.scattered_days()
    return store.add(new, renewed, compact(store.read(renewed)) if renewed else None)


def replace_period(store: DayStore, accepted: DataFrame, first_day: date, last_day: date, load_time: datetime) -> None:
    """Put the accepted readings of [first_day, last_day] in the place of all stored rows of these days."""
    inside = accepted.where(utc_date("timestamp").between(F.lit(first_day), F.lit(last_day)))
    inside = inside.select(*contract.READING_FIELDS).withColumn("loaded_at", instant_literal(load_time))
    days = [first_day + timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    store.replace_days(inside, days, distinct=True)
