"""Ingest operators: quarantine, first-copy dedup and quality counts.

Dedup keeps, for each (satellite_id, UTC instant), the first *valid* line in
(source_file, line_number) order. It is a row_number() = 1 filter over a
window partitioned by the key, which Spark plans with a partial group limit
before the shuffle: every map task forwards at most one line per key, so a
reading re-sent millions of times still reaches its reducer as a handful of
rows. Invalid lines never take part, so they cannot claim a key.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtrack import contract
from groundtrack.operators.validation import reason, validate
from groundtrack.sources.landing import line_scan

KEY = ("satellite_id", "timestamp")
ACCEPTED_COLUMNS = (*contract.READING_FIELDS, "source_file", "line_number")


def validated_lines(lines: DataFrame, as_of: datetime | None = None, keep_blank: bool = False, **options) -> DataFrame:
    """line_scan then validate: one row per non-blank line with its verdict and typed fields.

    Readings observed after ``as_of``, by default the present, are rejected.
    With ``keep_blank``, blank lines are there too, with an empty ``text``.
    """
    return validate(line_scan(lines, keep_blank), as_of or datetime.now(timezone.utc), **options)


def validation_report(validated: DataFrame) -> DataFrame:
    """Verdict per non-blank line: source_file, line_number, valid, error_field, error_code."""
    return validated.select("source_file", "line_number", "valid", "error_field", "error_code")


def quarantine(validated: DataFrame) -> DataFrame:
    """Every rejected line with its location, stripped text, error and reason."""
    return validated.where(~F.col("valid")).select(
        "source_file",
        "line_number",
        F.col("text").alias("raw"),
        "error_field",
        "error_code",
        reason().alias("reason"),
    )


def first_valid_per_key(validated: DataFrame, extra: tuple[str, ...] = (), feed: tuple[str, ...] = ()) -> DataFrame:
    """The first valid line of each (satellite_id, timestamp), later copies dropped.

    The columns ``feed`` tell separate feeds apart; one never holds copies of another's readings.
    """
    order = Window.partitionBy(*feed, *KEY).orderBy("source_file", "line_number")
    keep = (*ACCEPTED_COLUMNS, *extra, *feed)
    return (
        validated.where(F.col("valid"))
        .select(*keep)
        .withColumn("_copy_rank", F.row_number().over(order))
        .where(F.col("_copy_rank") == 1)
        .drop("_copy_rank")
    )


def ingestion_stats(validated: DataFrame) -> DataFrame:
    """One row: received, valid (after dedup), invalid and duplicates; zeros on empty input.

    Lines are counted per reading first. Rejected lines have no key and meet in
    one group, which every task adds up before the shuffle.
    """
    counted = validated.groupBy(*KEY).agg(F.count(F.lit(1)).alias("lines"))
    keyed = F.col("satellite_id").isNotNull()

    def total(lines) -> Column:
        return F.coalesce(F.sum(lines), F.lit(0)).cast("bigint")

    return counted.agg(
        total("lines").alias("received"),
        F.count_if(keyed).alias("valid"),
        total(F.when(~keyed, F.col("lines"))).alias("invalid"),
        total(F.when(keyed, F.col("lines") - 1)).alias("duplicates"),
    )


def file_ingestion_stats(lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The same counts per landing file, with its ``station`` and physical ``lines``.

    A reading counts as valid in the first file that holds it, by path, and as a
    duplicate in all others. Blank lines count among ``lines`` alone.
    """
    checked = validate(line_scan(lines, keep_blank=True), as_of or datetime.now(timezone.utc))
    counted = checked.groupBy("source_file", *KEY).agg(
        F.first("station").alias("station"), F.count(F.lit(1)).alias("lines"), F.count_if(F.length("text") == 0).alias("blank")
    )
    keyed = F.col("satellite_id").isNotNull()
    # Rejected lines have no key; their file keeps them from meeting in one task.
    copies = Window.partitionBy(*KEY, F.when(~keyed, F.col("source_file"))).orderBy("source_file")
    first = (keyed & (F.row_number().over(copies) == 1)).cast("int")
    return counted.withColumn("first", first).groupBy("source_file").agg(
        F.first("station").alias("station"),
        F.sum("lines").alias("lines"),
        F.sum(F.col("lines") - F.col("blank")).alias("received"),
        F.sum("first").alias("valid"),
        F.sum(F.when(keyed, F.lit(0)).otherwise(F.col("lines") - F.col("blank"))).alias("invalid"),
        F.sum(F.when(keyed, F.col("lines") - F.col("first")).otherwise(0)).alias("duplicates"),
    )
