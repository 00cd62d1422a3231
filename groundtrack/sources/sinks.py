"""Writers for JSON Lines and Parquet outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtrack import contract
from groundtrack.sources.store import written_rows

# Timestamps are written in UTC with six fraction digits and an explicit offset.
JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'", "ignoreNullFields": "false"}


def reading_lines(readings: DataFrame) -> DataFrame:
    """One compact JSON object per reading, fields in contract order: column ``line``."""
    record = F.struct(*[F.col(f) for f in contract.READING_FIELDS])
    return readings.select(F.to_json(record, JSON_OPTIONS).alias("line"))


def write_jsonl(lines: DataFrame, path: str) -> int:
    """Replace the folder at ``path`` with the ``line`` column as text files; returns lines written."""
    lines.select("line").write.mode("overwrite").text(path)
    return written_rows(lines.sparkSession, path, "text")


def write_parquet(df: DataFrame, path: str) -> int:
    """Replace the Parquet folder at ``path``; returns rows written."""
    df.write.mode("overwrite").parquet(path)
    return written_rows(df.sparkSession, path)
