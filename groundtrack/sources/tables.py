"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundtrack import contract
from groundtrack.sources.day_store import DayStore
from groundtrack.sources.store import VersionedTable, path_exists


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; a missing path fails with PATH_NOT_FOUND."""
    return spark.read.parquet(table_path(folder, name))


def stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The trusted store: the 12 reading fields and loaded_at, all rows as stored.

    It is ``<folder>/stored_readings.parquet`` or, where there is no such table,
    the current version of the table at ``<folder>/stored_readings``: an export,
    or the store that ingest keeps in its workspace.
    """
    if path_exists(spark, table_path(folder, "stored_readings")):
        df = read_table(spark, folder, "stored_readings")
    else:
        root = f"{folder.rstrip('/')}/stored_readings"
        export = VersionedTable(spark, root)
        df = export.read() if export.exists() else DayStore(spark, root).read()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in contract.STORED_SCHEMA.fields])


def telemetry_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw landing feed: one row per physical line of a landing file."""
    df = read_table(spark, folder, "telemetry_lines")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in contract.LINES_SCHEMA.fields])
