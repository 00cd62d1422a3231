"""A Parquet table kept by UTC day, of which single days are replaced.

A manifest, a small JSON file, lists the folders that hold each day's rows. A
change writes new folders for the days it touches, in the place of their old ones
or, where it only adds rows, beside them, and then a new manifest. Readers follow the newest manifest, so they see a change as
a whole or not at all, and days that a change leaves alone are never rewritten.
One job at a time may change a store. Folders of earlier manifests are left in
place for the operator's retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundtrack.functions.timecols import utc_date
from groundtrack.sources.store import NothingIngestedError, _fs

DAY = "observation_day"
MANIFEST = "manifest-"
# A day that was added to so often is written anew as one folder.
MOST_FOLDERS = 32


def _folders(entry: dict) -> list[str]:
    return [*entry.get("earlier", []), entry["folder"]]


class DayStore:
    """Readings under ``root``, by the UTC day of their ``timestamp``.

    A manifest's ``days`` map each day to the ``folder`` written last, the
    ``earlier`` ones that still count, its number of ``rows`` and whether they
    are known to be ``distinct``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        fs, path, _ = _fs(self.spark, self.root)
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith(MANIFEST))

    def exists(self) -> bool:
        return bool(self.versions())

    def current_path(self) -> str | None:
        versions = self.versions()
        return f"{self.root}/{versions[-1]}" if versions else None

    def manifest(self) -> dict:
        path = self.current_path()
        if path is None:
            raise NothingIngestedError(f"nothing has been ingested yet: no stored table at {self.root}")
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def days(self) -> dict[date, dict]:
        return {date.fromisoformat(day): entry for day, entry in self.manifest()["days"].items()}

    def repeated_days(self) -> set[date]:
        """Days that may hold exact repeated rows."""
        return {day for day, entry in self.days().items() if not entry["distinct"]}

    def scattered_days(self) -> set[date]:
        """Days whose rows lie in so many folders that they should be written anew."""
        return {day for day, entry in self.days().items() if len(_folders(entry)) >= MOST_FOLDERS}

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """The rows of all days or of the given ones; other days' files aren't opened."""
        manifest = self.manifest()
        wanted = None if days is None else {day.isoformat() for day in days}
        folders = [f for day, entry in manifest["days"].items() if wanted is None or day in wanted for f in _folders(entry)]
        schema = StructType.fromJson(manifest["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def replace(self, df: DataFrame, distinct: bool = False) -> None:
        """Replace all days."""
        self._commit(df.schema, self._write(df, distinct))

    def replace_days(self, df: DataFrame, days: Iterable[date], distinct: bool = False) -> None:
        """Put ``df`` in the place of all rows of ``days``. All its rows must lie in these days."""
        manifest = self.manifest()
        gone = {day.isoformat() for day in days}
        kept = {day: entry for day, entry in manifest["days"].items() if day not in gone}
        written = self._write(df, distinct)
        if not written.keys() <= gone:
            raise ValueError(f"rows outside the days to replace: {sorted(written.keys() - gone)}")
        self._commit(StructType.fromJson(manifest["schema"]), kept | written)

    def add(self, df: DataFrame, renewed: Iterable[date] = (), rows: DataFrame | None = None) -> dict[date, int]:
        """Add distinct rows that the store lacks; returns how many each day gained.

        What the days hold already isn't written again, except that the distinct
        ``rows`` take the place of all rows of the days ``renewed`` in the same change.
        """
        manifest = self.manifest()
        gone = {day.isoformat() for day in renewed}
        days = {day: entry for day, entry in manifest["days"].items() if day not in gone}
        if gone:
            days |= self._write(rows, distinct=True)
        added = self._write(df, distinct=True)
        for day, entry in added.items():
            held = days.get(day)
            if held:
                total, distinct = held["rows"] + entry["rows"], held["distinct"]
                entry = entry | {"earlier": _folders(held), "rows": total, "distinct": distinct}
            days[day] = entry
        if gone or added:
            self._commit(StructType.fromJson(manifest["schema"]), days)
        return {date.fromisoformat(day): entry["rows"] for day, entry in added.items()}

    def _write(self, df: DataFrame, distinct: bool) -> dict[str, dict]:
        folder = f"data/{uuid.uuid4().hex}"
        target = f"{self.root}/{folder}"
        # A day makes one file, or several once it is large.
        df.withColumn(DAY, utc_date("timestamp")).hint("rebalance", DAY).write.partitionBy(DAY).parquet(target)
        schema = StructType.fromJson(df.schema.jsonValue()).add(DAY, "date")
        counts = self.spark.read.schema(schema).parquet(target).groupBy(DAY).agg(F.count(F.lit(1)).alias("rows")).collect()
        return {
            r[DAY].isoformat(): {"folder": f"{folder}/{DAY}={r[DAY].isoformat()}", "rows": r["rows"], "distinct": distinct}
            for r in counts
        }

    def _commit(self, schema: StructType, days: dict[str, dict]) -> None:
        versions = self.versions()
        number = int(versions[-1][len(MANIFEST) : -len(".json")]) + 1 if versions else 1
        text = json.dumps({"schema": schema.jsonValue(), "days": dict(sorted(days.items()))})
        fs, begun, jvm = _fs(self.spark, f"{self.root}/new-{uuid.uuid4().hex}")
        stream = fs.create(begun)
        stream.write(bytearray(text.encode()))
        stream.close()
        target = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{MANIFEST}{number:015d}.json")
        if fs.exists(target) or not fs.rename(begun, target):
            raise RuntimeError(f"another job changed the store at {self.root}")
