"""A Parquet table that is replaced atomically.

Each replacement writes a complete new version folder; Spark's commit
protocol writes ``_SUCCESS`` only after every task has committed. Readers
pick the newest version holding that marker, so they see either the old or
the new table, never a mix, and a failed write leaves the old version
readable. Old versions are left in place for the operator's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NothingIngestedError(RuntimeError):
    """Raised when a stored table is read before anything was ingested into it."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (a staging table); never call it on input paths."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def written_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """Rows in a folder just written; Parquet answers from its file footers."""
    return spark.read.format(fmt).load(path).count()


def folders(spark: SparkSession, root: str, prefix: str, committed: bool = True) -> list[str]:
    """Names of the folders in ``root`` that start with ``prefix``, sorted.

    Only those whose write was completed count, unless ``committed`` is false.
    """
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith(prefix)]
    return sorted(p.getName() for p in found if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


class VersionedTable:
    """A named table under ``root`` whose versions are folders ``v-<number>-<id>``.

    Numbers go up by one from the last folder, so the order of versions does
    not depend on anyone's clock.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        return folders(self.spark, self.root, "v-")

    def current_path(self) -> str | None:
        versions = self.versions()
        return f"{self.root}/{versions[-1]}" if versions else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise NothingIngestedError(f"nothing has been ingested yet: no stored table at {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the new current version; returns the number of rows written."""
        begun = folders(self.spark, self.root, "v-", committed=False)
        number = int(begun[-1].split("-")[1]) + 1 if begun else 1
        version = f"{self.root}/v-{number:015d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(version)
        return written_rows(self.spark, version)


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint directory for intermediate tables."""
    from groundtrack.session import checkpoint_dir

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
