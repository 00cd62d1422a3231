"""Synthetic telemetry jobs driven by the generation request table."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack import contract, session
from groundtrack.operators import anomalies, ingest, synthetic
from groundtrack.plans.landing import staged
from groundtrack.sources import landing, tables

VALIDATE_GENERATION_REQUESTS_SQL = """
SELECT request_id,
  CASE WHEN satellites IS NULL OR satellites < 1 THEN 'satellites'
       WHEN records IS NULL OR records < 0 THEN 'records'
       WHEN seed IS NULL THEN 'seed'
       WHEN coalesce(anomaly_probability, 0.03) NOT BETWEEN 0 AND 1 THEN 'anomaly_probability'
       WHEN coalesce(invalid_probability, 0.01) NOT BETWEEN 0 AND 1 THEN 'invalid_probability'
       WHEN coalesce(duplicate_probability, 0.01) NOT BETWEEN 0 AND 1 THEN 'duplicate_probability' END AS problem,
  satellites <= 999 AS ids_fit
FROM generation_requests"""

# The same text with ``valid`` derived from ``problem``, in output column order.
VALIDATE_GENERATION_REQUESTS_SQL = f"""
SELECT request_id, problem IS NULL AS valid, problem, ids_fit FROM ({VALIDATE_GENERATION_REQUESTS_SQL})"""

FILE_ROWS = 250_000

# Synthetic clocks may run past the present; no reading of theirs lies after this.
LAST_INSTANT = datetime(9999, 1, 1, tzinfo=timezone.utc)

READING_COLUMNS = ["request_id", "row_index", *contract.READING_FIELDS]


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    return tables.read_table(spark, data_dir, "generation_requests")


def validate_generation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return synthetic.validate_requests(_requests(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return synthetic.synthetic_table(synthetic.runnable_requests(_requests(spark, data_dir)))


def synthetic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean seeded readings for every valid request."""
    return _clean(spark, data_dir).select(*READING_COLUMNS)


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return synthetic.inject_outliers(_clean(spark, data_dir)).select(*READING_COLUMNS, "outlier")


def _corrupted(spark: SparkSession, data_dir: str) -> DataFrame:
    return synthetic.inject_corruption(synthetic.inject_outliers(_clean(spark, data_dir)))


def inject_corruption(spark: SparkSession, data_dir: str) -> DataFrame:
    return _corrupted(spark, data_dir).select("request_id", "row_index", "raw", "corruption")


def inject_retransmits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupted lines, a share of them replaced by copies of an earlier line."""
    return synthetic.retransmitted_lines(synthetic.runnable_requests(_requests(spark, data_dir)))


def generate_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write JSON Lines for every valid request under ``out_dir/request_id=<id>/block=<n>/``.

    Each ``FILE_ROWS`` row indices become one file, sorted by row index, and
    block folders are zero-padded, so path order then line order is row
    order. Returns per-request line and file counts of the written files.
    """
    target = out_dir or f"{session.workspace(spark)}/generated"
    _write_lines(spark, data_dir, target)
    written = spark.read.text(target)
    return written.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(F.col("_metadata.file_path")).alias("files")
    )


def _write_lines(spark: SparkSession, data_dir: str, target: str) -> None:
    lines = inject_retransmits(spark, data_dir)
    block = F.lpad(F.floor(F.col("row_index") / FILE_ROWS).cast("string"), 9, "0")
    (
        lines.withColumn("block", block)
        .repartition("request_id", "block")
        .sortWithinPartitions("request_id", "block", "row_index")
        .select("request_id", "block", F.col("raw").alias("value"))
        .write.mode("overwrite")
        .partitionBy("request_id", "block")
        .text(target)
    )


def generate_then_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each valid request's telemetry, ingest the written files and report quality and anomaly counts.

    Every request is a feed of its own: readings that two requests share are no
    duplicates. ``out_dir``, a new folder, gets the JSON Lines in ``lines``, the
    accepted readings by request in ``stored_readings``, and the ``report``.
    """
    root = out_dir or f"{session.workspace(spark)}/generated-feeds/{uuid.uuid4().hex}"
    requests = synthetic.runnable_requests(_requests(spark, data_dir)).select("request_id")
    _write_lines(spark, data_dir, f"{root}/lines")
    feed = F.regexp_extract("source_file", "/request_id=(-?[0-9]+)/", 1).cast("bigint")
    lines = landing.read_jsonl_lines(spark, f"{root}/lines").withColumn("request_id", feed)
    with staged(ingest.validated_lines(lines, LAST_INSTANT).drop("text")) as checked:
        accepted = ingest.first_valid_per_key(checked, feed=("request_id",))
        accepted.hint("rebalance", "request_id").write.partitionBy("request_id").parquet(f"{root}/stored_readings")
        kept = spark.read.schema(accepted.schema).parquet(f"{root}/stored_readings")
        counts = [
            checked.groupBy("request_id").agg(F.count(F.lit(1)).alias("received"), F.count_if(~F.col("valid")).alias("invalid")),
            kept.groupBy("request_id").agg(F.count(F.lit(1)).alias("valid")),
            anomalies.threshold_anomalies(kept, keep=("request_id",)).groupBy("request_id").agg(F.count(F.lit(1)).alias("anomalies")),
        ]
        report = requests
        for count in counts:
            report = report.join(count, "request_id", "left")
        report = report.na.fill(0).withColumn("duplicates", F.col("received") - F.col("valid") - F.col("invalid"))
        report = report.select("request_id", "received", "valid", "invalid", "duplicates", "anomalies")
        report.write.parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")
