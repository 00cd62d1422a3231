"""Jobs over the landing feed. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, time, timezone
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack import contract, session
from groundtrack.functions.timecols import instant_literal, utc_date
from groundtrack.operators import anomalies as anomaly_ops
from groundtrack.operators import ingest, landing_reports, series, store_ops
from groundtrack.operators import readings as reports
from groundtrack.plans.common import AS_OF, accepted, landing_lines, store_at, stored, valid_lines, validated
from groundtrack.plans.stored import compact_store
from groundtrack.sources import landing as landing_source
from groundtrack.sources.day_store import DayStore
from groundtrack.sources.store import VersionedTable, remove_own_folder, staging_path

LOAD_TIME = datetime(2025, 5, 2, tzinfo=timezone.utc)


@contextmanager
def staged(df: DataFrame, by: str | None = None) -> Iterator[DataFrame]:
    """``df`` written once to shared storage, in folders by the column ``by`` if given, and removed afterwards."""
    path = staging_path(df.sparkSession, "readings")
    try:
        (df.hint("rebalance", by).write.partitionBy(by) if by else df.write).parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove_own_folder(df.sparkSession, path)


def line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank landing lines with surrounding white space removed."""
    return landing_source.line_scan(landing_lines(spark, data_dir)).select("source_file", "line_number", "text")


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and first error of every non-blank landing line."""
    return ingest.validation_report(validated(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected lines with location, stripped text, error and reason; written as a table."""
    rejects = ingest.quarantine(validated(spark, data_dir))
    table = VersionedTable(spark, out_dir or f"{session.workspace(spark)}/quarantine")
    table.replace(rejects)
    return table.read()


def accepted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First valid line per (satellite_id, instant), typed, with its location."""
    return accepted(spark, data_dir)


def ingestion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines received, accepted, rejected and dropped as duplicates."""
    return ingest.ingestion_stats(validated(spark, data_dir))


def file_ingestion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest counts per landing file, duplicates decided across all files."""
    return ingest.file_ingestion_stats(landing_lines(spark, data_dir), AS_OF)


def station_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.station_quality_daily(file_ingestion_stats(spark, data_dir))


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.rejection_breakdown(validated(spark, data_dir))


def station_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.station_latency_percentiles(valid_lines(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.approx_latency_quantiles(valid_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.late_arrivals(valid_lines(spark, data_dir))


def approx_distinct_satellites_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.approx_distinct_satellites_daily(valid_lines(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.approx_distinct_keys(valid_lines(spark, data_dir))


def heavy_hitter_satellites(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.heavy_hitter_satellites(landing_source.line_scan(landing_lines(spark, data_dir)))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.duplicate_conflicts(valid_lines(spark, data_dir))


def store_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.store_conflicts(accepted(spark, data_dir), reports.distinct_readings(stored(spark, data_dir)))


def contact_passes(spark: SparkSession, data_dir: str, max_gap_seconds: float = 600) -> DataFrame:
    lines = valid_lines(spark, data_dir).where(F.col("received_at").isNotNull())
    return series.contact_passes(lines, max_gap_seconds)


def merge_into_store(
    spark: SparkSession,
    data_dir: str,
    store_root: str | None = None,
    load_time: datetime = LOAD_TIME,
    readings: DataFrame | None = None,
) -> DataFrame:
    """Upsert accepted readings into the store, all at once; returns the merged table.

    ``readings`` are the accepted readings of the landing lines, if already at hand.
    """
    store = store_at(spark, data_dir, store_root, compacted=True)
    with staged(readings or accepted(spark, data_dir)) as new:
        store_ops.merge_new_readings(store, new, load_time)
    return store.read()


def replace_period(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 25),
    last_day: date = date(2025, 4, 10),
    store_root: str | None = None,
    load_time: datetime = LOAD_TIME,
    readings: DataFrame | None = None,
) -> DataFrame:
    """Replace the store's rows of [first_day, last_day] by the accepted readings of those days."""
    store = store_at(spark, data_dir, store_root)
    store_ops.replace_period(store, readings or accepted(spark, data_dir), first_day, last_day, load_time)
    return store.read()


def store_update_cycle(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Replace a period, compact and merge in one store, then summarise each satellite from it.

    Each step works on the version the one before wrote; if a step fails, that
    version stays readable. The result's ``store_rows`` is the store's row count.
    """
    root = store_at(spark, data_dir, store_root).root
    with staged(accepted(spark, data_dir)) as readings:
        replace_period(spark, data_dir, store_root=root, readings=readings)
        compact_store(spark, data_dir, root)
        merged = merge_into_store(spark, data_dir, root, readings=readings)
    result = reports.fleet_summary(merged)
    result.store_rows = merged.count()
    return result


def daily_loads(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the landing feed one receive day at a time; per load and observation day, what it added.

    Each load extends the store that the one before left and shows at once. The
    lines are checked once, before the first load. Loading a day again adds nothing.
    """
    store = store_at(spark, data_dir, store_root, compacted=True)
    load_date = F.to_date(F.split_part("source_file", F.lit("/"), F.lit(2))).alias("load_date")
    passed = valid_lines(spark, data_dir).select(*ingest.ACCEPTED_COLUMNS, F.lit(True).alias("valid"), load_date)
    report = []
    with staged(passed, by="load_date") as lines:
        loads = lines.groupBy("load_date", utc_date("timestamp").alias("day")).count().orderBy("load_date", "day").collect()
        for loaded, rows in groupby(loads, key=lambda r: r.load_date):
            rows = list(rows)
            readings = ingest.first_valid_per_key(lines.where(F.col("load_date") == F.lit(loaded)))
            load_time = datetime.combine(loaded, time(), timezone.utc)
            added = store_ops.merge_new_readings(store, readings, load_time, days=[row.day for row in rows])
            held = store.days()
            for row in rows:
                new = added.get(row.day, 0)
                report.append((loaded, row.day, row["count"], new, row["count"] - new, held[row.day]["rows"]))
    return spark.createDataFrame(
        report, "load_date date, observation_day date, valid_lines long, added long, repeated long, day_total long"
    )


def lost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that only ever arrived as rejected lines, to be requested again."""
    checked = validated(spark, data_dir, name_rejects=True)
    return landing_reports.lost_readings(checked, stored(spark, data_dir))


def landing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which JSON fields the feed carries, with their types and since when, to notice a changed message format."""
    return landing_reports.landing_fields(landing_source.line_scan(landing_lines(spark, data_dir)))


def replay_quarantine(spark: SparkSession, data_dir: str, workspace_dir: str | None = None) -> DataFrame:
    """Quarantine the landing feed, then check the rejects again with unknown fields allowed.

    Returns the recovered readings. They join the accepted table, and all lines
    that now pass leave the quarantine.
    """
    root = workspace_dir or f"{session.workspace(spark)}/replays/{uuid.uuid4().hex}"
    rejects, kept = VersionedTable(spark, f"{root}/quarantine"), VersionedTable(spark, f"{root}/accepted_readings")
    if not (rejects.exists() and kept.exists()):
        kept.replace(accepted(spark, data_dir))
        quarantine(spark, data_dir, rejects.root)
    return replay(spark, rejects, kept)


def replay(spark: SparkSession, rejects: VersionedTable, kept: VersionedTable, as_of: datetime = AS_OF) -> DataFrame:
    """Move quarantined lines that pass without the rule on unknown fields to the accepted readings.

    The accepted table is written first. A replay that stops in between finds
    those readings accepted when it runs again, so both tables end up the same.
    """
    session.configure(spark)
    before, held = kept.read(), rejects.read()
    suspects = held.where(F.col("error_code") == "extra_field").select("source_file", "line_number", "raw")
    checked = ingest.validated_lines(suspects, as_of, allow_unknown=True)
    recovered = ingest.first_valid_per_key(checked).join(before.select(*ingest.KEY), list(ingest.KEY), "left_anti")
    recovered = recovered.select(*ingest.ACCEPTED_COLUMNS)
    kept.replace(before.unionByName(recovered))
    passed = checked.where("valid").select("source_file", "line_number")
    rejects.replace(held.join(passed, ["source_file", "line_number"], "left_anti").select(*held.columns))
    return recovered


@dataclass
class IngestReport:
    """What an ingest run did: its counts, anomaly counts and where it wrote."""

    received: int
    valid: int
    invalid: int
    duplicates: int
    anomalies_by_metric: dict[str, int] = field(default_factory=dict)
    store_path: str | None = None
    quarantine_path: str | None = None


class IngestFailed(RuntimeError):
    """No line was accepted; nothing was written."""

    def __init__(self, report: IngestReport):
        super().__init__(
            f"no accepted reading: received={report.received} valid={report.valid} "
            f"invalid={report.invalid} duplicates={report.duplicates}"
        )
        self.report = report


def run_ingest(
    spark: SparkSession,
    lines: DataFrame,
    store: VersionedTable | DayStore,
    quarantine_table: VersionedTable,
    as_of: datetime | None = None,
) -> IngestReport:
    """Validate, quarantine, dedup, enrich and store landing lines; report counts.

    The validated lines are written once to a staging table under the
    session's checkpoint folder, so each output reads them without
    re-parsing and a lost executor costs a re-read, not a re-parse.
    """
    session.configure(spark)
    stage = staging_path(spark, "ingest")
    try:
        return _ingest_from_stage(spark, lines, stage, store, quarantine_table, as_of)
    finally:
        remove_own_folder(spark, stage)


def _ingest_from_stage(spark, lines, stage, store, quarantine_table, as_of) -> IngestReport:
    # Only rejects are written out as text again.
    text = F.when(~F.col("valid"), F.col("text"))
    ingest.validated_lines(lines, as_of).withColumn("text", text).write.parquet(stage)
    checked = spark.read.parquet(stage)
    kept = ingest.first_valid_per_key(checked)
    if checked.where(F.col("valid")).limit(1).count() == 0:
        row = ingest.ingestion_stats(checked).first()
        raise IngestFailed(IngestReport(row.received, row.valid, row.invalid, row.duplicates))
    store.replace(reports.enrich(kept).withColumn("loaded_at", instant_literal(datetime.now(timezone.utc))))
    quarantine_table.replace(ingest.quarantine(checked))
    stored_now = store.read()
    received, passed = checked.agg(F.count(F.lit(1)), F.count_if("valid")).first()
    valid = stored_now.count()
    counts = reports.anomaly_counts(anomaly_ops.threshold_anomalies(stored_now)).collect()
    return IngestReport(
        received,
        valid,
        received - passed,
        passed - valid,
        {r.metric: int(r.anomalies) for r in counts},
        store.current_path(),
        quarantine_table.current_path(),
    )


def ingest_job(spark: SparkSession, data_dir: str, workspace_dir: str | None = None) -> DataFrame:
    """Ingest all landing lines into the stored table; returns the new stored table."""
    root = workspace_dir or session.workspace(spark)
    store = DayStore(spark, f"{root}/stored_readings")
    rejects = VersionedTable(spark, f"{root}/quarantine")
    report = run_ingest(spark, landing_lines(spark, data_dir), store, rejects, AS_OF)
    result = store.read().select(*contract.READING_FIELDS, *contract.HEALTH_COLUMNS)
    result.ingest_report = report
    return result


def ingest_jsonl_path(spark: SparkSession, path: str, export_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Ingest the JSON Lines files under ``path`` and export the accepted readings as Parquet.

    The export is a new version of the table ``<export_dir>/stored_readings``.
    Returns it, with the run's counts as ``ingest_report``. A missing path
    fails; without any accepted reading the last export stays and the run fails.
    """
    session.configure(spark)
    export = VersionedTable(spark, f"{export_dir}/stored_readings")
    rejects = VersionedTable(spark, f"{export_dir}/quarantine")
    report = run_ingest(spark, landing_source.read_jsonl_lines(spark, path), export, rejects, as_of)
    result = export.read().select(*contract.READING_FIELDS, *contract.HEALTH_COLUMNS)
    result.ingest_report = report
    return result
