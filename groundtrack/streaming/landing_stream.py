"""Structured Streaming jobs over a landing folder.

The landing folder receives Parquet files with the landing-line columns
(source_file, line_number, station, received_at, raw), one file per landing
file, in source_file order. Each job is a streaming query whose micro-batches
are handled by ``foreachBatch``:

* every output of batch N is written to ``<table>/batch_id=N``, replacing
  that folder, so a batch replayed after a stop rewrites the same rows and
  nothing is lost or repeated;
* accepted readings lie in one folder per busy UTC day of observation inside
  their batch, and late readings of other days together in one more; a batch is
  compared only with the days that its own lines are from, and the keys of many
  earlier batches are gathered by day in one folder;
* lines are checked in the stream itself, so the rules are planned once per
  query and each line is parsed once;
* progress (which files belong to which batch) lives in the query's
  checkpoint folder;
* state that must outlive a batch is a table too: the accepted readings
  themselves (the keys already seen), the keys received lately (bounded
  dedup), or a small versioned table named by batch id (running summaries,
  latest readings).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from groundtrack import contract, session
from groundtrack.functions.timecols import epoch_micros, utc_date, utc_hour
from groundtrack.operators import anomalies as anomaly_ops
from groundtrack.operators import ingest
from groundtrack.operators.readings import round3
from groundtrack.sources import landing as landing_source
from groundtrack.sources.day_store import DAY
from groundtrack.sources.store import folders, path_exists

KEY = ["satellite_id", "timestamp"]
BATCH = "batch_id"
KEY_SCHEMA = "satellite_id string, timestamp timestamp"
# A day with fewer valid lines in a batch gets no folder of its own there.
BUSY_DAY_LINES = 1000
# The keys of so many batches are gathered in one folder, so that the files a
# later batch opens don't grow with the number of batches.
GATHERED_BATCHES = 16
# The same for folders of gathered keys, again and again.
GATHERED_FOLDERS = 16
# Java only interprets methods of more bytes. All rules generated as one method are far longer.
HUGE_METHOD_SETTING, COMPILED_METHOD_BYTES = "spark.sql.codegen.hugeMethodLimit", "8000"


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 64) -> DataFrame:
    """The landing folder, subfolders included, as a stream of whole files, oldest first."""
    return (
        spark.readStream.schema(contract.LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch of a table; rows with an observation day go to that day's folder."""
    if DAY in df.columns:
        writer = df.hint("rebalance", DAY).write.partitionBy(DAY)
    else:
        writer = df.write
    writer.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches whose write was completed; an interrupted one is left to its replay."""
    return sorted(int(name.split("=")[1]) for name in folders(spark, table, f"{BATCH}="))


def read_batches(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """All committed batches of a batch-keyed table (optionally only those before a batch id)."""
    batches = [b for b in committed_batches(spark, table) if before is None or b < before]
    if not batches:
        return None
    return spark.read.option("basePath", table).parquet(*[f"{table}/{BATCH}={b}" for b in batches]).drop(BATCH, DAY)


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The state that the last committed batch left, or the one just before a batch id."""
    if before is None:
        batches = committed_batches(spark, table)
    else:  # A batch begins only after the one before it was completed.
        batches = range(before)
    return spark.read.parquet(f"{table}/{BATCH}={batches[-1]}") if batches else None


def _read_keys(spark: SparkSession, table: str, batches: Iterable[int]) -> DataFrame:
    accepted = spark.read.schema(f"{KEY_SCHEMA}, {DAY} date").option("basePath", table)
    return accepted.parquet(*[f"{table}/{BATCH}={b}" for b in batches]).select(*KEY, DAY)


def gathered_keys(spark: SparkSession, table: str, before: int, size: int) -> list[DataFrame]:
    """Keys that batches before ``before`` accepted, each ``size`` batches written once more as one.

    Folders written so are gathered in the same way, so their number grows with
    the logarithm of the number of batches.
    """
    groups, gathered = before // size, f"{table}_keys"
    # Groups are written in order: those before a complete one are complete.
    done = groups
    while done and not path_exists(spark, f"{gathered}/{BATCH}={done - 1}/_SUCCESS"):
        done -= 1
    for group in range(done, groups):
        _write_batch(_read_keys(spark, table, range(group * size, (group + 1) * size)), gathered, group)
    parts = gathered_keys(spark, gathered, groups, GATHERED_FOLDERS) if groups else []
    if before % size:
        parts.append(_read_keys(spark, table, range(groups * size, before)))
    return parts


def accepted_keys(spark: SparkSession, table: str, days: Iterable[date], before: int) -> DataFrame:
    """Keys of the readings observed on ``days`` that batches before ``before`` accepted.

    Folders of other days aren't read. Late readings that have no folder of
    their day come along, with a null day.
    """
    if before == 0:
        return spark.createDataFrame([], f"{KEY_SCHEMA}, {DAY} date")
    parts = gathered_keys(spark, table, before, GATHERED_BATCHES)
    return reduce(DataFrame.unionByName, parts).where(F.col(DAY).isin(list(days)) | F.col(DAY).isNull())


def new_accepted(checked: DataFrame, accepted_table: str, batch_id: int) -> DataFrame:
    """Readings accepted for the first time in this batch of validated lines.

    A reading is new when no earlier batch accepted its key; within the
    batch the first valid line by (source_file, line_number) wins. The few
    lines of days that aren't busy are looked up on their own, so that
    the readings of all those days needn't be shuffled.
    """
    spark, day = checked.sparkSession, utc_date("timestamp")
    valid = checked.where("valid")
    lines = {r[0]: r[1] for r in valid.groupBy(day).count().collect()}
    busy = [d for d, n in lines.items() if n >= BUSY_DAY_LINES]
    known = accepted_keys(spark, accepted_table, lines, before=batch_id)
    seen = known.where(F.col(DAY).isin(busy) | F.col(DAY).isNull()).select(*KEY)
    if len(busy) < len(lines) and batch_id > 0:
        late = valid.where(~day.isin(busy)).select(*KEY)
        others = known.where(~F.col(DAY).isin(busy)).select(*KEY)
        seen = seen.unionByName(others.join(F.broadcast(late), KEY, "left_semi"))
    fresh = ingest.first_valid_per_key(checked, extra=("received_at",)).join(seen, KEY, "left_anti")
    return fresh.withColumn(DAY, F.when(day.isin(busy), day))


class LandingJob:
    """A streaming job over landing lines: a batch handler plus the folders it owns."""

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 64):
        self.spark = spark
        self.landing_dir = landing_dir
        self.out_dir = out_dir.rstrip("/")
        self.checkpoint = checkpoint
        self.files_per_batch = files_per_batch

    def stream(self) -> DataFrame:
        return landing_stream(self.spark, self.landing_dir, self.files_per_batch)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def start(self) -> StreamingQuery:
        session.configure(self.spark)
        writer = (
            self.stream()
            .writeStream.foreachBatch(lambda df, batch_id: self.handle(df, int(batch_id)))
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
        )
        # A query keeps the settings it was started with; the session gets its own back.
        usual = self.spark.conf.get(HUGE_METHOD_SETTING)
        self.spark.conf.set(HUGE_METHOD_SETTING, COMPILED_METHOD_BYTES)
        try:
            return writer.start()
        finally:
            self.spark.conf.set(HUGE_METHOD_SETTING, usual)

    def run(self) -> None:
        """Process every file present now, then stop."""
        query = self.start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


class CheckedJob(LandingJob):
    """A job whose handler gets each batch's validated lines, blank ones included."""

    def __init__(self, *args, as_of: datetime | None = None, **kwargs):
        super().__init__(*args, **kwargs)
        self.as_of = as_of

    def present(self, batch_id: int) -> datetime:
        """``as_of``, or else the time at which the batch was first tried, so that a replay judges its lines alike."""
        if self.as_of is not None:
            return self.as_of
        table = f"{self.out_dir}/judged_at"
        if batch_id not in committed_batches(self.spark, table):
            now = epoch_micros(datetime.now(timezone.utc))
            _write_batch(self.spark.range(1).select(F.lit(now).alias("micros")), table, batch_id)
        micros = self.spark.read.parquet(f"{table}/{BATCH}={batch_id}").first()["micros"]
        return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)

    def stream(self) -> DataFrame:
        lines = super().stream()
        return lines if self.as_of is None else ingest.validated_lines(lines, self.as_of, keep_blank=True)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        checked = batch if self.as_of else ingest.validated_lines(batch, self.present(batch_id), keep_blank=True)
        # The validated batch is read several times; keep it for this batch only.
        checked = checked.persist()
        try:
            self.handle_checked(checked, batch_id)
        finally:
            checked.unpersist()

    def handle_checked(self, checked: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


def rejected(checked: DataFrame) -> DataFrame:
    return ingest.quarantine(checked.where(F.length("text") > 0))


class IngestStream(CheckedJob):
    """Accepted readings and quarantine, continuously; same rows as a batch ingest."""

    def __init__(self, *args, with_alerts: bool = False, **kwargs):
        super().__init__(*args, **kwargs)
        self.with_alerts = with_alerts
        self.accepted = f"{self.out_dir}/accepted"
        self.quarantine = f"{self.out_dir}/quarantine"
        self.alerts = f"{self.out_dir}/alerts"

    def handle_checked(self, checked: DataFrame, batch_id: int) -> None:
        _write_batch(rejected(checked), self.quarantine, batch_id)
        fresh = new_accepted(checked, self.accepted, batch_id)
        self.accepted_schema = fresh.schema
        _write_batch(fresh, self.accepted, batch_id)
        if self.with_alerts:
            place = ("source_file", "line_number")
            alerts = anomaly_ops.threshold_anomalies(self.accepted_in(batch_id), keep=(*KEY, *place))
            _write_batch(alerts.select(*[c for c in alerts.columns if c not in place], *place), self.alerts, batch_id)

    def accepted_in(self, batch_id: int) -> DataFrame:
        """The readings that the batch just handled has added, if any."""
        return self.spark.read.schema(self.accepted_schema).parquet(f"{self.accepted}/{BATCH}={batch_id}")


class QuarantineStream(CheckedJob):
    """Rejected lines only; a line's verdict depends on that line alone."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.quarantine = f"{self.out_dir}/quarantine"

    def handle_checked(self, checked: DataFrame, batch_id: int) -> None:
        _write_batch(rejected(checked), self.quarantine, batch_id)


class StatefulAcceptedStream(IngestStream):
    """Ingest plus a small state table rebuilt from the previous version and the batch's new readings."""

    state_name = "state"

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.state = f"{self.out_dir}/{self.state_name}"

    def fold(self, previous: DataFrame | None, fresh: DataFrame) -> DataFrame:
        raise NotImplementedError

    def handle_checked(self, checked: DataFrame, batch_id: int) -> None:
        super().handle_checked(checked, batch_id)
        fresh = self.accepted_in(batch_id)
        previous = latest_version(self.spark, self.state, before=batch_id)
        _write_batch(self.fold(previous, fresh), self.state, batch_id)


class FleetSummaryStream(StatefulAcceptedStream):
    """Running per-satellite sums, updated by satellite each batch."""

    state_name = "fleet_summary_state"

    def fold(self, previous, fresh):
        delta = fresh.groupBy("satellite_id").agg(
            F.count(F.lit(1)).alias("telemetry_count"),
            F.sum("battery_voltage").alias("voltage_sum"),
            F.max("cpu_temperature").alias("max_cpu_temperature"),
            F.count_if(F.col("signal_strength_db") < -105.0).alias("degraded_signal_count"),
        )
        if previous is None:
            return delta
        return previous.unionByName(delta).groupBy("satellite_id").agg(
            F.sum("telemetry_count").cast("bigint").alias("telemetry_count"),
            F.sum("voltage_sum").alias("voltage_sum"),
            F.max("max_cpu_temperature").alias("max_cpu_temperature"),
            F.sum("degraded_signal_count").cast("bigint").alias("degraded_signal_count"),
        )


def fleet_summary_view(state: DataFrame) -> DataFrame:
    return state.select(
        "satellite_id",
        "telemetry_count",
        round3(F.col("voltage_sum") / F.col("telemetry_count")).alias("avg_battery_voltage"),
        "max_cpu_temperature",
        "degraded_signal_count",
    ).orderBy("satellite_id")


class LatestStateStream(StatefulAcceptedStream):
    """Each satellite's accepted reading with the greatest instant, upserted by satellite."""

    state_name = "latest_state"

    def fold(self, previous, fresh):
        columns = [*contract.READING_FIELDS, "source_file", "line_number"]
        rows = fresh.select(*columns)
        if previous is not None:
            rows = previous.select(*columns).unionByName(rows)
        others = [c for c in columns if c != "satellite_id"]
        latest = rows.groupBy("satellite_id").agg(F.max_by(F.struct(*others), F.col("timestamp")).alias("_r"))
        return latest.select("satellite_id", *[F.col(f"_r.{c}").alias(c) for c in others])


class IngestMetricsStream(IngestStream):
    """Ingest that also counts, per micro-batch, received, accepted, rejected and duplicate lines."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.metrics = f"{self.out_dir}/metrics"

    def handle_checked(self, checked: DataFrame, batch_id: int) -> None:
        super().handle_checked(checked, batch_id)
        accepted = self.accepted_in(batch_id).agg(F.count(F.lit(1))).scalar()
        written = F.length("text") > 0
        counts = checked.agg(
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            F.count_distinct("source_file").alias("files"),
            F.count_if(written).alias("received"),
            F.count_if(written & ~F.col("valid")).alias("rejected"),
        ).select(
            F.lit(batch_id).cast("bigint").alias("batch"),
            "first_file",
            "last_file",
            "files",
            "received",
            accepted.alias("accepted"),
            "rejected",
        )
        counts = counts.withColumn("duplicates", F.col("received") - F.col("accepted") - F.col("rejected"))
        _write_batch(counts, self.metrics, batch_id)


class WindowHealthStream(IngestStream):
    """Per satellite and one-minute window: counted readings, voltage sum and peak CPU.

    A reading counts only when its kept line was received at most
    ``allowed_lateness`` after its window closed; later copies never stand in.
    """

    def __init__(self, *args, window_seconds: int = 60, allowed_lateness_seconds: int = 600, **kwargs):
        super().__init__(*args, **kwargs)
        self.window_micros = window_seconds * 1_000_000
        self.lateness_micros = allowed_lateness_seconds * 1_000_000
        self.parts = f"{self.out_dir}/window_parts"

    def handle_checked(self, checked: DataFrame, batch_id: int) -> None:
        super().handle_checked(checked, batch_id)
        fresh = self.accepted_in(batch_id)
        micros = F.unix_micros("timestamp")
        start = micros - F.pmod(micros, F.lit(self.window_micros))
        on_time = F.col("received_at").isNotNull() & (
            F.unix_micros("received_at") <= start + F.lit(self.window_micros + self.lateness_micros)
        )
        parts = (
            fresh.where(on_time)
            .withColumn("_start", start)
            .groupBy("satellite_id", "_start")
            .agg(
                F.count(F.lit(1)).alias("readings"),
                F.sum("battery_voltage").alias("voltage_sum"),
                F.max("cpu_temperature").alias("max_cpu_temperature"),
            )
        )
        _write_batch(parts, self.parts, batch_id)


def window_health_view(parts: DataFrame, window_seconds: int = 60) -> DataFrame:
    merged = parts.groupBy("satellite_id", "_start").agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.sum("voltage_sum").alias("voltage_sum"),
        F.max("max_cpu_temperature").alias("max_cpu_temperature"),
    )
    return merged.select(
        "satellite_id",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(window_seconds * 1_000_000)).alias("window_end"),
        "readings",
        (F.col("voltage_sum") / F.col("readings")).alias("avg_battery_voltage"),
        "max_cpu_temperature",
    )


class BoundedDedupStream(CheckedJob):
    """Drop a valid line when an earlier valid line with its key was received within ``horizon``.

    State is one row per batch, key and horizon-wide bucket of received_at with
    the smallest and largest received_at seen. A line in bucket b can only
    match lines in buckets b-1, b, b+1, and any line of its own bucket is within
    the horizon. Buckets have their own folders: each batch adds to those of its
    lines and reads their neighbours, and never looks at older ones again.
    """

    def __init__(self, *args, horizon_seconds: int = 86_400, **kwargs):
        super().__init__(*args, **kwargs)
        self.h = horizon_seconds * 1_000_000
        self.emitted = f"{self.out_dir}/emitted"
        self.state = f"{self.out_dir}/dedup_state"

    def known(self, buckets: set[int], before: int) -> DataFrame | None:
        """What earlier batches received in ``buckets``."""
        paths = [p for p in (f"{self.state}/bucket={b}" for b in sorted(buckets)) if path_exists(self.spark, p)]
        if not paths:
            return None
        schema = f"{KEY_SCHEMA}, min_r long, max_r long, bucket long, {BATCH} int"
        return self.spark.read.schema(schema).option("basePath", self.state).parquet(*paths).where(F.col(BATCH) < before)

    def handle_checked(self, checked: DataFrame, batch_id: int) -> None:
        h = self.h
        lines = checked.where(F.col("valid") & F.col("received_at").isNotNull()).select(
            *KEY, "source_file", "line_number", "received_at", F.unix_micros("received_at").alias("_r")
        )
        lines = lines.withColumn("_b", F.floor(F.col("_r") / F.lit(h)))
        buckets = [r[0] for r in lines.select("_b").distinct().collect()]
        # Each line is also placed, as context, in the neighbouring buckets;
        # running aggregates over earlier lines then tell whether any earlier
        # line lies within the horizon. What earlier batches received has no
        # file here and so comes before all lines.
        at = ["source_file", "line_number", "received_at"]
        sides = (0, -1, 1)
        placed = [lines.select(*KEY, *at, F.lit(i).alias("_side"), "_r", (F.col("_b") - i).alias("_target")) for i in sides]
        state = self.known({b + side for b in buckets for side in sides}, before=batch_id)
        if state is not None:
            none = [F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in at]
            nearest = {0: "min_r", -1: "max_r", 1: "min_r"}
            placed += [
                state.select(*KEY, *none, F.lit(i).alias("_side"), F.col(r).alias("_r"), (F.col("bucket") - i).alias("_target"))
                for i, r in nearest.items()
            ]
        placed = reduce(DataFrame.unionByName, placed).where(F.col("_target").isin(buckets))
        before = Window.partitionBy(*KEY, "_target").orderBy("source_file", "line_number").rowsBetween(Window.unboundedPreceding, -1)
        flagged = placed.select(
            "*",
            F.count(F.when(F.col("_side") == 0, 1)).over(before).alias("_same"),
            F.max(F.when(F.col("_side") == -1, F.col("_r"))).over(before).alias("_below"),
            F.min(F.when(F.col("_side") == 1, F.col("_r"))).over(before).alias("_above"),
        ).where((F.col("_side") == 0) & F.col("source_file").isNotNull())
        inside = (
            (F.col("_same") > 0)
            | (F.col("_below").isNotNull() & (F.col("_below") >= F.col("_r") - F.lit(h)))
            | (F.col("_above").isNotNull() & (F.col("_above") <= F.col("_r") + F.lit(h)))
        )
        _write_batch(flagged.where(~inside).select(*KEY, *at), self.emitted, batch_id)
        added = lines.groupBy(*KEY, F.col("_b").alias("bucket")).agg(F.min("_r").alias("min_r"), F.max("_r").alias("max_r"))
        # A replay replaces the same folders again and no others.
        writer = added.withColumn(BATCH, F.lit(batch_id)).write.partitionBy("bucket", BATCH)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.state)


class StationCountStream(LandingJob):
    """Hourly line counts per station by receive time: each batch adds its own counts."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.table = f"{self.out_dir}/station_counts"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        blank = F.length(landing_source.strip_text(F.col("raw"))) == 0
        counts = batch.groupBy("station", utc_hour("received_at").alias("hour")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(blank).alias("blank_lines"),
            F.sum(F.octet_length("raw")).cast("bigint").alias("bytes"),
        )
        _write_batch(counts, self.table, batch_id)


def station_counts_view(parts: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("lines", "blank_lines", "bytes")]
    return parts.groupBy("station", "hour").agg(*sums)
