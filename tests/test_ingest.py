"""Ingest semantics: counts, first-copy dedup, numbering of text files, atomic store."""

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from groundtrack import session
from groundtrack.operators import ingest
from groundtrack.plans import landing
from groundtrack.sources import landing as landing_source
from groundtrack.sources.store import NothingIngestedError, VersionedTable

from test_validation import BASE, line

AS_OF = datetime(2025, 5, 1, tzinfo=timezone.utc)


def lines_df(spark, texts, source="made-up/a.jsonl"):
    rows = [(source, i + 1, "st", None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_number long, station string, received_at timestamp, raw string")


def stats(spark, df):
    return ingest.ingestion_stats(ingest.validated_lines(df, AS_OF)).first().asDict()


def test_counts_of_a_small_feed(spark):
    session.configure(spark)
    a, b = line(), line(satellite_id="SAT-002")
    df = lines_df(spark, [a, a, "{bad-json", b])
    assert stats(spark, df) == {"received": 4, "valid": 2, "invalid": 1, "duplicates": 1}
    rejects = ingest.quarantine(ingest.validated_lines(df, AS_OF)).collect()
    assert [r.line_number for r in rejects] == [3] and rejects[0].error_code == "malformed_json"


def test_reason_names_the_field(spark):
    session.configure(spark)
    rejects = ingest.quarantine(ingest.validated_lines(lines_df(spark, ['{"satellite_id": "BAD"}']), AS_OF)).collect()
    assert rejects[0].reason.startswith("satellite_id: ")
    future = ingest.quarantine(ingest.validated_lines(lines_df(spark, [line(timestamp="2999-01-01T00:00:00Z")]), AS_OF)).first()
    assert "future" in future.reason


def test_earlier_line_wins_and_invalid_never_claims(spark):
    session.configure(spark)
    first = line(battery_voltage=7.5)
    later = line(battery_voltage=9.99, timestamp="2025-02-12T02:00:00+02:00")
    broken = line(satellite_id="SAT-009", latitude=200.0)
    fixed = line(satellite_id="SAT-009")
    df = lines_df(spark, [first, later, broken, fixed])
    checked = ingest.validated_lines(df, AS_OF)
    kept = {(r.satellite_id, r.line_number, r.battery_voltage) for r in ingest.first_valid_per_key(checked).collect()}
    assert kept == {("SAT-317", 1, 7.5), ("SAT-009", 4, BASE["battery_voltage"])}
    assert stats(spark, df) == {"received": 4, "valid": 2, "invalid": 1, "duplicates": 1}


def test_first_is_by_path_then_line(spark):
    session.configure(spark)
    a = lines_df(spark, ["", line(battery_voltage=8.0)], source="landing/2025-04-02/x/b.jsonl")
    b = lines_df(spark, [line(battery_voltage=9.0)], source="landing/2025-04-01/x/z.jsonl")
    checked = ingest.validated_lines(a.unionByName(b), AS_OF)
    kept = ingest.first_valid_per_key(checked).collect()
    assert [(k.source_file, k.line_number) for k in kept] == [("landing/2025-04-01/x/z.jsonl", 1)]


def test_empty_input_gives_zeros(spark):
    session.configure(spark)
    assert stats(spark, lines_df(spark, [])) == {"received": 0, "valid": 0, "invalid": 0, "duplicates": 0}


def test_blank_line_uses_its_number(spark):
    session.configure(spark)
    checked = ingest.validated_lines(lines_df(spark, ["   ", "{bad"]), AS_OF).collect()
    assert [(r.line_number, r.error_code) for r in checked] == [(2, "malformed_json")]


def test_text_files_are_numbered_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="jsonl-", dir="/tmp")
    expected = {}
    for name, count in (("a.jsonl", 3000), ("b.jsonl", 7)):
        texts = [("" if i % 97 == 5 else json.dumps({"n": i, "pad": "x" * 40})) for i in range(count)]
        with open(os.path.join(folder, name), "w") as handle:
            handle.write("\n".join(texts))
        expected[name] = texts
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        numbered = landing_source.read_jsonl_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {}
    for r in numbered:
        got.setdefault(os.path.basename(r.source_file), {})[r.line_number] = r.raw
    for name, texts in expected.items():
        assert got[name] == {i + 1: t for i, t in enumerate(texts)}


def test_missing_input_path_says_so(spark):
    with pytest.raises(Exception, match="does not exist"):
        landing.line_scan(spark, "/tmp/no-such-folder-for-groundtrack").collect()


def test_atomic_replace_keeps_the_old_table(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    table = VersionedTable(spark, root)
    with pytest.raises(NothingIngestedError, match="nothing has been ingested"):
        table.read()
    assert table.replace(spark.range(5)) == 5
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error("made-up failure for the test")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        table.replace(failing)
    assert table.read().count() == 5


def test_ingest_without_accepted_lines_writes_nothing(spark):
    session.configure(spark)
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    store = VersionedTable(spark, f"{root}/store")
    rejects = VersionedTable(spark, f"{root}/quarantine")
    with pytest.raises(landing.IngestFailed) as failure:
        landing.run_ingest(spark, lines_df(spark, ["{bad", "[1]"]), store, rejects)
    assert failure.value.report.invalid == 2
    assert not store.exists()


def test_ingest_job_stores_accepted_readings(spark, small_dir):
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    stored = landing.ingest_job(spark, small_dir, root)
    report = stored.ingest_report
    assert report.received == report.valid + report.invalid + report.duplicates
    assert stored.count() == report.valid == landing.accepted_readings(spark, small_dir).count()
    assert stored.select("satellite_id", "timestamp").distinct().count() == stored.count()


def test_file_stats_add_up(spark, odd_dir):
    per_file = landing.file_ingestion_stats(spark, odd_dir)
    totals = per_file.agg(*[F.sum(c).alias(c) for c in ("received", "valid", "invalid", "duplicates")]).first().asDict()
    assert totals == landing.ingestion_stats(spark, odd_dir).first().asDict()
    for r in per_file.collect():
        assert r.received == r.valid + r.invalid + r.duplicates


def test_counts_parse_the_feed_once(spark, small_dir):
    for job in (landing.ingestion_stats, landing.file_ingestion_stats):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation") == 1 and "Join" not in plan and "Union" not in plan
