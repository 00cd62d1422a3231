"""Jobs that change a store: chained on one store, and the same when run again."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from groundtrack import contract
from groundtrack.operators import anomalies
from groundtrack.plans import landing, stored
from groundtrack.sources import day_store
from groundtrack.sources.day_store import DayStore
from groundtrack.sources.store import NothingIngestedError, VersionedTable

KEY = ["satellite_id", "timestamp"]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_cycle_works_on_one_store_and_changes_nothing_when_repeated(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    first = landing.store_update_cycle(spark, small_dir, root)
    store = DayStore(spark, root)
    held, folders = store.read(), {day: entry["folder"] for day, entry in store.days().items()}
    assert first.agg(F.sum("telemetry_count")).first()[0] == first.store_rows == held.select(*KEY).distinct().count()
    again = landing.store_update_cycle(spark, small_dir, root)
    moved = {day for day, entry in store.days().items() if entry["folder"] != folders[day]}
    assert moved and all(date(2025, 3, 25) <= day <= date(2025, 4, 10) for day in moved)
    assert same(store.read(), held)
    # Sums in another order may round an exact half of the mean the other way.
    assert same(first.drop("avg_battery_voltage"), again.drop("avg_battery_voltage"))


def test_merge_keeps_what_an_earlier_merge_inserted(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    accepted = landing.accepted_readings(spark, small_dir)
    early, late = accepted.where("source_file < 'landing/2025-04-15'"), accepted.where("source_file >= 'landing/2025-04-15'")
    landing.merge_into_store(spark, small_dir, root, readings=early)
    landing.merge_into_store(spark, small_dir, root, readings=late)
    assert same(DayStore(spark, root).read(), landing.merge_into_store(spark, small_dir))


def test_reports_read_the_store_that_ingest_keeps(spark, small_dir, tmp_path):
    workspace = str(tmp_path)
    with pytest.raises(NothingIngestedError):
        stored.store_status(spark, workspace)
    ingested = landing.ingest_job(spark, small_dir, workspace)
    assert stored.store_status(spark, workspace).first()[0] == ingested.ingest_report.valid
    assert stored.fleet_summary(spark, workspace).agg(F.sum("telemetry_count")).first()[0] == ingested.ingest_report.valid


def test_replay_recovers_readings_with_unknown_fields_once(spark, small_dir, tmp_path):
    root = str(tmp_path)
    accepted = landing.accepted_readings(spark, small_dir)
    recovered = landing.replay_quarantine(spark, small_dir, root)
    kept, rejects = VersionedTable(spark, f"{root}/accepted_readings"), VersionedTable(spark, f"{root}/quarantine")
    assert recovered.count() > 0 and recovered.join(accepted, KEY).isEmpty()
    assert same(kept.read(), accepted.unionByName(recovered))
    assert rejects.read().where("error_code = 'extra_field'").isEmpty()
    before = kept.read(), rejects.read()
    assert landing.replay_quarantine(spark, small_dir, root).isEmpty()
    assert same(kept.read(), before[0]) and same(rejects.read(), before[1])


def test_lost_readings_have_no_valid_copy(spark, small_dir):
    lost = landing.lost_readings(spark, small_dir)
    report = landing.validate_lines(spark, small_dir)
    unnamed = F.coalesce(F.col("error_field").isin(*KEY), F.lit(True)) & (F.col("error_code") != "extra_field")
    assert 0 < lost.agg(F.sum("rejected_lines")).first()[0] <= report.where(~F.col("valid") & ~unnamed).count()
    assert lost.join(landing.accepted_readings(spark, small_dir), KEY).isEmpty()
    assert lost.join(stored.stored(spark, small_dir), KEY).isEmpty()


def test_any_number_of_profile_rules(spark, small_dir):
    rules = spark.range(12_000).select(
        F.concat(F.lit("p"), F.col("id") % 3000).alias("profile"),
        (F.col("id") / 3000).cast("int").alias("rule_order"),
        F.lit("cpu_temperature").alias("metric"),
        F.lit(">").alias("direction"),
        (F.lit(80.0) + F.col("id") / 1000).alias("threshold"),
    )
    readings = stored.distinct_readings(spark, small_dir)
    found = anomalies.anomalies_by_profile(readings, anomalies.profile_rules(rules)).count()
    hot = [r[0] for r in readings.where("cpu_temperature > 80").select("cpu_temperature").collect()]
    assert found == sum(sum(80.0 + i / 1000 < t for i in range(12_000)) for t in hot)


def test_jsonl_folder_is_ingested_by_path(spark, tmp_path):
    line = '{"satellite_id":"SAT-%03d","timestamp":"2025-01-0%dT00:00:00Z",' + ",".join(
        f'"{f}":{sum(contract.NUMERIC_BOUNDS[f]) / 2}' for f in contract.NUMERIC_FIELDS
    ) + ',"operating_mode":"SAFE"}'
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_bytes("\r\n".join([line % (1, 1), "", "{", line % (1, 1), line % (2, 1)]).encode())
    (tmp_path / "in" / "b.jsonl").write_text(line % (2, 1) + "\n" + line % (2, 2) + "\n")
    result = landing.ingest_jsonl_path(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    report = result.ingest_report
    assert (report.received, report.valid, report.invalid, report.duplicates) == (6, 3, 1, 2)
    assert result.count() == 3
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "a.jsonl").write_text("{\n")
    with pytest.raises(landing.IngestFailed):
        landing.ingest_jsonl_path(spark, str(tmp_path / "bad"), str(tmp_path / "out"))
    assert stored.store_status(spark, str(tmp_path / "out")).first()[0] == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        landing.ingest_jsonl_path(spark, str(tmp_path / "missing"), str(tmp_path / "out"))


def test_a_change_shows_at_once_or_not_at_all(spark, small_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    before = landing.replace_period(spark, small_dir, store_root=root)
    store = DayStore(spark, root)
    versions, rows = store.versions(), before.count()

    def stop(*_):
        raise RuntimeError("stopped before the manifest was written")

    with monkeypatch.context() as patch:
        patch.setattr(DayStore, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            landing.merge_into_store(spark, small_dir, root)
    assert store.versions() == versions and store.read().count() == rows
    assert same(landing.merge_into_store(spark, small_dir, root).select(*KEY), landing.merge_into_store(spark, small_dir, root).select(*KEY))
    with pytest.raises(ValueError, match="outside"):
        store.replace_days(store.read(), [date(2025, 1, 1)])


def test_merge_adds_to_a_day_without_rewriting_it(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    accepted = landing.accepted_readings(spark, small_dir)
    landing.merge_into_store(spark, small_dir, root, readings=accepted)
    store = DayStore(spark, root)
    day, entry = max(store.days().items())
    files = set(store.read([day]).inputFiles())
    late = accepted.limit(1).withColumn("timestamp", F.lit(f"{day} 12:34:56.789").cast("timestamp"))
    landing.merge_into_store(spark, small_dir, root, readings=late)
    assert store.days()[day]["rows"] == entry["rows"] + 1 == store.read([day]).count()
    assert files < set(store.read([day]).inputFiles())


def test_a_day_of_many_folders_is_written_anew(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(day_store, "MOST_FOLDERS", 3)
    root = str(tmp_path / "store")
    reading = landing.accepted_readings(spark, small_dir).limit(1).cache()
    folders = []
    for second in range(5):
        late = reading.withColumn("timestamp", F.lit(f"1999-01-01 00:00:0{second}").cast("timestamp"))
        landing.merge_into_store(spark, small_dir, root, readings=late)
        entry = DayStore(spark, root).days()[date(1999, 1, 1)]
        folders.append(1 + len(entry.get("earlier", [])))
    assert folders == [1, 2, 3, 2, 3] and entry["rows"] == 5
    assert DayStore(spark, root).read([date(1999, 1, 1)]).select(*KEY).distinct().count() == 5


def test_an_empty_period_leaves_no_rows(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    left = landing.replace_period(spark, small_dir, date(2025, 1, 1), date(2025, 1, 3), root, readings=landing.accepted_readings(spark, small_dir).limit(0))
    assert left.where("timestamp < '2025-01-04'").isEmpty() and not left.isEmpty()


def test_daily_loads_add_what_one_merge_adds(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    report = landing.daily_loads(spark, small_dir, root)
    store, once = DayStore(spark, root), landing.merge_into_store(spark, small_dir)
    assert same(store.read().drop("loaded_at"), once.drop("loaded_at"))
    totals = report.agg(F.sum("added"), F.sum("valid_lines")).first()
    before = stored.compact_store(spark, small_dir).count()
    assert tuple(totals) == (once.count() - before, landing.validate_lines(spark, small_dir).where("valid").count())
    last = {r.observation_day: r.day_total for r in report.orderBy("load_date").collect()}
    assert all(store.days()[day]["rows"] == total for day, total in last.items())
    assert landing.daily_loads(spark, small_dir, root).agg(F.sum("added")).first()[0] == 0
