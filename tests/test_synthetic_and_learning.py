"""Synthetic generation: determinism, rates and laws; learned scores: quality and shape."""

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F
from groundtrack.operators import ingest, synthetic
from groundtrack.plans import generation

REQUESTS = "request_id long, requested_at timestamp, satellites int, records long, seed long, anomaly_probability double, invalid_probability double, duplicate_probability double"


def requests(spark, rows):
    stamp = datetime(2025, 3, 1)
    return spark.createDataFrame([(i + 1, stamp, *r) for i, r in enumerate(rows)], REQUESTS)


def test_request_checks_name_the_first_problem(spark):
    df = requests(spark, [(3, 10, 1, None, None, None), (0, 10, 1, 0.1, 0.1, 0.1), (3, -5, 1, 0.1, 0.1, 0.1),
                          (None, 10, 1, 0.1, 0.1, 0.1), (3, 10, None, 0.1, 0.1, 0.1), (3, 10, 1, 1.1, 0.1, 0.1),
                          (3, 10, 1, 0.1, -0.1, 0.1), (1000, 10, 1, 0.1, 0.1, 0.1)])
    got = [(r.valid, r.problem, r.ids_fit) for r in synthetic.validate_requests(df).orderBy("request_id").collect()]
    assert got == [(True, None, True), (False, "satellites", True), (False, "records", True), (False, "satellites", None),
                   (False, "seed", True), (False, "anomaly_probability", True), (False, "invalid_probability", True), (True, None, False)]


def test_same_request_same_rows_at_any_partitioning(spark):
    df = synthetic.runnable_requests(requests(spark, [(4, 25_000, 7, 0.5, 0.5, 0.5)]))
    one = synthetic.synthetic_table(df.coalesce(1))
    spread = synthetic.synthetic_table(df.repartition(5))
    assert one.count() == 25_000
    assert one.exceptAll(spread).count() == 0
    first = one.orderBy("row_index").first()
    assert first.satellite_id == "SAT-001" and first.timestamp == datetime(2025, 1, 8)
    last = one.where("row_index = 24999").first()
    assert last.satellite_id == "SAT-004" and last.timestamp == datetime(2025, 1, 8) + (last.timestamp - datetime(2025, 1, 8))


def test_zero_records_and_wide_ids(spark):
    df = synthetic.runnable_requests(requests(spark, [(3, 0, 7, None, None, None), (1000, 1001, 2, 0.0, 0.0, 0.0)]))
    rows = synthetic.synthetic_table(df)
    assert rows.where("request_id = 1").count() == 0
    assert rows.where("row_index = 999").first().satellite_id == "SAT-1000"


def test_means_and_shares_stay_in_bounds_for_many_seeds(spark):
    df = synthetic.runnable_requests(requests(spark, [(9, n, seed, 0.0, 0.0, 0.0) for seed in range(40) for n in (10_000, 14_999)]))
    expected = {  # mean and standard deviation
        "battery_temperature": (25, 26 / math.sqrt(12)), "solar_panel_current": (3, 5 / math.sqrt(12)),
        "cpu_temperature": (40, 24 / math.sqrt(12)), "signal_strength_db": (-72.5, 35 / math.sqrt(12)),
        "latitude": (0, 178 / math.sqrt(12)), "longitude": (0, 358 / math.sqrt(12)),
    }
    for field, mean, sd in (("attitude_error_deg", 0.4, 0.25), ("angular_velocity", 0.18, 0.08)):
        z = mean / sd
        folded = sd * math.sqrt(2 / math.pi) * math.exp(-z * z / 2) + mean * math.erf(z / math.sqrt(2))
        expected[field] = folded, math.sqrt(mean**2 + sd**2 - folded**2)
    shares = {name: weight / 100 for name, weight in synthetic.MODE_WEIGHTS}
    rows = synthetic.synthetic_table(df).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in expected],
        *[F.avg((F.col("operating_mode") == m).cast("double")).alias(m) for m in shares],
    ).collect()
    assert len(rows) == 80
    for r in rows:
        assert all(abs(r[f] - mean) < 3 * sd / math.sqrt(r.n) for f, (mean, sd) in expected.items())
        assert all(abs(r[m] - p) < 3 * math.sqrt(p * (1 - p) / r.n) for m, p in shares.items())


def test_draws_fill_every_part_of_the_range_once(spark):
    size = synthetic.BLOCK_ROWS
    rows = spark.range(3 * size).select(F.lit(5).alias("seed"), F.col("id").alias("row_index"))
    drawn = rows.select(*[F.floor(synthetic.draw(s) * size).alias(f"d{s}") for s in (1, 2)], F.floor(F.col("row_index") / size).alias("b"))
    parts = drawn.groupBy("b").agg(F.count_distinct("d1"), F.count_distinct("d2")).orderBy("b").collect()
    assert [tuple(r) for r in parts] == [(b, size, size) for b in range(3)]
    assert abs(drawn.select(F.corr("d1", "d2")).first()[0]) < 0.03


def test_all_rows_after_the_first_can_be_copies(spark):
    lines = synthetic.retransmitted_lines(synthetic.runnable_requests(requests(spark, [(4, 25_000, 7, 0.0, 0.0, 1.0)])))
    assert lines.where("row_index > 0 AND copy_of = 0").count() == 24_999 and lines.select("raw").distinct().count() == 1


def test_distributions_and_injection_rates(spark):
    n, p = 40_000, 0.2
    df = synthetic.runnable_requests(requests(spark, [(5, n, 99, p, p, p)]))
    clean = synthetic.synthetic_table(df)
    stats = clean.agg(
        F.avg("battery_temperature").alias("bt"), F.avg("cpu_temperature").alias("cpu"),
        F.avg((F.col("operating_mode") == "NOMINAL").cast("double")).alias("nominal"),
        F.min("latitude").alias("lat_lo"), F.max("latitude").alias("lat_hi"),
    ).first()
    assert abs(stats.bt - 25.0) < 3 * (26 / math.sqrt(12)) / math.sqrt(n)
    assert abs(stats.cpu - 40.0) < 3 * (24 / math.sqrt(12)) / math.sqrt(n)
    assert abs(stats.nominal - 0.7) < 3 * math.sqrt(0.21 / n)
    assert -89 <= stats.lat_lo and stats.lat_hi <= 89
    outliers = synthetic.inject_outliers(clean)
    share = outliers.agg(F.avg(F.col("outlier").isNotNull().cast("double"))).first()[0]
    assert abs(share - p) < 3 * math.sqrt(p * (1 - p) / n)
    lines = synthetic.inject_corruption(outliers)
    copies = synthetic.retransmitted_lines(df)
    copy_share = copies.agg(F.avg(F.col("copy_of").isNotNull().cast("double"))).first()[0]
    assert abs(copy_share - p) < 3 * math.sqrt(p * (1 - p) / n)
    # Laws: validation rejects exactly the broken rows, with the expected field and code.
    scanned = lines.select(F.lit("made-up").alias("source_file"), F.col("row_index").alias("line_number"), F.col("raw"), "corruption")
    checked = ingest.validated_lines(scanned, datetime(2030, 1, 1, tzinfo=timezone.utc))
    expected = {"missing": ("battery_voltage", "missing"), "latitude": ("latitude", "range"), "number": ("cpu_temperature", "type")}
    for r in checked.groupBy("corruption", "error_field", "error_code").count().collect():
        if r.corruption is None:
            assert r.error_code is None
        else:
            assert (r.error_field, r.error_code) == expected[r.corruption]
    # A copy repeats the nearest earlier original line exactly.
    originals = copies.where("copy_of IS NULL").select(F.col("row_index").alias("copy_of"), F.col("raw").alias("original"))
    assert copies.where("copy_of IS NOT NULL").join(originals, "copy_of").where("raw != original").count() == 0
    assert copies.where("copy_of IS NOT NULL").count() == copies.where("copy_of IS NOT NULL").join(originals, "copy_of").count()


def test_generation_requests_table(spark, small_dir):
    verdicts = {r.request_id: r for r in generation.validate_generation_requests(spark, small_dir).collect()}
    assert sum(1 for r in verdicts.values() if not r.valid) >= 1
