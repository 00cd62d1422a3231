"""Seeded synthetic telemetry and fault injection, generated in parallel.

Every random draw depends on (seed, row index, salt) alone, so a request yields
the same rows at any partitioning. Requests are split into
blocks of ``BLOCK_ROWS`` indices; blocks are spread over tasks and each
expands into its rows, so one large request never sits in a single task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtrack import contract

BLOCK_BITS = 13
BLOCK_ROWS = 1 << BLOCK_BITS

DEFAULT_PROBABILITIES = {"anomaly_probability": 0.03, "invalid_probability": 0.01, "duplicate_probability": 0.01}

# Operating-mode weights in contract order: NOMINAL 70, SAFE 5, CHARGING 10,
# COMMUNICATION 12, MANEUVER 3.
MODE_WEIGHTS = (("NOMINAL", 70), ("SAFE", 5), ("CHARGING", 10), ("COMMUNICATION", 12), ("MANEUVER", 3))

_UNIT = float(1 << 53)


def _shuffled(salt: int, seed: Column, index: Column) -> Column:
    """A place in the block for each index, every place once.

    ``a * i + b * i * i + c`` modulo a power of two permutes its range when
    ``a`` is odd and ``b`` even; a hash of seed, block and salt sets all three.
    """
    last = F.lit(BLOCK_ROWS - 1)
    place = index.bitwiseAND(last)
    key = F.xxhash64(seed, F.shiftright(index, BLOCK_BITS), F.lit(salt))
    odd = key.bitwiseAND(last).bitwiseOR(F.lit(1))
    even = 2 * F.shiftright(key, BLOCK_BITS).bitwiseAND(last)
    return (place * (odd + even * place) + F.shiftright(key, 2 * BLOCK_BITS).bitwiseAND(last)).bitwiseAND(last)


def draw(salt: int, seed: Column | str = "seed", index: Column | str = "row_index") -> Column:
    """A uniform draw in [0, 1) from (seed, index, salt).

    A block of ``BLOCK_ROWS`` indices gets one draw from each of as many equal
    parts of the range, in random order. Means and shares over whole blocks so
    come out far closer to their expected values than with separate draws.
    """
    seed, index = (F.col(c) if isinstance(c, str) else c for c in (seed, index))
    inside = F.shiftrightunsigned(F.xxhash64(seed, index, F.lit(salt)), 11).cast("double") / F.lit(_UNIT)
    return (_shuffled(salt, seed, index) + inside) / F.lit(float(BLOCK_ROWS))


def rounded(value: Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places on its binary value (half to even), without BigDecimal."""
    scale = float(10**decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def uniform(salt: int, lo: float, hi: float) -> Column:
    return F.lit(lo) + draw(salt) * F.lit(hi - lo)


# Polynomials in w - 2.5 and sqrt(w) - 3, w = -log(1 - x * x), that give the
# inverse error function of x over x, for w below 5 and from 5 on. Highest power first.
INVERSE_ERF_CENTRE = (
    2.81022636e-08, 3.43273939e-07, -3.5233877e-06, -4.39150654e-06, 0.00021858087,
    -0.00125372503, -0.00417768164, 0.246640727, 1.50140941,
)
INVERSE_ERF_TAIL = (
    -0.000200214257, 0.000100950558, 0.00134934322, -0.00367342844, 0.00573950773,
    -0.0076224613, 0.00943887047, 1.00167406, 2.83297682,
)


def _polynomial(factors: tuple[float, ...], x: Column) -> Column:
    return reduce(lambda total, factor: total * x + factor, factors[1:], F.lit(factors[0]))


def normals(*salts: int) -> Column:
    """An array of standard normal draws: the quantiles at one uniform draw for each salt.

    The lambdas keep the polynomials out of the generated code, which Java
    compiles only up to a certain size.
    """
    points = F.transform(F.array(*[2 * draw(salt) - 1 for salt in salts]), lambda x: F.struct(x.alias("x"), (-F.log((1 - x) * (1 + x) + 1e-300)).alias("w")))

    def quantile(point: Column) -> Column:
        w = point.w
        tail = _polynomial(INVERSE_ERF_TAIL, F.sqrt(w) - 3)
        return math.sqrt(2) * point.x * F.when(w < 5, _polynomial(INVERSE_ERF_CENTRE, w - 2.5)).otherwise(tail)

    return F.transform(points, quantile)


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, valid, problem (first failing check) and ids_fit, with defaults applied."""
    probs = {name: F.coalesce(F.col(name), F.lit(default)) for name, default in DEFAULT_PROBABILITIES.items()}
    checks = [
        ("satellites", F.col("satellites").isNotNull() & (F.col("satellites") >= 1)),
        ("records", F.col("records").isNotNull() & (F.col("records") >= 0)),
        ("seed", F.col("seed").isNotNull()),
        *[(name, value.between(0.0, 1.0)) for name, value in probs.items()],
    ]
    problem = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        problem = F.when(failed, F.lit(name)) if problem is None else problem.when(failed, F.lit(name))
    return requests.select(
        "request_id",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
        F.when(F.col("satellites").isNotNull(), F.col("satellites") <= 999).alias("ids_fit"),
    )


def runnable_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with probabilities defaulted."""
    verdict = validate_requests(requests).where("valid").select("request_id")
    probs = [F.coalesce(F.col(n), F.lit(d)).alias(n) for n, d in DEFAULT_PROBABILITIES.items()]
    return requests.join(verdict, "request_id").select("request_id", "satellites", "records", "seed", *probs)


def row_indices(requests: DataFrame) -> DataFrame:
    """One row per (request, row_index) for row_index in [0, records)."""
    one = F.lit(1).cast("bigint")
    last_block = (F.ceil(F.col("records") / BLOCK_ROWS) - 1).cast("bigint")
    blocks = requests.where(F.col("records") > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), last_block, one)).alias("_block")
    )
    # An explicit partition count: adaptive execution would otherwise merge
    # this tiny block table into one partition and expand every row in one
    # task. The request table is configuration-sized, so counting is cheap.
    cores = requests.sparkSession.sparkContext.defaultParallelism
    partitions = max(1, min(blocks.count(), 4 * cores))
    spread = blocks.repartition(partitions, "request_id", "_block")
    start = F.col("_block") * BLOCK_ROWS
    end = F.least(start + BLOCK_ROWS, F.col("records")) - 1
    return spread.select("*", F.explode(F.sequence(start, end, one)).alias("row_index"))


def with_copies(rows: DataFrame) -> DataFrame:
    """Make a share of the rows copies: their ``row_index`` becomes that of the nearest earlier original.

    ``position`` keeps the row's own index. Which rows are copies follows from
    seed and index, so only indices are compared, before any row is generated.
    """
    is_copy = (draw(401) < F.col("duplicate_probability")) & (F.col("row_index") > 0)
    marked = rows.withColumn("original", F.when(~is_copy, F.col("row_index")))
    within = Window.partitionBy("request_id", "_block").orderBy("row_index").rowsBetween(Window.unboundedPreceding, 0)
    # The last original of each block carries into later blocks that begin with copies.
    ends = marked.groupBy("request_id", "_block").agg(F.max("original").alias("last"))
    earlier = Window.partitionBy("request_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("request_id", "_block", F.max("last").over(earlier).alias("carried"))
    placed = marked.withColumn("latest", F.max("original").over(within)).join(carried, ["request_id", "_block"])
    # Dealt out anew while a row is only a few numbers: generation and rendering then are a stage of their own,
    # whose generated code stays small enough for Java to compile.
    partitions = 4 * rows.sparkSession.sparkContext.defaultParallelism
    return (
        placed.withColumn("position", F.col("row_index"))
        .withColumn("row_index", F.coalesce("latest", "carried"))
        .repartition(partitions, "request_id", "position")
    )


def synthetic_table(requests: DataFrame) -> DataFrame:
    """Clean readings for each runnable request (columns of the reading contract plus request_id, row_index)."""
    return readings_at(row_indices(requests))


def readings_at(rows: DataFrame) -> DataFrame:
    """The clean reading of each ``row_index``; a ``position`` is carried along."""
    sat_number = F.pmod(F.col("row_index"), F.col("satellites")) + 1
    # Zero-padded to three digits; larger numbers keep all their digits.
    digits = F.when(sat_number < 1000, F.lpad(sat_number.cast("string"), 3, "0")).otherwise(sat_number.cast("string"))
    satellite = F.concat(F.lit("SAT-"), digits)
    start_micros = F.lit(1_735_689_600_000_000) + F.pmod(F.col("seed"), F.lit(365)) * F.lit(86_400_000_000)
    minutes = F.floor(F.col("row_index") / F.col("satellites"))
    ts_micros = start_micros + minutes * F.lit(60_000_000)
    minute_of_day = F.pmod(F.floor(ts_micros / F.lit(60_000_000)), F.lit(1440))
    cumulative, mode = 0, None
    total = sum(w for _, w in MODE_WEIGHTS)
    u_mode = draw(109)
    for name, weight in MODE_WEIGHTS:
        cumulative += weight
        cond = u_mode < F.lit(cumulative / total)
        mode = F.when(cond, F.lit(name)) if mode is None else mode.when(cond, F.lit(name))
    return rows.withColumn("normals", normals(105, 107)).select(
        "request_id",
        "row_index",
        satellite.alias("satellite_id"),
        F.timestamp_micros(ts_micros).alias("timestamp"),
        rounded(F.lit(8.25) - F.lit(0.4) * (minute_of_day / 1440.0) + uniform(101, -0.08, 0.08), 3).alias("battery_voltage"),
        rounded(uniform(102, 12.0, 38.0), 2).alias("battery_temperature"),
        rounded(uniform(103, 0.5, 5.5), 3).alias("solar_panel_current"),
        rounded(uniform(104, 28.0, 52.0), 2).alias("cpu_temperature"),
        rounded(F.abs(0.4 + 0.25 * F.col("normals")[0]), 3).alias("attitude_error_deg"),
        rounded(F.abs(0.18 + 0.08 * F.col("normals")[1]), 3).alias("angular_velocity"),
        rounded(uniform(110, -90.0, -55.0), 2).alias("signal_strength_db"),
        mode.otherwise(F.lit(MODE_WEIGHTS[-1][0])).alias("operating_mode"),
        rounded(uniform(111, -89.0, 89.0), 5).alias("latitude"),
        rounded(uniform(112, -179.0, 179.0), 5).alias("longitude"),
        "seed",
        *DEFAULT_PROBABILITIES,
        *[c for c in rows.columns if c == "position"],
    )


def inject_outliers(rows: DataFrame) -> DataFrame:
    """With probability anomaly_probability, make one of CPU, signal or attitude extreme."""
    hit = draw(201) < F.col("anomaly_probability")
    kind = F.floor(draw(202) * 3)
    outlier = F.when(hit, F.element_at(F.array(F.lit("cpu_temperature"), F.lit("signal_strength_db"), F.lit("attitude_error_deg")), (kind + 1).cast("int")))
    value = uniform(203, 0.0, 1.0)
    replaced = {
        "cpu_temperature": rounded(F.lit(86.0) + value * 24.0, 2),
        "signal_strength_db": rounded(F.lit(-145.0) + value * 24.0, 2),
        "attitude_error_deg": rounded(F.lit(8.0) + value * 17.0, 3),
    }
    with_kind = rows.withColumn("outlier", outlier)
    return with_kind.select(
        *[
            F.when(F.col("outlier") == name, replaced[name]).otherwise(F.col(name)).alias(name) if name in replaced else F.col(name)
            for name in with_kind.columns
        ]
    )


JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"}


def inject_corruption(rows: DataFrame) -> DataFrame:
    """Render rows as compact JSON; with probability invalid_probability break one in three ways."""
    hit = draw(301) < F.col("invalid_probability")
    kind = F.floor(draw(302) * 3)
    corruption = F.when(hit, F.element_at(F.array(F.lit("missing"), F.lit("latitude"), F.lit("number")), (kind + 1).cast("int")))
    fields = list(contract.READING_FIELDS)

    def record(overrides: dict[str, Column], drop: str | None = None) -> Column:
        return F.to_json(
            F.struct(*[overrides.get(f, F.col(f)).alias(f) for f in fields if f != drop]), JSON_OPTIONS
        )

    with_kind = rows.withColumn("corruption", corruption)
    raw = (
        F.when(F.col("corruption") == "missing", record({}, drop="battery_voltage"))
        .when(F.col("corruption") == "latitude", record({"latitude": F.lit(200.0)}))
        .when(F.col("corruption") == "number", record({"cpu_temperature": F.lit("not-a-number")}))
        .otherwise(record({}))
    )
    return with_kind.select("request_id", "row_index", raw.alias("raw"), "corruption", *[c for c in rows.columns if c == "position"])


def retransmitted_lines(requests: DataFrame) -> DataFrame:
    """The corrupted lines of each request, some replaced by the nearest earlier original line.

    ``copy_of`` is the index of the line a copy repeats. Each line is generated
    and rendered once, at the index it shows.
    """
    lines = inject_corruption(inject_outliers(readings_at(with_copies(row_indices(requests)))))
    copy_of = F.when(F.col("row_index") != F.col("position"), F.col("row_index"))
    return lines.select("request_id", F.col("position").alias("row_index"), "raw", copy_of.alias("copy_of"))
