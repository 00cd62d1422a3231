"""Secret scan: fixed patterns, and character models for secrets without a telling context.

Two first-order Markov models over characters are trained: one on random
strings, one on the ordinary names of all texts and on seeded dated names and
paths, of which some texts have few. A long token whose log-likelihood ratio per
character favours the random model is a secret.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm import tables

ASSIGNMENT = (
    r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
MIN_VALUE = 6

# Pattern of each kind. Kinds of equal start are listed in this order, "random" last.
KINDS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WIDTH = len(ALPHABET) + 1  # place 0 is for any other character

# Nats per character by which the random model has to win.
MIN_RATIO = 0.5

# Weight of a character's overall share against the pairs seen.
PRIOR_PAIRS = 5.0

SAMPLED_STRINGS = 20_000

# Letters with a short number after them, and numbers, joined by separators: no random string for long.
PART = r"(?:[A-Za-z]++\d{0,4}+|\d{1,8}+)"
ORDINARY = rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{{4}})[+/_=-]*+{PART}(?:[+/_=-]++{PART})*+[+/_=-]*+(?![A-Za-z0-9])"

PATH_WORDS = (
    "usr local lib share home data backup report weekly daily log site packages python node modules release version"
    " Users Documents images archive station export config build test main index UTF ISO"
).split()

# Weight of the seeded names against the names of the texts.
SEEDED_SHARE = 0.1


def random_strings(spark: SparkSession, count: int = SAMPLED_STRINGS) -> DataFrame:
    """Seeded random strings in hexadecimal, Base64 and alphanumeric writing, as ``token``."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=+$", "")
    writings = [F.substring(digest, 1, 40), base64, F.regexp_replace(base64, "[+/]", "7"), F.upper(F.substring(digest, 1, 32))]
    return spark.range(count).select(F.element_at(F.array(*writings), (F.col("id") % len(writings) + 1).cast("int")).alias("token"))


def dated_names_and_paths(spark: SparkSession, count: int = SAMPLED_STRINGS) -> DataFrame:
    """Seeded names with dates, numbers and folders, as ``token``."""
    draw = lambda place, size: F.pmod(F.xxhash64("id", F.lit(place)), F.lit(size)).cast("int")
    word = lambda place: F.element_at(F.array(*map(F.lit, PATH_WORDS)), draw(place, len(PATH_WORDS)) + 1)
    date = [draw(10, 60) + 1980, draw(11, 12) + 1, draw(12, 28) + 1]
    writings = [
        F.format_string("%s-%d-%02d-%02d-%s", word(0), *date, word(1)),
        F.format_string("%s_%d%02d%02d_%s", word(0), *date, word(1)),
        F.format_string("/%s/%s/%s%d/%s-%s", word(0), word(1), word(2), draw(13, 100), word(3), word(4)),
        F.format_string("%s=%d/%s+%s-%d", word(0), draw(14, 10_000), word(1), word(2), draw(15, 100)),
    ]
    return spark.range(count).select(F.element_at(F.array(*writings), (F.col("id") % len(writings) + 1).cast("int")).alias("token"))


def ordinary_identifiers(docs: DataFrame) -> DataFrame:
    """Words, identifiers, paths and dated names of all texts, as ``token``."""
    return docs.select(F.explode(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(ORDINARY), F.lit(0))).alias("token"))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, from ``samples`` (``token``, ``is_random``).

    Pairs are counted on Spark, once per different token; the model has one
    number per pair of places in the alphabet. A character followed by few
    others leans on how common the next character is in its class. Null tokens
    count for nothing.
    """
    seeded = dated_names_and_paths(samples.sparkSession).withColumn("is_random", F.lit(2))
    tokens = samples.select("token", "is_random").unionByName(seeded).where("length(token) > 1")
    pairs = tokens.groupBy("is_random", "token").agg(F.count("*").alias("times")).select(
        "is_random", "times", F.explode(F.expr(f"transform(sequence(1, length(token) - 1), i -> {_pair_code('token')})")).alias("pair")
    )
    counts = [[[0.0] * WIDTH for _ in range(WIDTH)] for _ in range(3)]
    for row in pairs.groupBy("is_random", "pair").agg(F.sum("times").alias("times")).collect():
        counts[row["is_random"]][row["pair"] // WIDTH][row["pair"] % WIDTH] += row["times"]
    ordinary, random, names = counts
    found, made = (sum(map(sum, table)) for table in (ordinary, names))
    scale = SEEDED_SHARE * max(found, made) / made
    ordinary = [[n + scale * m for n, m in zip(*rows)] for rows in zip(ordinary, names)]
    return [r - o for r, o in zip(_log_shares(random), _log_shares(ordinary))]


def _log_shares(counts: list[list[float]]) -> list[float]:
    """Log-probability of each next character given the one before."""
    totals = [sum(column) + 0.5 for column in zip(*counts)]
    common = [t / sum(totals) for t in totals]
    return [
        math.log((n + PRIOR_PAIRS * share) / (sum(row) + PRIOR_PAIRS)) for row in counts for n, share in zip(row, common)
    ]


def _pair_code(token: str) -> str:
    """SQL for the code of the character pair at positions i and i + 1 of a token."""
    first, second = (f"instr('{ALPHABET}', substr({token}, {i}, 1))" for i in ("i", "i + 1"))
    return f"{first} * {WIDTH} + {second}"


MATCHES = "array<struct<start: int, end: int, value: string>>"


def _located() -> Column:
    """Positions of ``matches`` from the pieces of text ``between`` them."""
    return F.expr(f"""aggregate(
        sequence(0, size(matches) - 1),
        named_struct('found', cast(array() as {MATCHES}), 'at', 0),
        (done, i) -> named_struct(
            'found', concat(done.found, array(named_struct(
                'start', done.at + length(between[i]),
                'end', done.at + length(between[i]) + length(matches[i]),
                'value', matches[i]))),
            'at', done.at + length(between[i]) + length(matches[i])),
        done -> done.found)""")


def _with_matches(df: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Add column ``kind``: the non-overlapping matches of a pattern in ``text``, from the left."""
    df = df.withColumn("matches", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    df = df.withColumn("between", F.when(F.size("matches") > 0, F.split("text", pattern, -1)))
    found = F.when(F.size("matches") > 0, _located()).otherwise(F.array().cast(MATCHES))
    return df.withColumn(kind, found).drop("matches", "between")


def _spans(kind: str, rank: int) -> Column:
    return F.transform(
        kind, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def log_ratio(token: Column, model: list[float]) -> Column:
    """Log-likelihood ratio per character pair of a token; positive where it looks random."""
    values = F.split(F.lit(",".join(f"{v:.6g}" for v in model)), ",").cast("array<double>")
    place = lambda at: F.instr(F.lit(ALPHABET), F.substr(token, at, F.lit(1)))
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(token) - 1),
        F.lit(0.0),
        lambda done, i: done + F.get(values, place(i) * WIDTH + place(i + 1)),
    )
    return total / (F.length(token) - 1)


def find_secrets(docs: DataFrame, model: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """Find the secrets of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``base`` (spans of the fixed
    patterns) and ``added`` (tokens with a letter that look random and touch no
    span of ``base``), each an array of structs ``start``, ``rank``, ``end`` and
    ``kind`` in text order. Positions count characters; ends are exclusive.
    Null and empty texts have no spans. Other columns are ignored.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in {**KINDS, RANDOM: TOKEN}.items():
        found = _with_matches(found, kind, pattern)
    long_enough = lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= MIN_VALUE
    found = found.withColumn("assign", F.filter("assign", long_enough))
    base = F.array_sort(F.concat(*[_spans(kind, rank) for rank, kind in enumerate(KINDS)]))
    found = found.select("doc_id", base.alias("base"), RANDOM)
    apart = lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    random = lambda m: m["value"].rlike("[A-Za-z]") & apart(m) & (log_ratio(m["value"], model) > min_ratio)
    found = found.withColumn(RANDOM, F.filter(RANDOM, random))
    return found.select("doc_id", "base", _spans(RANDOM, len(KINDS)).alias("added"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole documents table: counts per kind, a digest of the fixed spans, and all spans."""
    docs = tables.documents(spark, data_dir)
    samples = random_strings(spark).withColumn("is_random", F.lit(1)).unionByName(
        ordinary_identifiers(docs).withColumn("is_random", F.lit(0))
    )
    found = find_secrets(docs, train(samples))
    return found.select(
        "doc_id",
        *[_count("base", kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("base", "added"))).alias("spans"),
        _count("added", RANDOM).alias("n_random"),
    )
