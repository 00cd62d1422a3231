"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole passes over the source come first;
what is left of the budget is filled with a weighted sample: every document
draws an exponential key divided by its quality weight, and documents are taken
in the order of their keys until their sizes fill the budget. The chance to come
early is so in proportion to the weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtrack.llm import tables

WORD = r"[^ \t-\r]+"

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_PASSES = 2.0

# Keys are counted in this many ranges per source; only documents in the range
# where the budget ends have to be sorted.
KEY_RANGES = 4096


def quality_weight(text: Column, size: Column) -> Column:
    """1 for plain prose, falling towards 0 with the number of markup symbols per word."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.when(size > 0, 1 / (1 + 4 * symbols / size)).otherwise(1.0)


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_passes: float = MAX_PASSES,
) -> DataFrame:
    """Word budgets for sources (``source``, ``source_size``); adds ``target``.

    Sources in code point order, null last, take the weights in turn and divide
    ``share`` times the words of all. No target exceeds ``max_passes`` times its
    source; the excess goes to the others by weight. With sources sorted by the
    level at which they fill up, those up to some point are full and the rest
    divide what remains, so one pass over the sorted table finds all targets.
    The table has one row per source, whatever the size of the corpus.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("level", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    cap = F.col("source_size") * max_passes
    table = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("level", cap / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full", F.coalesce(F.sum(cap).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("offer", (F.col("budget") - F.col("full")) / F.col("open"))
        .withColumn("place", F.row_number().over(by_level))
        .withColumn("first", F.min(F.when(F.col("offer") <= F.col("level"), F.struct("place", "offer"))).over(everything))
    )
    target = F.least(cap, F.coalesce(F.col("first.offer") * F.col("weight"), cap))
    return table.select("source", "source_size", target.cast("double").alias("target"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_passes: float = MAX_PASSES,
    seed: int = 17,
) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns one row per input
    row: ``doc_id``, ``size`` (words; 0 for null and empty texts),
    ``source_size``, ``target`` and ``taken``. The document in which a budget
    ends is taken in part. Keys depend on ``doc_id`` and ``seed`` only, so
    reruns agree; equal keys are ordered by doc_id and size. Null is a source
    of its own. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", "source", text.alias("text"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    sized = sized.select("doc_id", "source", "size", (-F.log(draw) / quality_weight(F.col("text"), F.col("size"))).alias("key"))
    key_range = F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).cast("int")
    sized = tables.stage(sized.withColumn("key_range", key_range), "sized-documents")

    counted = sized.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    targets = source_targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("long")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")
    )
    in_order = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
    last = (
        before.alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .groupBy("t.source", "t.source_size", "t.target", "t.passes", "t.rest")
        .agg(F.max(F.when(F.col("before") <= F.col("rest"), F.struct("key_range", "before"))).alias("last"))
        .select("source", "source_size", "target", "passes", "rest", F.col("last.key_range").alias("last_range"), "last.before")
    )
    last = tables.stage(last, "source-budgets")

    joined = sized.alias("d").join(last.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).drop(F.col("s.source"))
    by_key = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.col("before") + F.coalesce(F.sum("size").over(by_key), F.lit(0))
    partial = F.greatest(F.lit(0), F.least(F.col("size"), F.round(F.col("rest") - earlier).cast("long")))
    ending = joined.where("key_range = last_range").withColumn("extra", partial)
    others = joined.where("key_range <> last_range").withColumn(
        "extra", F.when(F.col("key_range") < F.col("last_range"), F.col("size")).otherwise(0)
    )
    return ending.unionByName(others).select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("extra")).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, columns as in ``docs``, each repeated as often as it was taken.

    A document taken in part stays whole if at least half of it was taken.
    """
    taken = mix(docs, **options).where("taken > 0")
    times = taken.groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("_times"))
    times = times.where("_times > 0").withColumnRenamed("doc_id", "_id")
    return (
        docs.join(times, F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .drop("_id", "_times", "_copy")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each row of the documents table."""
    return mix(tables.documents(spark, data_dir))
