"""Exact deduplication through an extendible-hash index kept on shared files.

Texts are compared after each run of white space becomes one space. The index
has one entry per distinct text. Its directory starts with one bucket for all
keys; a bucket over capacity splits on the next bit of the key, which doubles
the directory wherever that bit is new. Keys that are equal for different texts
stay in one bucket as a chain, told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm import tables

# A directory never has more than 2 ** DIRECTORY_BITS slots, so it can be broadcast.
DIRECTORY_BITS = 12

BUCKET_CAPACITY = 100_000


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY, bits: int = DIRECTORY_BITS) -> DataFrame:
    """The directory for a ``key`` column: ``slot`` (leading key bits), ``depth``, ``bucket``.

    ``depth`` is the number of leading bits after which the slot's bucket is no
    longer over capacity, or ``bits`` if none is enough. ``bucket`` is the first
    slot of the bucket, so buckets are in key order. An empty input gives an
    empty directory.
    """
    slots = keys.groupBy(slot_of(F.col("key"), bits).alias("slot")).count()
    splits = slots.select(
        "slot", "count", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")
    ).withColumn("first", F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)"))
    fitting = (
        splits.groupBy("depth", "first")
        .agg(F.sum("count").alias("entries"), F.collect_list("slot").alias("slots"))
        .where((F.col("entries") <= capacity) | (F.col("depth") == bits))
    )
    return (
        fitting.select(F.explode("slots").alias("slot"), F.struct("depth", "first").alias("at"))
        .groupBy("slot")
        .agg(F.min("at").alias("at"))
        .select("slot", "at.depth", F.col("at.first").alias("bucket"))
    )


def slot_of(key: Column, bits: int = DIRECTORY_BITS) -> Column:
    return F.shiftrightunsigned(key, 64 - bits).cast("int")


def build_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Index the distinct texts of ``docs`` (``doc_id``, ``text``) on shared files.

    One entry per distinct text: ``bucket``, ``key``, ``chain`` (0, 1, ... among
    different texts with an equal key), ``digest`` (SHA-256), ``keep_id`` (the
    smallest doc_id; null only if all are null) and ``copies``. Copies are
    merged by their bytes in each map task before the shuffle, so a text that
    makes up a third of the corpus costs its owner one row per task. Each owner
    task then sorts and writes one range of buckets.
    """
    text = normalised(F.col("text"))
    merged = (
        docs.select("doc_id", text.alias("text"))
        .groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))
        .select("key", F.sha2("text", 256).alias("digest"), "keep_id", "copies")
    )
    merged = tables.stage(merged, "distinct-texts")
    entries = merged.join(
        F.broadcast(directory(merged, capacity)), slot_of(F.col("key")) == F.col("slot")
    ).drop("slot", "depth")
    # Two different texts rarely share a key; only those that do are numbered.
    shared = entries.groupBy("key").count().where("count > 1").select("key")
    chains = (
        entries.join(shared, "key", "left_semi")
        .groupBy("key")
        .agg(F.array_sort(F.collect_list("digest")).alias("chain_digests"))
    )
    chain = F.coalesce(F.array_position("chain_digests", F.col("digest")) - 1, F.lit(0))
    entries = entries.join(chains, "key", "left").select(
        "bucket", "key", chain.cast("int").alias("chain"), "digest", "keep_id", "copies"
    )
    return tables.stage(
        entries.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key", "chain"), "text-index"
    )


def duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Find each document's group of equal texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest doc_id of
    the group), ``group_size``, ``kept`` (whether the row carries keep_id) and
    ``text_sha256`` of the normalised text. Null and empty texts are equal.
    Rows repeated with one doc_id are all marked like that doc_id. A null
    doc_id is kept only if its whole group has none. Other columns are ignored.
    """
    index = build_index(docs, capacity).select("digest", "key", "keep_id", "copies")
    text = normalised(F.col("text"))
    probes = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("digest")
    )
    return probes.join(index, ["key", "digest"]).select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document per distinct text, all columns as they were.

    The one with the smallest doc_id stays; of rows repeated with that doc_id, one.
    """
    kept = duplicates(docs).where("kept").select(F.struct("doc_id", "text_sha256").alias("_row")).distinct()
    marked = docs.withColumn("_row", F.struct("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")))
    return marked.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole documents table."""
    return duplicates(tables.documents(spark, data_dir))
