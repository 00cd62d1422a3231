"""Near-duplicate documents: HyperMinHash sketches, banding, and exact confirmation.

A document is the set of its five-word shingles. Its sketch has several
repetitions of a small HyperMinHash: a shingle's hash picks a bucket, and the
bucket keeps its smallest hash as a count of leading zeros and some bits of
mantissa. Bands of registers from different repetitions, shaped by the
similarity asked for, gather candidates into coarse groups. Within a group, estimates from the sketches, corrected for
register collisions, select what is compared on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm import tables, words
from groundtrack.llm.components import connected_components

SHINGLE = 5
MIN_SIMILARITY_PERCENT = 85

REPETITIONS = 8
BUCKETS = 16
MANTISSA_BITS = 10

# Two sets just at the threshold may miss all bands once in this many pairs.
PAIRS_PER_MISS = 25_000
# With more shifts, bands would have more than one register in common.
MAX_SHIFTS = 4

# Groups with more shingles than this are compared block by block.
BLOCK_SHINGLES = 2_000_000

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key long, bands array<long>"
EMPTY = 0


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the offsets of the texts.

    A text with fewer than five words has its whole word sequence as its one shingle.
    """
    block = words.Block(texts, lower=True)
    starts, hashes = block.windows(SHINGLE)
    rows = block.rows()[starts]
    short = np.flatnonzero((block.counts > 0) & (block.counts < SHINGLE))
    whole = words.Sequence(block.hashes).hashes(block.first[short], block.first[short + 1])
    rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """HyperMinHash registers per set: leading zeros and mantissa of each bucket's minimum; 0 if empty."""
    texts = len(offsets) - 1
    rows = np.repeat(np.arange(texts), np.diff(offsets))
    result = np.zeros((texts, REPETITIONS, BUCKETS), dtype=np.uint16)
    for repetition in range(REPETITIONS):
        value = words.mix(hashes ^ words.BYTE_CODES[repetition])
        place = rows * BUCKETS + (value % np.uint64(BUCKETS)).astype(np.int64)
        smallest = np.full(texts * BUCKETS, np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(smallest, place, value)
        used = np.zeros(texts * BUCKETS, dtype=bool)
        used[place] = True
        bits = np.frexp(smallest.astype(np.float64))[1]  # 64 minus the leading zeros
        bits = np.clip(bits, MANTISSA_BITS + 1, 64)
        mantissa = smallest >> (bits - 1 - MANTISSA_BITS).astype(np.uint64) & np.uint64((1 << MANTISSA_BITS) - 1)
        packed = (65 - bits).astype(np.uint64) << np.uint64(MANTISSA_BITS) | mantissa
        result[:, repetition] = np.where(used, packed, EMPTY).astype(np.uint16).reshape(texts, BUCKETS)
    return result


def band_shape(percent: int) -> tuple[int, int]:
    """Registers per band, and shifts of BUCKETS bands each, that find pairs of ``percent`` similarity.

    The longest bands that need no more than MAX_SHIFTS are the most selective.
    """
    for length in range(REPETITIONS, 1, -1):
        missed = 1 - min(percent / 100, 0.999) ** length
        shifts = math.ceil(math.log(PAIRS_PER_MISS) / -math.log(missed) / BUCKETS)
        if shifts <= MAX_SHIFTS:
            return length, shifts
    raise ValueError(f"no bands find pairs of only {percent} % similarity")


def band_keys(sketch: np.ndarray, percent: int) -> np.ndarray:
    """Hash of each band: registers from different repetitions; 0 where all of them are empty."""
    keys = []
    length, shifts = band_shape(percent)
    for shift in range(shifts):
        key = np.full((len(sketch), BUCKETS), 1 + shift, dtype=np.uint64)
        empty = np.ones((len(sketch), BUCKETS), dtype=bool)
        for step in range(length):
            repetition = (shift * length + step) % REPETITIONS
            column = np.roll(sketch[:, repetition], -shift * repetition, axis=1)
            key = words.mix(key * words.BASE + column)
            empty &= column == EMPTY
        key = words.mix(key + np.arange(BUCKETS, dtype=np.uint64))
        keys.append(np.where(empty, np.uint64(0), key))
    return np.concatenate(keys, axis=1)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates of a sketch with others, without the matches due to chance.

    Registers of unrelated minima agree when both leading zeros and mantissa
    do: with probability 1/3 times 2 ** -MANTISSA_BITS.
    """
    used = (one != EMPTY) | (others != EMPTY)
    matches = ((one == others) & used).sum(axis=(1, 2))
    share = matches / np.maximum(used.sum(axis=(1, 2)), 1)
    chance = 2.0**-MANTISSA_BITS / 3
    return (share - chance) / (1 - chance)


def _sketch(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.blocks(batches):
            hashes, offsets = shingle_sets(batch["text"])
            sizes = np.diff(offsets)
            bands = band_keys(registers(hashes, offsets), percent)
            # Sets so small that one more shingle takes them below the threshold link with equal sets only.
            bands[100 * sizes < percent * (sizes + 1)] = 0
            present = bands != 0
            band_offsets = np.concatenate([[0], np.cumsum(present.sum(axis=1))]).astype(np.int32)
            set_keys = words.Sequence(hashes).hashes(offsets[:-1], offsets[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes.astype(np.int64)),
                    pa.array(set_keys.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(band_offsets), pa.array(bands[present].view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


class _Group:
    """The sets of one coarse group or pair of blocks, linked exactly."""

    def __init__(self, nodes: np.ndarray, sets: list[np.ndarray]):
        self.nodes = nodes
        self.sizes = np.array([len(s) for s in sets])
        hashes = np.concatenate(sets)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.sketches = registers(hashes, self.offsets)
        _, self.elements = np.unique(hashes, return_inverse=True)
        holders = np.argsort(self.elements, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[holders]
        self.first = np.searchsorted(self.elements[holders], np.arange(self.elements.max() + 2))

    def _shared(self, i: int) -> np.ndarray:
        """Size of the intersection of set ``i`` with every set."""
        elements = self.elements[self.offsets[i] : self.offsets[i + 1]]
        starts, counts = self.first[elements], self.first[elements + 1] - self.first[elements]
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.bincount(self.holders[np.repeat(starts, counts) + steps], minlength=len(self.nodes))

    def links(self, percent: int) -> Iterator[tuple[int, int]]:
        """Links of a spanning forest of the graph of similar sets."""
        # Estimates from 128 registers are off by more than 0.2 once in many millions.
        least = percent / 100 - 0.2
        waiting = np.arange(len(self.nodes))
        while len(waiting):
            frontier, waiting = [waiting[0]], waiting[1:]
            while frontier and len(waiting):
                i = frontier.pop()
                likely = estimated_similarity(self.sketches[i], self.sketches[waiting]) >= least
                if likely.any():
                    both = self._shared(i)[waiting]
                    near = likely & (100 * both >= percent * (self.sizes[i] + self.sizes[waiting] - both))
                    frontier.extend(waiting[near])
                    yield from ((self.nodes[i], self.nodes[j]) for j in waiting[near])
                    waiting = waiting[~near]


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes, sets = None, [], []
        found: list[tuple[int, int]] = []

        def emit() -> pa.RecordBatch:
            a, b = zip(*found) if found else ((), ())
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            for group, node, stored in zip(batch["part"].to_pylist(), batch["node"].to_pylist(), batch["shingles"]):
                if group != current:
                    if len(nodes) > 1:
                        found.extend(_Group(np.array(nodes), sets).links(percent))
                    current, nodes, sets = group, [], []
                nodes.append(node)
                sets.append(np.frombuffer(stored.as_buffer(), dtype=np.uint64))
            yield emit()
        if len(nodes) > 1:
            found.extend(_Group(np.array(nodes), sets).links(percent))
        yield emit()

    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.blocks(batches):
        hashes, offsets = shingle_sets(batch["text"])
        stored = pa.array([hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["node"], batch["parts"], stored], names=["node", "parts", "shingles"])


def classes(docs: DataFrame, percent: int) -> DataFrame:
    """Each document's set size, set key and, as ``node``, the smallest doc_id with an equal set."""
    sketched = tables.stage(docs.select("doc_id", "text").mapInArrow(_sketch(percent), SKETCH_SCHEMA), "shingle-sketches")
    return sketched


def coarse_groups(nodes: DataFrame) -> DataFrame:
    """Connect ``node`` rows that share a band; returns ``node``, ``group``, ``n_shingles``."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1")
    edges = bands.join(shared, "band").where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    groups = connected_components(edges.distinct())
    return nodes.join(groups, "node").select("node", F.col("component").alias("group"), "n_shingles")


def similar_groups(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links) and ``kept`` (whether it is the
    row's own). Texts without words link with nothing. Rows repeated with one
    doc_id share its component; null ids get a component of null unless they
    link with others. Other columns are ignored.
    """
    sketched = classes(docs, percent)
    sets = (
        sketched.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    )
    sets = tables.stage(sets, "shingle-classes")
    members = tables.stage(coarse_groups(sets.where("node is not null")), "coarse-groups")

    # A group over the block size is cut into blocks, and every two blocks meet in one task.
    blocks = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    parts = members.join(blocks, "group").select(
        "node",
        F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.xxhash64("group", F.least(own, other), F.greatest(own, other)),
        ).alias("parts"),
    )
    full = (
        docs.select(F.col("doc_id").alias("node"), "text")
        .join(parts, "node")
        .mapInArrow(_full_sets, "node long, parts array<long>, shingles binary")
        .select("node", F.explode("parts").alias("part"), "shingles")
    )
    links = full.repartition("part").sortWithinPartitions("part", "node").mapInArrow(_confirm(percent), "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "_node")
    representatives = sets.join(linked, F.col("node") == F.col("_node"), "left").select(
        "set_key", F.coalesce("component", "node").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketched.drop("bands")
        .join(representatives, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_copies(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """The rows of ``docs`` with one document per group of similar texts, columns as they were."""
    kept = similar_groups(docs, percent).where("kept").select("doc_id").distinct()
    return docs.join(kept.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates over the whole documents table."""
    return similar_groups(tables.documents(spark, data_dir))
