"""Removing long passages that repeat anywhere in the corpus, found by recompression.

Each text's words are recompressed in rounds: doubled words become one symbol,
then pairs of symbols do, where the left symbol's name falls in one half of all
names and the right one's in the other. A name is a hash of what it stands for,
so every task gives equal pairs the same name, and whether symbols pair up
depends only on their neighbours: inside equal passages the symbols are equal.
Each window of words is represented by the smallest name inside it. Only
windows whose name occurs elsewhere are then compared word for word, by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm import tables, words

WINDOW = 35

# After one round of doubles and two of pairs a symbol covers at most 8 words,
# and what starts at a word depends on the 8 words before it and the 10 from it on.
PAIR_ROUNDS = 2
CONTEXT_BEFORE = 8
CONTEXT_AFTER = 10
NAMED_WORDS = 16

FOUND_SCHEMA = "name long, row long, at long, sure boolean"
HIGHEST = np.iinfo(np.uint64).max


def _merge(names: np.ndarray, starts: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each marked symbol and the one after it by one symbol."""
    merged = names.copy()
    at = np.flatnonzero(left)
    merged[at] = words.mix(names[at] * words.BASE + names[at + 1])
    keep = np.ones(len(names), dtype=bool)
    keep[at + 1] = False
    return merged[keep], starts[keep]


def recompress(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the symbols that a sequence of word hashes ends up as, and their first words."""
    names, starts = hashes, np.arange(len(hashes))
    same = np.zeros(len(names) + 2, dtype=bool)  # same[i + 1]: symbol i equals the next one
    same[1 : len(names)] = names[1:] == names[:-1]
    names, starts = _merge(names, starts, same[1:-1] & ~same[:-2] & ~same[2:])
    for _ in range(PAIR_ROUNDS):
        names = words.mix(names)
        right = names >> np.uint64(63) == 1
        left = np.zeros(len(names), dtype=bool)
        left[:-1] = ~right[:-1] & right[1:]
        names, starts = _merge(names, starts, left)
    return names, starts


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each NAMED_WORDS values in a row."""
    values, reach = values.copy(), 1
    while reach < NAMED_WORDS:
        values[:-reach] = pick(values[:-reach], values[reach:])
        reach *= 2
    return values


class Windows:
    """The windows of a block: first words, and the smallest symbol name inside each.

    ``symbols`` and ``symbol_names`` are the places of the symbols that are the
    smallest of some window; a name can have several.
    """

    def __init__(self, block: words.Block, size: int = WINDOW):
        ends = np.repeat(block.first[1:], block.counts)
        self.starts = np.flatnonzero(np.arange(len(ends)) + size <= ends)
        names, at = recompress(block.hashes)
        # Short symbols are common; the words around one, which every window that can choose it holds, are not.
        around = words.Sequence(block.hashes).hashes(
            np.maximum(at - CONTEXT_BEFORE, 0), np.minimum(at + CONTEXT_AFTER, len(ends))
        )
        names = names >> np.uint64(32) << np.uint64(32) | around >> np.uint64(32)
        spread = np.full(len(ends), HIGHEST, dtype=np.uint64)
        spread[at] = names
        self.names = _slide(spread, np.minimum)[self.starts + CONTEXT_BEFORE]
        # Largest of the minima of all windows that hold a symbol: its own name if one chose it.
        chosen = np.zeros(len(ends) + NAMED_WORDS, dtype=np.uint64)
        chosen[self.starts + CONTEXT_BEFORE + NAMED_WORDS - 1] = self.names
        used = _slide(chosen, np.maximum)[at] == names
        self.symbols, self.symbol_names = at[used], names[used]


def _sightings(names: np.ndarray, batch: pa.RecordBatch, rows: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows for names seen in a batch; names seen twice in it are sure to repeat.

    Of those, one row keeps the name to meet other batches; the others get
    random names, so that a name found all over the corpus does not fill one task.
    """
    _, first, where, counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    sure = counts[where] > 1
    spare = sure.copy()
    spare[first] = False
    names = np.where(spare, words.mix(names + np.arange(len(names), dtype=np.uint64) * words.BASE), names)
    return pa.RecordBatch.from_arrays(
        [pa.array(names.view(np.int64)), batch["row"].take(pa.array(rows)), pa.array(at), pa.array(sure)],
        names=["name", "row", "at", "sure"],
    )


def _name_texts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.blocks(batches):
            block = words.Block(batch["text"])
            windows = Windows(block, size)
            names = windows.symbol_names
            yield _sightings(names, batch, block.rows()[windows.symbols], names.view(np.int64))

    return run


def _hash_windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.blocks(batches):
            block = words.Block(batch["text"])
            found = Windows(block, size)
            windows, names = found.starts, found.names
            rows = block.rows()[windows]
            shared = batch["shared"]
            shared_rows = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy()))
            shared_names = shared.flatten().to_numpy().view(np.uint64)
            suspect = np.isin(
                words.mix(names + rows.astype(np.uint64)), words.mix(shared_names + shared_rows.astype(np.uint64))
            )
            windows, rows = windows[suspect], rows[suspect]
            hashes = words.Sequence(block.hashes).hashes(windows, windows + size)
            yield _sightings(hashes, batch, rows, windows - block.first[rows])

    return run


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by name, those that are sure or share their name with a neighbour."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        names = batch["name"].to_numpy()
        equal = names[1:] == names[:-1]
        repeated = batch["sure"].to_numpy(zero_copy_only=False).copy()
        repeated[1:] |= equal
        repeated[:-1] |= equal
        last = batch.slice(batch.num_rows - 1)
        held = last.set_column(3, "sure", pa.array(repeated[-1:]))
        yield batch.slice(0, batch.num_rows - 1).filter(pa.array(repeated[:-1])).select(["row", "at"])
    if held is not None:
        yield held.filter(held["sure"]).select(["row", "at"])


def _repeated(sightings: DataFrame, result: str) -> DataFrame:
    """Each text's values of ``at`` whose name was seen elsewhere, as a list."""
    return (
        sightings.repartition("name")
        .sortWithinPartitions("name")
        .mapInArrow(_equal_neighbours, "row long, at long")
        .groupBy("row")
        .agg(F.collect_list("at").alias(result))
    )


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.blocks(batches):
            counts, removed, kept = [], [], []
            for text, starts in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["starts"]):
                found = (text or b"").split()
                counts.append(len(found))
                if starts.is_valid:
                    edges = np.zeros(len(found) + 1, dtype=np.int64)
                    at = np.unique(starts.values.to_numpy())
                    edges[at] += 1
                    edges[at + size] -= 1
                    found = [found[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(found))
                kept.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Remove every word of ``docs`` (``doc_id``, ``text``) inside a repeated window of ``size`` words.

    A window repeats if the same words also start at another place, in the same
    document or another. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text``, the words that stay joined by single
    spaces. Copies of a text lose all their windows, the first copy included.
    Null and empty texts have no words. Other columns are ignored. ``size``
    must be at least 35, so that each window has a symbol of its own.
    """
    if size < CONTEXT_BEFORE + NAMED_WORDS - 1 + CONTEXT_AFTER:
        raise ValueError(f"windows of {size} words are too short to be named by their inside")
    # Rows that share both id and text share their windows too.
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    shared = _repeated(texts.mapInArrow(_name_texts(size), FOUND_SCHEMA), "shared")
    suspects = texts.join(shared, "row")
    starts = tables.stage(_repeated(suspects.mapInArrow(_hash_windows(size), FOUND_SCHEMA), "starts"), "repeated-windows")
    return (
        texts.join(starts, "row", "left")
        .select("doc_id", "text", "starts")
        .mapInArrow(_cut(size), "doc_id long, n_words long, n_removed long, kept_text string")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each row of the documents table, with a digest in place of the text."""
    kept = without_repeats(tables.documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
