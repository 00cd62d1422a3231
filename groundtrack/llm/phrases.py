"""Phrases whose words occur together more often than apart.

Every word of a piece opens one window of the longest length, padded at the
piece's end. Only these windows are counted, first within each task. A ROLLUP
over their words then sums all windows that begin alike, and so gives the count
of every shorter run without listing it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtrack.llm import tables

# Marks and line ends that no phrase reaches over. A mark can't be a word, so
# a line end can stand between the words of two pieces.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"\n"
SEPARATED = bytes.maketrans(PIECE_ENDS + b"\t", END * len(PIECE_ENDS) + b" ")

LONGEST = 3
MIN_COUNT = 10
LONGER_SHARE_PERCENT = 50
PER_LANG = 2_000

# Words a task gathers before it counts their windows.
GATHERED_WORDS = 2_000_000

WINDOW_COUNTS = "lang string, head string, last string, f long"


def _words(text: bytes) -> list[bytes]:
    """The words of a text in order, with ``END`` after each piece; some entries are empty."""
    marked = text.lower().translate(SEPARATED)  # bytes: only A to Z change case
    return (marked.replace(END, b" " + END + b" ") + b" " + END).split(b" ")


def _counted(lang: str, words: list[bytes], longest: int) -> pa.Table:
    """Distinct windows of the words: ``head`` (all words but the last, joined by spaces), ``last`` and their number."""
    found = pa.array(words, pa.binary())
    found = found.filter(pc.not_equal(pc.binary_length(found), 0)).dictionary_encode()
    # Numbered in the order of their bytes, so that sorted windows compress well in the shuffle.
    order = pc.array_sort_indices(found.dictionary)
    numbers = np.empty(len(order), np.int64)
    numbers[order.to_numpy()] = np.arange(len(order))
    vocabulary = found.dictionary.take(order)
    codes = numbers[found.indices.to_numpy()]
    end = vocabulary.index(pa.scalar(END, pa.binary())).as_py()
    starts = np.flatnonzero(codes != end)
    padded = np.concatenate([codes, np.full(longest, end)])
    inside, columns = np.ones(len(starts), bool), []
    for place in range(longest):
        column = padded[starts + place]
        inside &= column != end
        columns.append(pa.array(column, mask=~inside))
    names = [f"w{place + 1}" for place in range(longest)]
    windows = pa.table(columns, names).group_by(names).aggregate([([], "count_all")])
    windows = windows.sort_by([(name, "ascending") for name in names]).combine_chunks()
    texts = [vocabulary.take(windows[name].combine_chunks()) for name in names]
    head = pc.binary_join_element_wise(*texts[:-1], b" ", null_handling="skip")
    return pa.table(
        {
            "lang": pa.repeat(pa.scalar(lang), len(windows)),
            "head": head.view(pa.string()),
            "last": pc.fill_null(texts[-1], b"").view(pa.string()),
            "f": windows["count_all"],
        }
    )


def _windows(longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the windows at all words of one task's documents, a bounded number of words at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, list[bytes]] = defaultdict(list)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, words in held.items():
                yield from _counted(lang, words, longest).to_batches(max_chunksize=50_000)
            held.clear()

        gathered = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = _words(text.as_py())
                held[lang] += words
                gathered += len(words)
                if gathered > GATHERED_WORDS:
                    yield from counted()
                    gathered = 0
        yield from counted()

    return count


def frequent_runs(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """Runs of 1 to ``longest`` words that occur ``min_count`` times: ``lang``, ``words`` (an array) and ``f``.

    The row without words holds the language's number of words, however small.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(_windows(longest), WINDOW_COUNTS)
    # Rows with one head meet in one partition, which serves the sums of whole windows and of heads alike.
    counted = counted.repartition("lang", "head").groupBy("lang", "head", "last").agg(F.sum("f").alias("f"))
    counted = counted.withColumn("of_head", F.sum("f").over(Window.partitionBy("lang", "head")))
    # A rare run is no phrase, and its first words count for shorter runs alone: leave out its last word early.
    # A head cut short by its piece's end also begins longer heads, so its sum isn't the whole count.
    shorter = F.substring_index("head", " ", longest - 2)
    rare_head = (F.col("of_head") < min_count) & (shorter != F.col("head")) & F.lit(longest > 2)
    run = (
        F.when(rare_head, shorter)
        .when((F.col("f") < min_count) | (F.col("last") == ""), F.col("head"))
        .otherwise(F.concat_ws(" ", "head", "last"))
    )
    runs = counted.groupBy("lang", run.alias("run")).agg(F.sum("f").alias("f")).withColumn("words", F.split("run", " "))
    places = [f"w{i + 1}" for i in range(longest)]
    padded = runs.select("lang", "f", *[F.coalesce(F.get("words", F.lit(i)), F.lit("")).alias(p) for i, p in enumerate(places)])
    sums = padded.rollup("lang", *places).agg(F.sum("f").alias("f"), F.grouping_id().alias("level"))
    # A summed-up place is null, a place past the window's end is empty: such runs are counted one level up.
    complete = F.forall(F.array(*places), lambda word: F.coalesce(word != "", F.lit(True)))
    total = F.col("w1").isNull()
    return sums.where((F.col("level") < (1 << longest)) & complete & (total | (F.col("f") >= min_count))).select(
        "lang", F.array_compact(F.array(*places)).alias("words"), "f"
    )


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(15,0)")


def _scored(frequent: DataFrame, longest: int) -> DataFrame:
    """Candidates with the counts of both parts at their weakest cut."""
    phrases = frequent.where(F.size("words") > 1)
    cuts = phrases.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "*",
        F.slice("words", F.lit(1), F.col("k")).alias("head"),
        F.slice("words", F.col("k") + 1, F.lit(longest)).alias("tail"),
    )
    heads = frequent.select("lang", F.col("words").alias("head"), F.col("f").alias("l"))
    tails = frequent.select("lang", F.col("words").alias("tail"), F.col("f").alias("r"))
    whole = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
    # In decimals, since the products can pass 64 bits.
    top = (_exact("a") * _exact("a")).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    whole = whole.withColumn("top", top).withColumn("bottom", _exact("l") * _exact("r"))
    whole = whole.withColumn("score", F.expr("top div bottom"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return whole.groupBy("lang", "words", "a").agg(weakest).select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def _contained(frequent: DataFrame, longest: int) -> DataFrame:
    """For each run of two words or more, the highest count of a longer run that holds it."""
    parts = []
    for size in range(2, longest):
        longer = frequent.where(F.size("words") > size)
        starts = F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("start")
        parts.append(longer.select("lang", "words", "f", starts).select("lang", F.expr(f"slice(words, start, {size})").alias("words"), "f"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.groupBy("lang", "words").agg(F.max("f").alias("longer"))


def collocations(
    docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, per_lang: int = PER_LANG
) -> DataFrame:
    """The ``per_lang`` best phrases of 2 to ``longest`` words of each language.

    ``docs`` has ``text`` and ``lang``; a null language counts as ``und``, a
    null text as empty, and repeated rows count each time. Letters A to Z are
    lower-cased. A phrase occurs ``a`` times, at least ``min_count``. It is cut
    where its parts, seen ``l`` and ``r`` times, hold together least, and
    scores a million times ``a * a / (l * r)`` there, rounded down. A phrase
    gives way to a longer one that accounts for half its occurrences. Equal
    scores are ranked by ``a``, then by the phrase. ``n`` is the number of words
    of the language. Without any phrase the result is empty.
    """
    if longest < 2:
        raise ValueError("a phrase has at least two words")
    counts = tables.stage(frequent_runs(docs, longest, min_count), "phrase-counts")
    frequent = counts.where(F.size("words") > 0)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    scored = _scored(frequent, longest)
    if longest > 2:
        scored = scored.join(_contained(frequent, longest), ["lang", "words"], "left")
        scored = scored.where(F.coalesce(100 * F.col("longer") < LONGER_SHARE_PERCENT * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("phrase", F.array_join("words", " ")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= per_lang).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents table."""
    return collocations(tables.documents(spark, data_dir))
