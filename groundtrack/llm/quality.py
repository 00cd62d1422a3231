"""Quality rules: per-text statistics and lines that many documents of a host share.

Lines are compared after lower-casing A-Z and reducing white space to single
spaces. A line counts once per different text. Edited copies of one text count
once too: they are similar as a whole and have no more lines than the copies have
in common. Pages that add lines of their own to the same notice each count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm import near_dedup, tables, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# A line is boilerplate when more than this share of a host's documents carry it.
# Up to the small number of documents, a line may be shared by chance on any host.
MAX_DOCUMENTS_PER_LINE = 5
MAX_SHARE_PER_LINE = 0.005

# A document is depleted when removing boilerplate leaves less than this share of its words.
MIN_WORDS_LEFT = 0.3

IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

# Lines in at least this share of a group of similar texts are common to the group.
COMMON_SHARE = 0.25

LINES = "array<struct<line: bigint, words: int>>"
STATS_SCHEMA = (
    "doc_id long, source string, text_key long, n_words long, word_chars long, n_symbols long,"
    f" n_dup_lines long, n_repeat_words long, lines {LINES}"
)


def _repeated_words(block: words.Block) -> np.ndarray:
    """Words of each text inside three-word windows that occur twice or more in that text."""
    starts, hashes = block.windows(REPEAT_WINDOW)
    keys = words.mix(hashes + block.rows()[starts].astype(np.uint64))
    _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
    inside = np.zeros(len(block.starts) + REPEAT_WINDOW, dtype=bool)
    twice = starts[counts[where] > 1]
    for i in range(REPEAT_WINDOW):
        inside[twice + i] = True
    return words.sum_by_text(inside[: len(block.starts)], block.first)


class _Lines:
    """The lines with a word of a block: hash, words, text number and repeats within the text."""

    def __init__(self, block: words.Block):
        breaks = np.flatnonzero(block.data == 10)
        edges = np.union1d(np.union1d(block.offsets[:-1], breaks), [len(block.data)])
        of_word = np.searchsorted(edges, block.starts, side="right") - 1
        used, first, self.words = np.unique(of_word, return_index=True, return_counts=True)
        self.rows = block.rows()[first]
        self.hashes = words.Sequence(block.hashes).hashes(first, first + self.words)
        starts = edges[used]
        starts = starts + (block.data[starts] == 10)
        self.exact = block.bytes.hashes(starts, edges[used + 1]) if len(used) else self.hashes


def _later_repeats(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks entries whose key occurred earlier in the same row."""
    repeated = np.ones(len(keys), dtype=bool)
    repeated[np.unique(words.mix(keys + rows.astype(np.uint64)), return_index=True)[1]] = False
    return repeated


def _line_column(lines: _Lines, texts: int) -> pa.Array:
    """Each text's distinct lines."""
    keep = ~_later_repeats(lines.hashes, lines.rows)
    first = np.searchsorted(lines.rows[keep], np.arange(texts + 1))
    entries = pa.StructArray.from_arrays(
        [pa.array(lines.hashes[keep].view(np.int64)), pa.array(lines.words[keep].astype(np.int32))], names=["line", "words"]
    )
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), entries)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.blocks(batches):
        exact = words.Block(batch["text"])
        lower = words.Block(batch["text"], lower=True)
        lines, normal = _Lines(exact), _Lines(lower)
        characters = words.STARTS_CHARACTER[exact.data] & exact.is_word
        columns = {
            "doc_id": batch["doc_id"],
            "source": batch["source"],
            "text_key": batch["text_key"],
            "n_words": exact.counts.astype(np.int64),
            "word_chars": words.sum_by_text(characters, exact.offsets),
            "n_symbols": words.sum_by_text(IS_SYMBOL[exact.data], exact.offsets),
            "n_dup_lines": np.bincount(
                lines.rows[_later_repeats(lines.exact, lines.rows)], minlength=batch.num_rows
            ).astype(np.int64),
            "n_repeat_words": _repeated_words(exact),
            "lines": _line_column(normal, batch.num_rows),
        }
        yield pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns)
        )


def measured(docs: DataFrame) -> DataFrame:
    """Statistics and lines of each document, kept on shared storage for the passes that follow."""
    rows = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("text_key"))
    return tables.stage(rows.mapInArrow(_measure, STATS_SCHEMA), "measured-documents")


def _carriers(stats: DataFrame) -> DataFrame:
    """Each line of a source with the different texts that carry it."""
    return stats.select("source", "text_key", F.inline("lines")).select("source", "line", "text_key").distinct()


def _above_limits(carriers: DataFrame, stats: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    hosts = stats.select("source", "text_key").distinct().groupBy("source").agg((F.count("*") * max_share).alias("allowed"))
    return (
        carriers.groupBy("source", "line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > max_documents)
        .alias("l")
        .join(hosts.alias("h"), F.col("l.source").eqNullSafe(F.col("h.source")))
        .where(F.col("documents") > F.col("allowed"))
        .select("l.source", "line")
    )


def frequent_lines(
    stats: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE, max_share: float = MAX_SHARE_PER_LINE
) -> DataFrame:
    """``source`` and ``line`` of the lines that more different texts carry than the limits allow."""
    return _above_limits(_carriers(stats), stats, max_documents, max_share)


def edited_copies(texts: DataFrame, stats: DataFrame) -> DataFrame:
    """``text_key`` and ``copy_of`` of the ``texts`` (``doc_id`` is the text key) that are edited copies."""
    groups = near_dedup.similar_groups(texts).select(F.col("doc_id").alias("text_key"), F.col("component_id").alias("copy_of"))
    sizes = groups.groupBy("copy_of").agg(F.count("*").alias("texts")).where("texts > 1")
    groups = tables.stage(groups.join(sizes, "copy_of"), "similar-texts")
    lines = stats.select("text_key", "lines").join(groups, "text_key").groupBy("text_key", "copy_of", "texts").agg(
        F.first("lines").alias("lines")
    )
    common = (
        lines.select("copy_of", "texts", F.inline("lines"))
        .groupBy("copy_of", "texts", "line")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") >= F.greatest(F.lit(2), F.col("texts") * COMMON_SHARE))
        .groupBy("copy_of")
        .agg(F.count("*").alias("common"))
    )
    return lines.join(common, "copy_of").where(F.size("lines") <= F.col("common")).select("text_key", "copy_of")


def boilerplate_lines(
    docs: DataFrame, stats: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE, max_share: float = MAX_SHARE_PER_LINE
) -> DataFrame:
    """The frequent lines of ``docs`` that stay above the limits when edited copies of a text count once."""
    frequent = tables.stage(frequent_lines(stats, max_documents, max_share), "frequent-lines")
    same = (F.col("c.line") == F.col("f.line")) & F.col("c.source").eqNullSafe(F.col("f.source"))
    carriers = _carriers(stats).alias("c").join(frequent.alias("f"), same, "left_semi")
    carriers = tables.stage(carriers, "line-carriers")
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text").join(
        carriers.select(F.col("text_key").alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    texts = tables.stage(texts.groupBy("doc_id").agg(F.first("text").alias("text")), "carrier-texts")
    counted = carriers.join(edited_copies(texts, stats), "text_key", "left").select(
        "source", "line", F.coalesce("copy_of", "text_key").alias("text_key")
    )
    return _above_limits(counted.distinct(), stats, max_documents, max_share)


def judged(stats: DataFrame, frequent: DataFrame, min_words_left: float = MIN_WORDS_LEFT) -> DataFrame:
    """Add the verdict to ``measured`` documents.

    Adds ``boilerplate`` (the document's frequent lines), ``n_boilerplate_words``,
    ``base_failed`` and ``kept``.
    """
    found = (
        stats.select("source", "text_key", F.inline("lines"))
        .alias("d")
        .join(frequent.alias("f"), (F.col("d.line") == F.col("f.line")) & F.col("d.source").eqNullSafe(F.col("f.source")))
        .groupBy("d.source", "text_key")
        .agg(F.collect_set(F.struct("d.line", "words")).alias("found"))
        .select(F.col("source").alias("_source"), F.col("text_key").alias("_key"), "found")
    )
    removed = F.coalesce(F.expr("aggregate(found, 0L, (total, x) -> total + x.words)"), F.lit(0))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    depleted = F.col("n_words") - F.col("n_boilerplate_words") < min_words_left * F.col("n_words")
    return (
        stats.drop("lines")
        .join(found, (F.col("text_key") == F.col("_key")) & F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("n_boilerplate_words", removed)
        .withColumn("boilerplate", F.coalesce(F.col("found.line"), F.array().cast("array<bigint>")))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
        .drop("found", "_source", "_key")
    )


def judge(docs: DataFrame) -> DataFrame:
    """Judge ``docs`` (``doc_id``, ``text``, ``source`` as the host) by the quality rules.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``base_failed``, ``kept``, and ``n_boilerplate_words``. Null and empty
    texts have no words and fail. Null is a host of its own; repeated rows get
    equal verdicts; other columns are ignored.
    """
    stats = measured(docs)
    return judged(stats, boilerplate_lines(docs, stats)).drop("source", "text_key", "boilerplate")


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the lines named in ``_boilerplate`` out of each text."""
    for batch in batches:
        position = batch.schema.get_field_index("text")
        texts = []
        for text, unwanted in zip(batch["text"].to_pylist(), batch["_boilerplate"].to_pylist()):
            if unwanted:
                rows = text.split("\n")
                block = words.Block(pa.array(rows), lower=True)
                hashes = words.Sequence(block.hashes).hashes(block.first[:-1], block.first[1:]).view(np.int64)
                unwanted = set(unwanted)
                text = "\n".join(r for r, h, n in zip(rows, hashes.tolist(), block.counts) if not n or h not in unwanted)
            texts.append(text)
        batch = batch.set_column(position, batch.schema.field(position), pa.array(texts, batch.schema.field(position).type))
        yield batch.drop_columns(["_boilerplate"])


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines; columns as in ``docs``.

    ``n_chars``, where there is one, follows the new text.
    """
    stats = measured(docs)
    verdicts = judged(stats, boilerplate_lines(docs, stats)).where("kept")
    verdicts = verdicts.groupBy(F.struct("doc_id", "source", "text_key").alias("_row")).agg(
        F.first("boilerplate").alias("_boilerplate")
    )
    row = F.struct("doc_id", "source", F.xxhash64("text").alias("text_key"))
    passed = docs.withColumn("_row", row).join(verdicts, "_row").drop("_row")
    cleaned = passed.mapInArrow(_strip, docs.schema)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def host_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the quality rules over the whole documents table."""
    return judge(tables.documents(spark, data_dir))
