"""Ranked lexical search for a batch of queries over all documents.

Each document's term impacts are folded into a small sketch: every term hashes
to a coordinate, which keeps the largest impact. One matrix product over a block
of sketches gives every query an upper bound of its score in every document.
Documents are then scored exactly in descending order of their bounds, until no
bound reaches the query's worst kept score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtrack.llm import tables, words
from groundtrack.sources.tables import read_table

# A term is a run of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.ones(256, dtype=bool)
BETWEEN_TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# Impacts are thousandths of a million; a document's length counts for a quarter.
IMPACT_SCALE = 1_000_000_000
LENGTH_PERCENT = 25

RESULTS = 20
COORDINATES = 1024
STEP = 64
NO_DOCUMENT = np.int64(2**63 - 1)

# Queries are answered in batches of at most this many rows and bytes of text.
BATCH_QUERIES = 1_000
BATCH_BYTES = 1 << 20


class Terms:
    """The distinct terms of each text of a block, with their counts."""

    def __init__(self, texts: pa.Array):
        block = words.Block(texts, lower=True, separators=BETWEEN_TERMS)
        rows = block.rows()
        order = np.lexsort((block.hashes, rows))
        rows, hashes = rows[order], block.hashes[order]
        first = np.ones(len(rows), dtype=bool)
        first[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        first = np.flatnonzero(first)
        self.rows, self.hashes = rows[first], hashes[first]
        self.counts = np.diff(first, append=len(rows))
        self.lengths = block.counts


class Queries:
    """A batch of queries: their distinct terms, and each query's terms with repeats."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        terms = Terms(pa.array(texts, pa.string()))
        self.ids = ids
        self.vocabulary, self.terms = np.unique(terms.hashes, return_inverse=True)
        self.rows, self.repeats = terms.rows, terms.counts
        self.ends = np.searchsorted(self.rows, np.arange(len(ids) + 1))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are terms of the batch, and their places in its vocabulary."""
        if not len(self.vocabulary):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        found = np.flatnonzero(self.vocabulary[at] == hashes)
        return found, at[found]


class Statistics:
    """What scores need to know of all documents."""

    def __init__(self, documents: int, occurrences: int, holding: np.ndarray):
        self.documents, self.occurrences = documents, occurrences
        self.weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64
        )

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The impact of terms that occur ``counts`` times in documents of ``lengths`` terms."""
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * self.documents // max(self.occurrences, 1)
        return IMPACT_SCALE * counts // (1000 * counts + 12 * norm)


def _counted(queries: Queries):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = occurrences = 0
        holding = np.zeros(len(queries.vocabulary), dtype=np.int64)
        for batch in words.blocks(batches):
            terms = Terms(batch["text"])
            documents += int((terms.lengths > 0).sum())
            occurrences += int(terms.lengths.sum())
            holding += np.bincount(queries.find(terms.hashes)[1], minlength=len(holding))
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([-2, -1, *seen.tolist()], pa.int64()),
                pa.array([documents, occurrences, *holding[seen].tolist()], pa.int64()),
            ],
            names=["place", "total"],
        )

    return run


def statistics(docs: DataFrame, queries: Queries) -> Statistics:
    """Count all documents and terms, and the documents that hold each term of the batch."""
    rows = docs.select("text").mapInArrow(_counted(queries), "place long, total long")
    totals = dict(rows.groupBy("place").agg(F.sum("total")).collect())  # two numbers, and one for each term of the batch
    holding = np.array([totals.get(i, 0) for i in range(len(queries.vocabulary))], dtype=np.int64)
    return Statistics(totals.get(-2, 0), totals.get(-1, 0), holding)


class Search:
    """The best documents so far for each query of a batch."""

    def __init__(self, queries: Queries, stats: Statistics, results: int):
        self.queries, self.stats, self.results = queries, stats, results
        self.weights = stats.weights[queries.terms] * queries.repeats
        self.lookup = np.zeros((COORDINATES, len(queries.ids)))
        places = (queries.vocabulary[queries.terms] % np.uint64(COORDINATES)).astype(np.int64)
        np.add.at(self.lookup, (places, queries.rows), self.weights)
        self.scores = np.zeros((len(queries.ids), results), dtype=np.int64)
        self.documents = np.full((len(queries.ids), results), NO_DOCUMENT)

    def bounds(self, terms: Terms, impacts: np.ndarray) -> np.ndarray:
        """Upper bounds of every document's score for every query. All sums are whole numbers below 2 ** 53."""
        sketches = np.zeros((len(terms.lengths), COORDINATES), dtype=np.int64)
        np.maximum.at(sketches, (terms.rows, (terms.hashes % np.uint64(COORDINATES)).astype(np.int64)), impacts)
        return sketches.astype(np.float64) @ self.lookup

    def add(self, ids: np.ndarray, terms: Terms) -> None:
        """Take a block of documents into account."""
        impacts = self.stats.impacts(terms.counts, terms.lengths[terms.rows])
        bounds = self.bounds(terms, impacts)
        found, places = self.queries.find(terms.hashes)
        size = len(self.queries.vocabulary)
        keys = np.append(terms.rows[found] * size + places, -1)  # ascending but for the mark at the end
        impacts = np.append(impacts[found], 0)
        for query in np.flatnonzero((bounds > 0).any(axis=0) & (bounds.max(axis=0) >= self.scores[:, -1])):
            mine = slice(self.queries.ends[query], self.queries.ends[query + 1])
            order = np.argsort(-bounds[:, query])
            for start in range(0, len(order), STEP):
                near = order[start : start + STEP]
                near = near[bounds[near, query] >= max(self.scores[query, -1], 1)]
                if not len(near):
                    break
                wanted = near[:, None] * size + self.queries.terms[mine]
                at = np.searchsorted(keys[:-1], wanted)
                exact = np.where(keys[at] == wanted, impacts[at], 0) @ self.weights[mine]
                self._keep(query, ids[near[exact > 0]], exact[exact > 0])

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = np.concatenate([self.scores[query], scores])
        ids = np.concatenate([self.documents[query], ids])
        best = np.lexsort((ids, -scores))[: self.results]
        self.scores[query], self.documents[query] = scores[best], ids[best]


def _searched(queries: Queries, stats: Statistics, results: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(queries, stats, results)
        for batch in words.blocks(batches):
            ids = batch["doc_id"].cast(pa.int64()).fill_null(int(NO_DOCUMENT)).to_numpy()
            search.add(ids, Terms(batch["text"]))
        query, place = np.nonzero(search.scores)
        ids = search.documents[query, place]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(query),
                pa.array([queries.ids[q] for q in query.tolist()], pa.int64()),
                pa.array(ids, mask=ids == NO_DOCUMENT),
                pa.array(search.scores[query, place]),
            ],
            names=["query", "item_id", "doc_id", "score"],
        )

    return run


def _batches(items: DataFrame) -> Iterator[Queries]:
    """The queries in batches of bounded size."""
    ids, texts, size = [], [], 0
    for item in items.select("item_id", "text").toLocalIterator():
        length = len(item.text or "")
        if ids and (len(ids) == BATCH_QUERIES or size + length > BATCH_BYTES):
            yield Queries(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(item.item_id)
        texts.append(item.text)
        size += length
    yield Queries(ids, texts)


def search(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best documents for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Each term
    of an item adds its weight, by how few documents hold it, times its impact
    in the document; repeated terms add again. Documents that share no term
    with an item aren't listed, so an item without text has no rows. Equal
    scores are ranked by ``doc_id``, null ids last. Each row of ``docs``
    (``doc_id``, ``text``) counts as a document and each row of ``items`` as an
    item, also if repeated. Terms are told apart by 64-bit hashes.

    Every batch of items reads the documents twice, once for counts and once for
    scores. Each task keeps ``results`` documents per item.
    """
    found = None
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for queries in _batches(items):
        rows = docs.select("doc_id", "text").mapInArrow(
            _searched(queries, statistics(docs, queries), results), "query long, item_id long, doc_id long, score long"
        )
        top = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results)
        top = top.select("item_id", "rank", "doc_id", "score")
        found = top if found is None else found.unionByName(top)
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, over the whole documents table."""
    return search(tables.documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
