"""Encoding texts to the ids of a byte-level BPE vocabulary, and decoding them.

A text is cut into words, and each distinct word of a batch is encoded once.
The symbols of all these words lie in one flat array. In each round, every
neighbouring pair is looked up by binary search among the vocabulary's sorted
pairs, and each word merges its pairs of lowest rank, until none is left.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm import tables, words
from groundtrack.llm.packing import BYTE_CHARACTERS

# How byte-level vocabularies of this family part a text into words.
WORD = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
# A word never reaches over a place between a visible character and a space.
SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)")

BLOCK_BYTES = 4 << 20
PART_CHARACTERS = 1 << 20
NO_RANK = np.int64(1 << 40)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of the ranges that begin at ``starts``, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def around(values: np.ndarray, reach: int) -> np.ndarray:
    """The least value within ``reach`` places of each place."""
    least, covered = np.pad(values, reach, constant_values=NO_RANK), 1
    while covered < 2 * reach + 1:
        step = min(covered, 2 * reach + 1 - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


class BytePairs:
    """A byte-level BPE vocabulary read from a ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        splitter = stored["pre_tokenizer"] or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
        if stored["normalizer"] or not plain or splitter.get("add_prefix_space"):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        ids = stored["model"]["vocab"]
        self._first = np.array([ids[BYTE_CHARACTERS[b]] for b in range(256)], dtype=np.int64)
        self._read_merges(ids, stored["model"]["merges"])
        self._read_tokens(ids, stored["added_tokens"])

    def _read_merges(self, ids: dict[str, int], merges: list) -> None:
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right, merged = (
            np.array([ids[token] for token in side], dtype=np.int64)
            for side in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs])
        )
        ranks = np.arange(len(pairs))
        made = np.full(max(ids.values()) + 1, -1)
        made[merged] = ranks
        # Merging all pairs of one rank at once is right only if their result takes part in later merges alone.
        if len(np.unique(merged)) < len(merged) or (made[left] >= ranks).any() or (made[right] >= ranks).any():
            raise ValueError("a merge uses a token that is made later or twice")
        keys = left << 32 | right
        order = np.argsort(keys)
        self._pairs, self._ranks, self._merged = keys[order], np.append(ranks[order], NO_RANK), merged[order]

    def _read_tokens(self, ids: dict[str, int], added: list[dict]) -> None:
        byte_of = {c: b for b, c in BYTE_CHARACTERS.items()}
        spelled = {i: bytes(map(byte_of.__getitem__, token)) for token, i in ids.items() if set(token) <= byte_of.keys()}
        self._longest = max(map(len, spelled.values()))
        self._added = {token["content"]: token["id"] for token in added}
        spelled |= {i: content.encode() for content, i in self._added.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self._bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._sizes = np.array([len(t) for t in tokens])
        self._starts = np.cumsum(self._sizes) - self._sizes
        names = sorted(self._added, key=len, reverse=True)
        self._names = regex.compile("|".join(map(regex.escape, names))) if names else None

    def _find(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> np.ndarray:
        """Places of pairs among the sorted ones; one past the last for pairs that never merge."""
        keys = left << 32 | right
        at = np.searchsorted(self._pairs, keys)
        known = together & (self._pairs[np.minimum(at, len(self._pairs) - 1)] == keys)
        return np.where(known, at, len(self._pairs))

    def _merge(self, symbols: np.ndarray, owners: np.ndarray, long: bool) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words, given with each symbol's word, until no known pair is left.

        A word's pairs of lowest rank merge at once. That would take a long word
        one round per rank, so there a pair merges as soon as no pair within the
        reach of the longest token has a lower rank.
        """
        done = []
        # Where the pair that starts at each symbol stands among the sorted pairs.
        at = np.full(len(symbols), len(self._pairs))
        changed = np.arange(len(symbols))
        while len(symbols) > 1:
            changed = changed[changed < len(symbols) - 1]
            at[changed] = self._find(symbols[changed], symbols[changed + 1], owners[changed] == owners[changed + 1])
            ranks = self._ranks[at]
            if long:
                lowest = ranks == around(ranks, self._longest)
                active = np.full(len(symbols), ranks.min() < NO_RANK)
            else:
                first = np.flatnonzero(np.diff(owners, prepend=-1))
                best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(symbols)))
                lowest, active = ranks == best, best < NO_RANK
            # In a run such as "aaa" the pairs overlap: every other one merges, counted from the run's start.
            run = np.flatnonzero(np.diff(ranks, prepend=-1))
            sizes = np.diff(run, append=len(ranks))
            whole = np.repeat(np.logical_and.reduceat(lowest, run), sizes)
            even = (np.arange(len(ranks)) - np.repeat(run, sizes)) % 2 == 0
            chosen = np.flatnonzero((ranks < NO_RANK) & whole & even)
            symbols[chosen] = self._merged[at[chosen]]
            kept = np.ones(len(symbols), dtype=bool)
            kept[chosen + 1] = False
            done.append((symbols[~active & kept], owners[~active & kept]))
            kept &= active
            touched = np.zeros(len(symbols), dtype=bool)
            touched[chosen] = True
            symbols, owners, at, touched = symbols[kept], owners[kept], at[kept], touched[kept]
            touched[:-1] |= touched[1:]
            changed = np.flatnonzero(touched)
            at[changed] = len(self._pairs)
        done.append((symbols, owners))
        symbols, owners = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(owners, kind="stable")
        return symbols[order], owners[order]

    def _encode_words(self, found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words end to end, and how many each word has."""
        block = words.Block(found)
        lengths = np.diff(block.offsets)
        owners = np.repeat(np.arange(len(lengths)), lengths)
        symbols = self._first[block.data]
        long = (lengths > 2 * self._longest)[owners]
        parts = [self._merge(symbols[part], owners[part], kind) for part, kind in ((~long, False), (long, True))]
        ids, owners = (np.concatenate(part) for part in zip(*parts))
        return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(lengths))

    def _pieces(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Stretches of the text between added tokens, and these tokens with their ids."""
        start = 0
        for name in self._names.finditer(text) if self._names else ():
            yield text[start : name.start()], None
            yield name.group(), self._added[name.group()]
            start = name.end()
        while len(text) - start > PART_CHARACTERS:
            cut = SAFE_CUT.search(text, start + PART_CHARACTERS)
            if not cut:
                break
            yield text[start : cut.start()], None
            start = cut.start()
        yield text[start:], None

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        found: list[str] = []
        ends = []
        marks = []
        for text in texts:
            for piece, token in self._pieces(text):
                if token is None:
                    found.extend(WORD.findall(piece))
                else:
                    marks.append((len(found), token))
                    found.append("")
            ends.append(len(found))
        coded = pa.array(found, pa.string()).dictionary_encode()
        ids, counts = self._encode_words(coded.dictionary)
        which = coded.indices.to_numpy()
        lengths = counts[which]
        if marks:  # an added token stands for itself: its place holds an empty word
            places, tokens = (np.array(part) for part in zip(*marks))
            starts = (np.cumsum(counts) - counts)[which]
            starts[places] = len(ids) + np.arange(len(places))
            lengths[places] = 1
            ids = np.concatenate([ids, tokens])
        else:
            starts = (np.cumsum(counts) - counts)[which]
        flat = ids[spread(starts, lengths)].astype("<u4")
        stops = np.concatenate([[0], np.cumsum(lengths)])[ends]
        return iter(np.split(flat, stops[:-1])) if texts else iter(())

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes that ``ids`` stand for."""
        return self._bytes[spread(self._starts[ids], self._sizes[ids])].tobytes()


def _encoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(path)
        for batch in words.blocks(batches, size=BLOCK_BYTES):
            ids = [i.tobytes() for i in coder.encode([t or "" for t in batch["text"].to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return run


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` holds the token ids as little-endian 32-bit numbers. ``path`` is a
    byte-level vocabulary file that every executor can read. Added tokens
    written in a text get their own ids. Null and empty texts have no ids.
    Repeated rows are kept and other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_encoded(path), "doc_id long, ids binary")


def _decoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(path)
        for batch in words.blocks(batches, "ids", BLOCK_BYTES):
            ids = [np.frombuffer(i or b"", dtype="<u4") for i in batch["ids"].to_pylist()]
            texts = pa.array([coder.decode(i).decode("utf-8", "replace") for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return run


def decode(tokens: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they stand for, for every row of ``tokens``.

    Bytes that are no valid UTF-8 become U+FFFD, and no ids an empty text.
    """
    return tokens.select("doc_id", "ids").mapInArrow(_decoded(path), "doc_id long, ids binary, text string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the text they decode to, of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return decode(encode(tables.documents(spark, data_dir), path), path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
