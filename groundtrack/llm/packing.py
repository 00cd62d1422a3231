"""Packing documents into fixed-length training sequences along a space-filling curve.

A document's words are hashed to a vector and projected to a few dimensions;
its place on the Hilbert curve through that space is its sort key. Documents
are range-sorted by it and laid end to end, so a sequence holds neighbouring
documents. Each task packs its own range of the curve.
"""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm import tables, words

SEQUENCE_LENGTH = 4096
END_ID = 2

DIMENSIONS = 4
BITS = 12

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


PUNCTUATION = string.punctuation

# Byte-level vocabularies write each byte as one visible character: printable
# Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_CHARACTERS = {b: chr(b if b in _VISIBLE else 256 + _HIDDEN.index(b)) for b in range(256)}


class WordEncoder:
    """Token ids of texts under a tokenizer file, remembering the words seen.

    Where the tokenizer treats white space only as a boundary, a text's ids are
    those of its words in a row, so each new word is encoded once. Where it also
    lower-cases and parts letters from punctuation, a Latin word goes straight
    to the merge table. Both are tried on probes first; a tokenizer that behaves
    otherwise gets whole texts or whole words. The memory is emptied when it
    holds ``capacity`` words.
    """

    PROBES = ("plain", "Words,", "\u00c9t\u00e9?!", "gr\u00f6\u00dfer")

    def __init__(self, tokenizer_file: str, capacity: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._capacity = capacity
        self._ids: dict[bytes, bytes] = {}
        self._letters: dict[str, bytes] = {}
        whole, *parts = self._encode([" \n ".join(self.PROBES), *self.PROBES])
        self._by_word = whole == b"".join(parts)
        self._by_letters = [self._encode_latin(p) for p in self.PROBES] == parts

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _encode_latin(self, word: str) -> bytes | None:
        """Ids of Latin letters with punctuation after them; None for any other word."""
        letters = word.rstrip(PUNCTUATION)
        plain = unicodedata.normalize("NFC", letters).lower()
        if not plain.isalpha() or max(plain) > "\u024f":
            return None
        if plain not in self._letters:
            spelled = "".join(map(BYTE_CHARACTERS.__getitem__, plain.encode()))
            tokens = self._tokenizer.model.tokenize(spelled)
            self._letters[plain] = np.array([t.id for t in tokens], dtype="<u4").tobytes()
        mark = word[len(letters) :]
        if mark and mark not in self._letters:
            self._letters[mark] = self._encode([mark])[0]
        return self._letters[plain] + (self._letters[mark] if mark else b"")

    def _learn(self, new: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in new]
        found = list(map(self._encode_latin, texts)) if self._by_letters else [None] * len(new)
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(rest, self._encode([texts[i] for i in rest])):
            found[i] = ids
        self._ids.update(zip(new, found))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        if not self._by_word:
            return self._encode([t.decode("utf-8", "replace") for t in texts])
        if len(self._ids) > self._capacity:
            self._ids.clear()
            self._letters.clear()
        known = self._ids
        split = [t.split() for t in texts]
        self._learn(list({w for text in split for w in text if w not in known}))
        return [b"".join([known[w] for w in text]) for text in split]


def positions(block: words.Block) -> np.ndarray:
    """Coordinates of each text: its hashed words projected to DIMENSIONS axes of 2 ** BITS steps."""
    steps = np.empty((len(block.counts), DIMENSIONS), dtype=np.uint64)
    scale = 2 * np.sqrt(np.maximum(block.counts, 1))
    for axis in range(DIMENSIONS):
        signs = 2 * ((block.hashes >> np.uint64(axis)) & np.uint64(1)).astype(np.int64) - 1
        place = np.tanh(words.sum_by_text(signs, block.first) / scale)
        steps[:, axis] = np.minimum((place + 1) * (1 << (BITS - 1)), (1 << BITS) - 1).astype(np.uint64)
    return steps


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each integer point along the Hilbert curve through its grid."""
    axes = [points[:, i].astype(np.uint64) for i in range(points.shape[1])]
    bit_values = [np.uint64(1 << b) for b in range(bits - 1, 0, -1)]
    for bit in bit_values:  # undo the rotations, from the largest cell inwards
        low = bit - np.uint64(1)
        for i, axis in enumerate(axes):
            flip = (axis & bit) != 0
            swap = np.where(flip, np.uint64(0), (axes[0] ^ axis) & low)
            axes[0] = np.where(flip, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    parity = np.zeros_like(axes[0])
    for bit in bit_values:
        parity = np.where(axes[-1] & bit, parity ^ (bit - np.uint64(1)), parity)
    keys = np.zeros_like(parity)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << np.uint64(1) | ((axis ^ parity) >> np.uint64(b)) & np.uint64(1)
    return keys


def _tokenized(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in words.blocks(batches):
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            ids = [_narrow(i + end) for i in encoder.encode(texts)]
            keys = hilbert_keys(positions(words.Block(batch["text"], lower=True)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys.view(np.int64)), pa.array(ids, pa.binary())],
                names=["doc_id", "curve", "ids"],
            )

    return run


def _narrow(ids: bytes) -> bytes:
    """Ids as 16-bit numbers after a zero byte, or as they are after a one byte if they need 32 bits."""
    wide = np.frombuffer(ids, dtype="<u4")
    return b"\0" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\1" + ids


def _widen(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, dtype="<u4" if stored[0] else "<u2", offset=1).astype("<u4")


class _Packer:
    """Lays documents end to end in sequences numbered within one task."""

    def __init__(self, length: int, first_id: int):
        self.length, self.sequence, self.filled = length, first_id, 0
        self.open: list[tuple] = []  # pieces of the sequence being filled

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            part = ids[start : start + self.length - self.filled]
            self.open.append((doc_id, start, part, len(ids)))
            start += len(part)
            self.filled += len(part)
            if self.filled == self.length:
                yield from self._close(self.open)
                self.open, self.filled = [], 0

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, part, total in pieces:
            yield doc_id, start, len(part), part.tobytes(), total, self.sequence, offset
            offset += len(part)
        self.sequence += 1

    def finish(self) -> Iterator[tuple]:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        while self.filled:
            room = size = 1 << (self.filled.bit_length() - 1)
            taken, rest = [], []
            for doc_id, start, part, total in self.open:
                if room:
                    taken.append((doc_id, start, part[:room], total))
                if len(part) > room:
                    rest.append((doc_id, start + room, part[room:], total))
                room -= min(room, len(part))
            yield from self._close(taken)
            self.open, self.filled = rest, self.filled - size


def _packed(length: int):
    names = [field.split()[0] for field in PIECES_SCHEMA.split(", ")]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for doc_id, stored in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                for piece in packer.add(doc_id, _widen(stored.as_py())):
                    rows.append(piece)
                    size += piece[2]
                if size > words.BLOCK_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
        rows.extend(packer.finish())
        if rows:
            yield batch_of(rows)

    return run


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``length`` tokens.

    Each document's ids are followed by ``end_id``. Returns one row per piece:
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence. Sequences are full, except that each task
    cuts its last one into lengths that are powers of two. Null and empty texts
    have only the end id. Repeated rows are packed as often as they occur;
    copies lie side by side. Other columns are ignored. ``tokenizer_file`` must
    be readable on every executor.
    """
    tokens = docs.select("doc_id", "text").mapInArrow(
        _tokenized(tokenizer_file, end_id), "doc_id long, curve long, ids binary"
    )
    # Range partitioning reads its input twice, first for a sample of the keys.
    tokens = tables.stage(tokens, "tokenized-documents")
    # Equal texts share a key; ordering by id and size too lets them spread over several tasks.
    order = ["curve", "doc_id", F.length("ids"), F.xxhash64("ids")]
    return tokens.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_packed(length), PIECES_SCHEMA)


def digested(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the whole documents table under the tokenizer in ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digested(pack(tables.documents(spark, data_dir), tokenizer_file))
