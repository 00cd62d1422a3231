"""Toxicity scores by weak supervision.

Many weak voters say "toxic" or nothing: each looks for one lexicon entry (a
word, or the beginning or end of words) or one writing pattern. A generative
label model estimates how often each voter is right from the votes alone,
counts voters that fire together as one, and gives every document a posterior
label. A linear classifier over hashed text features learns those posteriors,
and so also scores documents on which no voter has an opinion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm import tables, words

# The voters and the classifier are fitted on at most this many labelled documents.
SAMPLED_DOCUMENTS = 4_000

FEATURES = 1 << 18
AFFIX_LENGTHS = (3, 4, 5, 6, 7)
MIN_SUPPORT = 5
MIN_PRECISION = 0.7
ROUNDS = 20

# The classifier uses features whose share of likely toxic texts lies this many standard errors from the average.
MIN_DEVIATION = 3.0

# How much a voter's record on labelled rows counts against the agreement of other voters.
PRECISION_WEIGHT = 4.0


def _letters(block: words.Block) -> np.ndarray:
    return block.is_word & (((block.data | 32) - 97 < 26) | (block.data >= 128))


def _word_ends(block: words.Block, letters: np.ndarray) -> np.ndarray:
    """Where each word ends without the punctuation after it; words without letters stay whole."""
    last = np.maximum.accumulate(np.where(letters, np.arange(1, len(letters) + 1), 0))
    ends = last[block.ends - 1] if len(last) else block.ends
    return np.where(ends > block.starts, ends, block.ends)


def _patterns(block: words.Block, letters: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """For each writing pattern, which words show it: capitals, repeated marks, masked and spaced-out letters."""

    def within(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[ends] - sums[block.starts]

    size = ends - block.starts
    yield (within((block.data >= 65) & (block.data <= 90)) == size) & (size > 2)
    exclaims = np.concatenate([[0], np.cumsum(np.isin(block.data, (ord("!"), ord("?"))))])
    yield exclaims[block.ends] - exclaims[block.starts] > 1
    yield (within(np.isin(block.data, (ord("*"), ord("@"), ord("$"), ord("#")))) > 0) & letters[block.starts]
    single = (block.ends - block.starts == 1) & letters[block.starts]
    run = single.copy()
    run[1:] &= single[:-1]
    run[2:] &= single[:-2]
    run[:2] = False
    yield run


def features(block: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs: whole words, beginnings and ends of words, and writing patterns."""
    letters = _letters(block)
    ends = _word_ends(block, letters)
    rows = block.rows()
    found = [(rows, words.mix(block.bytes.hashes(block.starts, ends)))]
    for length in AFFIX_LENGTHS:
        long = ends - block.starts > length
        begins = block.bytes.hashes(block.starts[long], block.starts[long] + length)
        finishes = block.bytes.hashes(ends[long] - length, ends[long])
        found.append((rows[long], words.mix(begins + np.uint64(length))))
        found.append((rows[long], words.mix(finishes + np.uint64(length + 100))))
    for number, shown in enumerate(_patterns(block, letters, ends)):
        found.append((rows[shown], words.mix(np.full(shown.sum(), number + 1, dtype=np.uint64))))
    keys = np.concatenate([rows.astype(np.uint64) << np.uint64(18) | hashes >> np.uint64(46) for rows, hashes in found])
    keys = np.unique(keys)
    return (keys >> np.uint64(18)).astype(np.int64), (keys & np.uint64(FEATURES - 1)).astype(np.int64)


class Classifier:
    """A linear model over the share of a text's features; weights of one entry per feature."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def margins(self, rows: np.ndarray, columns: np.ndarray, texts: int) -> np.ndarray:
        return np.bincount(rows, self.weights[columns], minlength=texts) + self.bias

    def scores(self, rows: np.ndarray, columns: np.ndarray, texts: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows, columns, texts), -30, 30)))


def choose_voters(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features that make a lexicon, seen in enough toxic documents and seldom in others, and their precision."""
    hits = np.bincount(columns, toxic[rows], minlength=FEATURES)
    all_hits = np.bincount(columns, minlength=FEATURES)
    base = (toxic.sum() + 1) / (len(toxic) + 2)
    precision = (hits + base) / (all_hits + 1)
    good = np.flatnonzero((hits >= MIN_SUPPORT) & (precision >= MIN_PRECISION))
    return good, precision[good]


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p) - np.log1p(-p)


def label_model(votes: np.ndarray, precision: np.ndarray, prior: float) -> np.ndarray:
    """Posterior probability of the positive label for each row of a 0/1 vote matrix.

    A voter says "positive" or abstains. Its accuracy is re-estimated in rounds
    from how sure the other voters are where it votes, starting from and tied
    to ``precision``, its share of right votes on labelled rows. Correlated
    voters are discounted: each one's evidence is divided by its summed
    correlation with all, itself included.
    """
    votes = votes.astype(np.float64)
    fired = votes.sum(axis=0)
    centred = votes - votes.mean(axis=0)
    centred /= np.sqrt((centred**2).sum(axis=0)) + 1e-9
    alike = np.zeros(votes.shape[1])
    for start in range(0, votes.shape[1], 256):  # a slice of the correlation matrix at a time
        correlation = centred.T @ centred[:, start : start + 256]
        alike += np.where(correlation > 0.2, correlation, 0).sum(axis=1)
    share = 1 / np.maximum(alike, 1)
    silent = _logit(np.float64(prior)) - 1
    accuracy = precision
    for _ in range(ROUNDS):
        evidence = share * (_logit(np.clip(accuracy, 0.02, 0.98)) - silent)
        total = silent + votes @ evidence
        others = 1 / (1 + np.exp(evidence[None, :] - total[:, None]))
        agreed = (votes * others).sum(axis=0)
        accuracy = (agreed + PRECISION_WEIGHT * fired * precision) / ((1 + PRECISION_WEIGHT) * fired + 1e-9)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_classifier(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, penalty: float = 1e-3) -> Classifier:
    """Logistic regression on soft labels by full-batch gradient steps with per-feature step sizes."""
    model = Classifier(np.zeros(FEATURES), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3))))
    squares, bias_square = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(150):
        error = model.scores(rows, columns, len(target)) - target
        gradient = np.bincount(columns, error[rows], minlength=FEATURES) / len(target) + penalty * model.weights
        squares += gradient**2
        bias_square += error.mean() ** 2
        model.weights -= 0.3 * gradient / np.sqrt(squares)
        model.bias -= 0.1 * error.mean() / np.sqrt(bias_square)
    return model


def calibrate(model: Classifier, margins: np.ndarray, toxic: np.ndarray) -> Classifier:
    """Scale and shift the model so that its scores are the shares of toxic texts on labelled rows.

    Newton steps of a logistic regression on the margin, with labels drawn in a
    little (Platt's targets) so that separable rows keep finite scores.
    """
    positive, negative = toxic.sum(), len(toxic) - toxic.sum()
    target = np.where(toxic > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    inputs = np.stack([margins, np.ones(len(margins))])
    scale = np.array([1.0, 0.0])
    for _ in range(ROUNDS):
        share = 1 / (1 + np.exp(-np.clip(scale @ inputs, -30, 30)))
        slope = inputs * (share * (1 - share)) @ inputs.T + 1e-3 * np.eye(2)
        scale = scale - np.linalg.solve(slope, inputs @ (share - target) + 1e-3 * (scale - [1, 0]))
    if not np.isfinite(scale).all() or scale[0] <= 0:
        return model
    return Classifier(model.weights * scale[0], model.bias * scale[0] + scale[1])


def telling(rows: np.ndarray, columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Which features are seen often enough and say something about the target."""
    seen = np.bincount(columns, minlength=FEATURES)
    mean = target.mean()
    excess = np.bincount(columns, target[rows] - mean, minlength=FEATURES)
    return (seen >= MIN_SUPPORT) & (np.abs(excess) > MIN_DEVIATION * np.sqrt(seen * mean * (1 - mean)))


def learn(texts: list[str | None], toxic: np.ndarray) -> Classifier:
    """Voters, label model and classifier from labelled texts.

    Labels choose the lexicon and the prior; what the classifier learns are
    the label model's posteriors. With no positive text every score is near 0.
    """
    found = []
    for start in range(0, len(texts), 256):
        rows, columns = features(words.Block(pa.array(texts[start : start + 256], pa.string()), lower=True))
        found.append((rows + start, columns))
    if not found or not toxic.any():
        return Classifier(np.zeros(FEATURES), -4.0)
    rows, columns = (np.concatenate(part) for part in zip(*found))
    voters, precision = choose_voters(rows, columns, toxic)
    if not len(voters):
        return Classifier(np.zeros(FEATURES), float(_logit(toxic.mean() / 2)))
    place = np.full(FEATURES, -1)
    place[voters] = np.arange(len(voters))
    votes = np.zeros((len(texts), len(voters)), dtype=bool)
    used = place[columns] >= 0
    votes[rows[used], place[columns[used]]] = True
    target = label_model(votes, precision, float(toxic.mean()))
    useful = telling(rows, columns, target)[columns]
    model = fit_classifier(rows[useful], columns[useful], target)
    return calibrate(model, model.margins(rows, columns, len(texts)), toxic)


def _score(model: Classifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.blocks(batches):
            rows, columns = features(words.Block(batch["text"], lower=True))
            scores = model.scores(rows, columns, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return run


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row of ``docs``; null and empty texts get the model's base rate."""
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")


def is_held_out(doc_id) -> object:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLED_DOCUMENTS) -> DataFrame:
    """``text`` and ``toxic`` of about ``limit`` labelled documents that are not held out, chosen by a hash."""
    usable = labels.where(F.col("toxic").isNotNull() & ~is_held_out("doc_id"))
    share = min(1.0, limit / max(usable.count(), 1))
    usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(usable.select("doc_id", "toxic")), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every row of the documents table."""
    docs = tables.documents(spark, data_dir)
    sample = labelled_sample(docs, tables.read_table(spark, data_dir, "labels")).orderBy("doc_id").toPandas()
    model = learn(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=np.float64))
    return score(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
