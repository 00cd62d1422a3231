"""Ranked search, phrase mining and token encoding against plain-Python versions.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from groundtrack.llm import byte_pairs, phrases, ranking

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n string, words string, f long, query string, place int"


def chatter(seed: int, n: int, letters: str = "abcd") -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(letters) * draw.randint(1, 2) + draw.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [chatter(i, 40 + i) for i in range(60)] + [chatter(99, 30_000), None, "", " \t\n", "...", "Été ÉTÉ été", "x" * 5000]
    rows = [(i, t, ["en", "de", None, "und"][i % 4], "x", "y", 1, "z", 2) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[5], "en", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def best_documents(docs, text, results):
    terms = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    held = [(d.doc_id, Counter(terms.findall((d.text or "").translate(LOWER)))) for d in docs]
    n = sum(bool(c) for _, c in held)
    total = sum(sum(c.values()) for _, c in held)
    scores = []
    for doc_id, counts in held:
        norm = 75 + 25 * sum(counts.values()) * n // max(total, 1)
        score = 0
        for term in terms.findall((text or "").translate(LOWER)):
            df = sum(term in c for _, c in held)
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            score += weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * norm))
        if score > 0:
            scores.append((-score, doc_id is None, doc_id or 0))
    return [(None if missing else doc_id, -score) for score, missing, doc_id in sorted(scores)[:results]]


def test_search_finds_the_best_documents(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(ranking, "BATCH_QUERIES", 3)
    texts = ["aa b Cc, aa", "été", "", None, "nowhere", chatter(3, 44), "dd"]
    items = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "item_id long, text string, score string")
    found = {}
    for r in ranking.search(docs, items, 7).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    rows = docs.collect()
    expected = {i: best_documents(rows, t, 7) for i, t in enumerate(texts)}
    assert found == {i: best for i, best in expected.items() if best}
    assert ranking.search(empty, items).count() == 0
    assert ranking.search(docs, items.limit(0)).count() == 0


def test_bounds_are_never_below_scores():
    texts = pa.array([chatter(i, 300, "abcdefghijklmnop") for i in range(50)])
    queries = ranking.Queries([0, 1], [chatter(1, 30), chatter(2, 50, "mnopqrst")])
    terms = ranking.Terms(texts)
    found, places = queries.find(terms.hashes)
    holding = np.bincount(places, minlength=len(queries.vocabulary))
    stats = ranking.Statistics(50, int(terms.lengths.sum()), holding)
    search = ranking.Search(queries, stats, 50)
    impacts = stats.impacts(terms.counts, terms.lengths[terms.rows])
    bounds = search.bounds(terms, impacts)
    search.add(np.arange(50), terms)
    for query in (0, 1):
        kept = search.documents[query] != ranking.NO_DOCUMENT
        assert kept.any() and (bounds[search.documents[query][kept], query] >= search.scores[query][kept]).all()


def best_phrases(docs, longest, min_count, per_lang):
    counts = {}
    for d in docs:
        mine = counts.setdefault(d.lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (d.text or "").translate(LOWER)):
            found = re.findall("[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                mine.update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, mine in counts.items():
        candidates = [p for p, a in mine.items() if len(p) > 1 and a >= min_count]
        held = Counter()
        for p in candidates:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i : i + size]] = max(held[p[i : i + size]], mine[p])
        ranked = []
        for p in candidates:
            a = mine[p]
            if 100 * held[p] < 50 * a:
                cuts = [(10**6 * a * a // (mine[p[:k]] * mine[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), mine[p[:k]], mine[p[k:]]))
        words = sum(f for p, f in mine.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:per_lang], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words, -score))
    return sorted(result)


@pytest.mark.parametrize(("longest", "min_count", "per_lang"), [(3, 10, 2000), (2, 3, 5), (4, 5, 50)])
def test_phrases(docs, empty, longest, min_count, per_lang):
    found = phrases.collocations(docs, longest, min_count, per_lang)
    expected = best_phrases(docs.collect(), longest, min_count, per_lang)
    assert expected and sorted(map(tuple, found.collect())) == expected
    assert phrases.collocations(empty, longest, min_count, per_lang).count() == 0


def test_phrase_scores_beyond_64_bits(spark):
    many = 3 * 10**12
    rows = [("en", ["a"], many), ("en", ["b"], many + 7), ("en", ["a", "b"], many - 5)]
    scored = phrases._scored(spark.createDataFrame(rows, "lang string, words array<string>, f long"), 2).first()
    assert scored.score == 10**6 * (many - 5) ** 2 // (many * (many + 7))


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_match_the_tokenizers_library(docs, empty, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    tokens = byte_pairs.encode(docs, vocabulary)
    got = Counter((r.doc_id, bytes(r.ids), r.text) for r in byte_pairs.decode(tokens, vocabulary).collect())
    expected = Counter()
    for d in docs.collect():
        ids = library.encode(d.text or "", add_special_tokens=False).ids
        expected[(d.doc_id, np.array(ids, dtype="<u4").tobytes(), d.text or "")] += 1
    assert got == expected
    assert byte_pairs.decode(byte_pairs.encode(empty, vocabulary), vocabulary).count() == 0


def test_odd_texts_encode_like_the_library(vocabulary):
    from tokenizers import Tokenizer

    draw = random.Random(5)
    texts = ["", "<|endoftext|>", "a <|endoftext|>  <|endoftext|>b", "it's WE'LL 'tis", "你好 \U0001f600 x", "=" * 999]
    texts += ["".join(draw.choices(letters, k=size)) for letters in ("ab", "etaoin", " -=\n", "ÃÂa") for size in (9, 300, 6000)]
    texts += ["".join(draw.choices("ab eé's1-\t\n", k=200)) for _ in range(300)]
    library, own = Tokenizer.from_file(vocabulary), byte_pairs.BytePairs(vocabulary)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in own.encode(texts)] == expected
    assert list(own.encode([])) == []
    assert own.decode(np.array(expected[3])).decode() == texts[3]


def test_long_texts_are_cut_between_words(vocabulary, monkeypatch):
    own = byte_pairs.BytePairs(vocabulary)
    text = chatter(1, 2000) + "  \n  " + chatter(2, 2000) + "q" * 3000
    whole = next(own.encode([text]))
    monkeypatch.setattr(byte_pairs, "PART_CHARACTERS", 50)
    assert next(own.encode([text])).tolist() == whole.tolist()


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        byte_pairs.BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests(spark, small_dir, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    found = {r.doc_id: r for r in byte_pairs.token_digests(spark, small_dir).collect()}
    for d in spark.read.parquet(f"{small_dir}/documents.parquet").where(F.col("doc_id") % 10 == 0).collect():
        ids = np.array(library.encode(d.text or "", add_special_tokens=False).ids, dtype="<u4")
        digests = (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((d.text or "").encode()).hexdigest())
        assert tuple(found[d.doc_id])[1:] == digests
