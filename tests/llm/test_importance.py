"""Importance resampling against a plain version that hashes each n-gram by itself."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shopwright.llm.importance import importance_sample, ngram_buckets


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def _bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def _plain(rows, targets, percent, min_words, seed):
    """(id, words, features, weight, score, rank) of each row, the slow way."""
    corpus = Counter(_bucket(f) for _, t in rows for f in _features(t)[0])
    target = Counter(_bucket(f) for t in targets for f in _features(t)[0])
    s, t = sum(corpus.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    out = []
    for k, text in rows:
        found, n = _features(text)
        weight = sum(gain(_bucket(f)) for f in found)
        h = int(hashlib.sha256(f"{seed}:{k}".encode()).hexdigest()[:8], 16)
        out.append([k, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    long = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(long[: percent * len(long) // 100])}
    return sorted((*r, rank.get(r[0])) for r in out)


def test_buckets_of_joined_texts_are_those_of_each_ngram():
    # Made-up texts with other scripts, marks between words, one very long word, and empty ones between.
    texts = ["Ärger über ÉTÉ 12-34", None, "", "x" * 1000 + " y " + "z" * 300, "...", "a\x00b c\n\nd", "  ok"]
    bucket, owner, words = ngram_buckets([None if t is None else t.encode() for t in texts])
    for i, text in enumerate(texts):
        found, n = _features(text)
        assert sorted(bucket[owner == i].tolist()) == sorted(map(_bucket, found))
        assert words[i] == n


def test_sample_equals_the_plain_version(spark):
    pick = random.Random(5)
    names = [f"w{i}" for i in range(60)] + ["É", "Ça", "ÇA", "don't", "x_y"]
    # Made-up texts of few different words; some are empty, null or copies.
    rows = [(i, " ".join(pick.choices(names, k=pick.randrange(60)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, rows[3][1]), (1003, "... !")]
    targets = [" ".join(pick.choices(names[:12], k=30)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, score string, rank int").repartition(5)
    found = importance_sample(docs, spark.createDataFrame([(t,) for t in targets], "text string"), percent=20, seed=7)
    assert sorted(tuple(r) for r in found.collect()) == _plain(rows, targets, 20, 20, 7)


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (1, "a b"), (1, "a b")]])
def test_empty_tables_null_and_repeated_ids(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance_sample(docs, docs.select("text").limit(0), percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, len(rows) + 1))
    assert {r["n_features"] for r in found} <= {3}
