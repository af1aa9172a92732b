"""Cross-entropy difference against a plain count of bigrams."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopwright.llm import domain_scores
from shopwright.llm.domain_scores import SMOOTHING, cross_entropy_difference

ROWS = [(0, "the cat sat on the mat", True), (1, "the cat sat", True), (2, "buy now buy now cheap", False), (3, "buy now the cheap cat", None),
        (4, None, True), (5, "", False), (6, "?!", False), (7, "the cat sat on the mat", False), (8, "lonely", False)]


def plain_scores(rows):
    pairs = {i: list(zip(["<s>", *w], w)) for i, t, _ in rows for w in [(t or "").replace("?!", "").split()]}
    every = [p for i in pairs for p in pairs[i]]
    scale = sum(len(pairs[i]) for i, _, g in rows if g) / len(every)
    size = len({a for a, _ in every})
    out = {}
    for i, _, good in rows:
        rest, near = Counter(every), Counter(p for j, _, g in rows if g and j != i for p in pairs[j])
        rest.subtract(pairs[i])
        loss = lambda counts, scale, p: -math.log((counts[p] * scale + SMOOTHING) / (sum(n for q, n in counts.items() if q[0] == p[0]) * scale + SMOOTHING * size))
        out[i] = sum(loss(near, 1, p) - loss(rest, scale, p) for p in pairs[i]) / max(len(pairs[i]), 1)
    return out


@pytest.mark.parametrize("head", [1, 50_000])
def test_scores_match_plain_models(spark, monkeypatch, head):
    monkeypatch.setattr(domain_scores, "HEAD", head)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, good boolean")
    found = {r["id"]: r["score"] for r in cross_entropy_difference(docs, F.col("good")).collect()}
    assert found == pytest.approx(plain_scores(ROWS))


def test_no_rows_and_no_target(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, good boolean")
    assert cross_entropy_difference(docs.where("false"), F.col("good")).count() == 0
    assert {r["score"] for r in cross_entropy_difference(docs, F.lit(False)).collect()} == {0.0}


@pytest.mark.parametrize("held", [1, 4_000_000])
def test_a_task_sends_each_key_once_unless_it_holds_too_many(monkeypatch, held):
    monkeypatch.setattr(domain_scores, "HELD", held)
    batches = [pa.record_batch([[i], [text], [good]], ["id", "text", "target"]) for i, text, good in ((0, "the cat the cat", True), (1, "the cat", False), (2, "a dog", True))]
    sent = Counter()
    total = Counter()
    for batch in domain_scores._count(iter(batches)):
        for row in batch.to_pylist():
            for at, key in enumerate(row["key"]):
                sent[key] += 1
                total[key] += row["n"][at] if row["n"] else 1
    # pairs: start-the 2, the-cat 3, cat-the 1, start-a 1, a-dog 1; first words: start 3, the 3, cat 1, a 1
    assert sorted(total.values()) == [1, 1, 1, 1, 1, 2, 3, 3, 3] and max(sent.values()) == (1 if held > 1 else 3)
