"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The learner keeps two numbers for each coordinate, from which its own learning rate and its weight
follow. The L1 term holds most weights at exactly zero, so the model is a short list of weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shopwright.llm.shingles import MIX, letters_only, map_texts, mixed, slices, word_hashes

#: Coordinates of the hashed feature space; the last one is the bias.
DIMENSIONS = 2**21
#: Rate, smoothing, L1 and L2 terms of the learner, and passes over the sample.
ALPHA, BETA, L1, L2, PASSES = 0.5, 1.0, 2.0, 0.0, 4
#: Labelled rows that are learnt from at most: those with the smallest hash of their id.
SAMPLE = 12_000


def features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of each text's words, word pairs and pairs around one word, and their number."""
    words, counts = word_hashes(texts, letters_only())
    doc = np.repeat(np.arange(len(counts)), counts)
    parts, docs = [words], [doc]
    for gap in (1, 2):
        same = doc[gap:] == doc[:-gap]
        parts.append(mixed((words[:-gap] * MIX + words[gap:]) ^ np.uint64(gap))[same])
        docs.append(doc[gap:][same])
    every, owner = np.concatenate(parts), np.concatenate(docs)
    order = np.argsort(owner, kind="stable")
    return (every[order] % np.uint64(DIMENSIONS - 1)).astype(np.int64), np.bincount(owner, minlength=len(counts))


def learn(texts: Sequence[str | None], labels: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Fit the regression; return the coordinates with a weight, and the weights."""
    rows: list[np.ndarray] = []
    for part in slices(np.array([len(t or "") for t in texts]), 1_500_000):
        values, counts = features(texts[part])
        rows += [np.append(np.unique(x), DIMENSIONS - 1).astype(np.int32) for x in np.split(values, np.cumsum(counts)[:-1])]
    z, n = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    l1 = np.full(DIMENSIONS, L1)
    l1[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        over = np.abs(z[at]) - l1[at]
        return np.where(over > 0, -np.sign(z[at]) * over / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            root = np.sqrt(n[at] + g * g)
            z[at] += g - (root - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    full = weights(slice(None))
    return np.flatnonzero(full), full[full != 0]


def train(labelled: DataFrame, id_col: str, text_col: str, label_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Learn from a (bounded) table of labelled texts in one task. Rows without a label are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        at, w = learn([r[2] for r in rows], [r[1] for r in rows]) if rows else (np.empty(0, np.int64), np.empty(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w)], ["at", "weight"])

    rows = labelled.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(label_col).cast("int"), F.coalesce(text_col, F.lit("")))
    model = map_texts(rows.repartition(1), run, "at long, weight double").toPandas()
    return model["at"].to_numpy(), model["weight"].to_numpy()


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text_col: str, keep: Sequence[str], score_col: str) -> DataFrame:
    """Add the model's probability for each whole text; null and empty texts get that of the bias."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = [*keep, score_col]
    columns = list(dict.fromkeys([text_col, *keep]))  # the text goes once, also where it is kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(DIMENSIONS)
        table[sent.value[0]] = sent.value[1]
        for batch in batches:
            texts, out = batch.column(0).to_pylist(), []
            for part in slices(np.array([len(t or "") for t in texts]), 1_500_000):
                values, counts = features(texts[part])
                owner = np.repeat(np.arange(len(counts)), counts)
                used = table[values] != 0
                values, owner = values[used], owner[used]
                _, once = np.unique(owner * DIMENSIONS + values, return_index=True)  # a feature counts once a text
                total = np.bincount(owner[once], table[values[once]], len(counts)) + table[-1]
                out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pa.RecordBatch.from_arrays([*(batch.column(columns.index(c)) for c in keep), pa.array(np.concatenate(out) if out else [], pa.float64())], names)

    kinds = StructType([*(docs.schema[c] for c in keep), StructField(score_col, DoubleType())])
    return map_texts(docs.select(*columns), run, kinds)


def held_out(id_col: str) -> Column:
    """Whether a row is kept from learning: a fifth of all ids, by their checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                    sample: int = SAMPLE, keep: Sequence[str] | None = None, score_col: str = "score") -> DataFrame:
    """Add ``score_col`` to each row of ``docs``, learnt from its labelled rows outside the held-out fifth.

    At most ``sample`` labelled rows are learnt from. Without any labels all scores are 0.5. ``keep``
    names the columns of ``docs`` to return beside the score; the default is all.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1) & ~held_out(id_col))
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(sample)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(known), "_id")
    return score(docs, train(texts, "_id", "_text", "_label"), text_col, docs.columns if keep is None else keep, score_col)
