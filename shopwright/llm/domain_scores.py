"""Cross-entropy difference: how much likelier a text is under a target model than under a background model.

Both are bigram models with additive smoothing over one vocabulary. The background is every document;
its counts are scaled to the size of the target, so that both models smooth alike. A document's own
words are taken out of the counts before it is scored, so it can't vouch for itself. With this
smoothing, a text's loss is a sum over its bigrams and their first words, each looked up once.

Counts stay in a table that grows with the corpus. Only bigrams and words that make up at least one in
``HEAD`` of all counts, so at most ``HEAD`` of them, are sent to every task. In prose these are few keys but
most of what a text holds, so far less is shuffled; what is left to join has no hot key. Keys of one text only can't change a score, and
a filter of fixed size keeps most of them from being shuffled to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shopwright.llm.shingles import MIX, bit_filter, letters_only, map_texts, may_hold, mixed, slices, word_hashes
from shopwright.session import materialize

#: At 24 bytes each, frequent keys take 100 MB at most; in prose they are a tenth of that.
HEAD = 4_000_000
#: Bits of the filter of keys that several texts share: 2 ** 27 bits are 16 MB.
FILTER_BITS = 27
#: Added to each bigram's count.
SMOOTHING = 0.01
#: Lists into which the keys of each task are dealt; tasks that add up counts can't be more.
SLOTS = 4096
#: Keys that a task holds, at 20 bytes each, to add up their counts before it sends them.
HELD = 4_000_000
START = np.uint64(0x9E3779B97F4A7C15)


def entries(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, key, count) of bigrams (odd keys) and their first words (even keys), and words per text."""
    words, counts = word_hashes(texts, letters_only())
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.empty_like(words)
    first[1:] = words[:-1]
    first[np.flatnonzero(np.diff(owner, prepend=-1))] = START
    keys = np.concatenate([mixed(first * MIX + words) | np.uint64(1), mixed(first) & ~np.uint64(1)]).view(np.int64)
    docs = np.concatenate([owner, owner])
    order = np.lexsort((keys, docs))
    keys, docs = keys[order], docs[order]
    begin = np.flatnonzero((np.diff(keys, prepend=0) != 0) | (np.diff(docs, prepend=-1) != 0))
    return docs[begin], keys[begin], np.diff(begin, append=len(keys)), counts


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(np.array([len(t or "") for t in batch.column(1).to_pylist()]), 1_500_000):
            yield batch.slice(part.start, part.stop - part.start)


def _added(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct keys, sorted, with the sums of their counts. Each part is (keys, counts...)."""
    keys, *counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[begin], *(np.add.reduceat(c[order], begin, dtype=np.int32) if len(begin) else c for c in counts)


def _lists(keys: np.ndarray, n: np.ndarray, t: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """Keys and counts in lists, one for each ``SLOTS``-th of all keys, which takes half the room of a row for each.

    Most keys occur once. They have lists of their own without counts, apart for those in target texts.
    """
    kind = np.where((n == 1) & (docs == 1), t, 2)
    group = kind * SLOTS + (keys >> 1) % SLOTS
    order = np.argsort(group, kind="stable")
    used, begin = np.unique(group[order], return_index=True)
    ends, once = np.append(begin, len(order)), int(np.count_nonzero(kind < 2))
    some = pa.array(np.maximum(ends - once, 0), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(used % SLOTS), pa.array(used // SLOTS, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order])),
         *(pa.ListArray.from_arrays(some, pa.array(c[order[once:]], pa.int32())) for c in (n, t, docs))], ["slot", "target", "key", "n", "t", "docs"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the task's keys: in all of its texts, in its target texts, and the number of texts."""
    held: list[tuple[np.ndarray, ...]] = []
    for part in _parts(batches):
        docs, keys, n, _ = entries(part.column(1).to_pylist())
        n = n.astype(np.int32)
        held.append(_added([(keys, n, n * part.column(2).to_numpy(zero_copy_only=False).astype(np.int32)[docs], np.ones_like(n))]))
        if sum(len(keys) for keys, *_ in held) > HELD:
            held = [_added(held)]
            if len(held[0][0]) > HELD * 3 // 4:
                yield _lists(*held.pop())
    if held:
        yield _lists(*_added(held))


def cross_entropy_difference(docs: DataFrame, is_target: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_words, score): the target model's loss for each word, less the background model's.

    Lower scores are closer to the rows for which ``is_target`` holds. Texts without words, null ones
    included, score 0, and so do all texts if there is no target. Rows that repeat an id are one text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(is_target, F.lit(False)).alias("target"))
    seen, is_word = Observation(), F.col("key").bitwiseAND(1) == 0
    lists = map_texts(rows, _count, "slot long, target int, key array<long>, n array<int>, t array<int>, docs array<int>").repartition("slot")
    once = {"n": F.lit(1), "t": F.col("target"), "docs": F.lit(1)}
    counts = lists.select("slot", "target", F.inline(F.arrays_zip("key", *once))).groupBy("slot", "key").agg(*[F.sum(F.coalesce(c, one)).alias(c) for c, one in once.items()])
    counts = counts.observe(seen, F.sum(F.when(is_word, F.col("n"))).alias("n"), F.sum(F.when(is_word, F.col("t"))).alias("t"), F.count(F.when(is_word, 1)).alias("words"))
    # what stands in one text only is gone once that text's own words are taken out
    counts = materialize(counts.where("docs > 1").drop("docs", "slot"), "ngrams")
    total = {name: value or 0 for name, value in seen.get.items()}
    scale = total["t"] / max(total["n"], 1)
    bound = 2 * total["n"] / HEAD
    head = counts.where(F.col("n") >= bound).toArrow().sort_by("key")
    sent = spark.sparkContext.broadcast(tuple(head[c].to_numpy() for c in ("key", "n", "t")))

    shared = spark.sparkContext.broadcast(bit_filter(counts, "key", FILTER_BITS))

    def gain(odd, n, t, own, target, log):
        """What ``own`` occurrences add to the target's loss less the background's; for columns and arrays."""
        word = 1 - odd
        extra = SMOOTHING * (1 + word * (total["words"] - 1))
        return own * (2 * word - 1) * (log(t - own * target + extra) - log((n - own) * scale + extra))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's sum over frequent keys (``base``), and its other keys. Keys of the sums only spread them."""
        key, n, t = sent.value
        for part in _parts(batches):
            owner, keys, own, words = entries(part.column(1).to_pylist())
            target = part.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
            at = np.minimum(np.searchsorted(key, keys), max(len(key) - 1, 0))
            hit = key[at] == keys if len(key) else np.zeros(len(keys), dtype=bool)
            found = gain(keys[hit] & 1, n[at[hit]], t[at[hit]], own[hit], target[owner[hit]], np.log)
            base, other = np.bincount(owner[hit], found, len(words)), ~hit & may_hold(shared.value, keys)
            rest = owner[other]
            column = lambda a, b, kind: pa.concat_arrays([pa.array(a, kind), pa.array(b, kind)])
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(np.concatenate([np.arange(len(words)), rest]))), column(np.arange(len(words)), keys[other], pa.int64()),
                column(words, own[other], pa.int64()), column(target, target[rest], pa.int64()), column(base, [None] * len(rest), pa.float64())],
                ["id", "key", "own", "target", "base"])

    kind = docs.schema[id_col].dataType.simpleString()
    looked = map_texts(rows, known, f"id {kind}, key long, own long, target long, base double")
    tail = counts.where(F.col("n") < bound)
    joined = looked.join(tail, "key", "left").withColumn("gain", F.coalesce("base", gain(F.col("key").bitwiseAND(1), F.col("n"), F.col("t"), F.col("own"), F.col("target"), F.log)))
    sums = joined.groupBy("id").agg(F.sum(F.when(F.col("base").isNotNull(), F.col("own"))).alias("n_words"), F.sum("gain").alias("gain"))
    score = F.when((F.col("n_words") > 0) & F.lit(total["t"] > 0), F.coalesce("gain", F.lit(0.0)) / F.col("n_words")).otherwise(0.0)
    return sums.select("id", "n_words", score.alias("score"))
