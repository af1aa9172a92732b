"""Find short test items inside long documents by size-partitioned MinHash containment search.

Items fall into size classes (up to 8, 16, 32, ... shingles). For each class a document is seen as
overlapping windows of twice the class size, so each passage of an item's length lies in one window
that is at most four times as large as the item. Containment then implies a Jaccard similarity of
about a fifth or more, which a few dozen minima find at any document length. The shingles of the
window are compared exactly with those of each candidate item, and what an item's windows hold
counts together. An item of one shingle is looked up by that shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.shingles import bit_filter, map_texts, may_hold, mixed, shingle_hashes, slices, within
from shopwright.session import materialize

#: Minima for each window. An item with four fifths of its shingles in a window four times its size
#: shares none of them with probability 0.81 ** 64, about one in 700,000.
MINIMA = 64
#: Smallest size class, and bits of the filter that tasks hold: 2 ** 25 bits are 4 MB at any number of items.
SMALLEST, FILTER_BITS = 8, 25


def _minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of MINIMA minimal hashes for each block that begins at ``starts``."""
    odd = mixed(np.arange(101, MINIMA + 101, dtype=np.uint64)) | np.uint64(1)
    out, work = np.empty((len(starts), MINIMA), dtype=np.uint64), np.empty_like(shingles)
    for i in range(MINIMA):
        np.multiply(shingles, odd[i], out=work)
        work ^= work >> np.uint64(29)
        out[:, i] = np.minimum.reduceat(work, starts)
    return out


def _keys(minima: np.ndarray, size_class: int) -> np.ndarray:
    """One 64-bit key for each minimum, its number and the size class."""
    salt = mixed(np.arange(MINIMA, dtype=np.uint64) + np.uint64(size_class * 1000))
    return mixed(minima ^ salt)


def _class_of(n: np.ndarray) -> np.ndarray:
    return np.maximum(SMALLEST, 2 ** np.ceil(np.log2(np.maximum(n, 1)))).astype(np.int64)


def item_minima(items: DataFrame, words: int) -> DataFrame:
    """(item, text) to (item, size_class, key, shingles): the sketch of each item and its exact shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = shingle_hashes(batch.column(1).to_pylist(), words)
            for item, own in zip(batch.column(0).to_pylist(), np.split(values, np.cumsum(counts)[:-1]), strict=False):
                if len(own) and item is not None:
                    own = np.unique(own)
                    size = int(_class_of(np.array([len(own)]))[0])
                    keys = _keys(_minima(own, np.array([0])), size)[0] if len(own) > 1 else mixed(own)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(keys), pa.int64()), pa.array([size] * len(keys), pa.int64()), pa.array(keys.view(np.int64)), pa.array([own.tobytes()] * len(keys), pa.binary())],
                        ["item", "size_class", "key", "shingles"])

    return items.mapInArrow(run, "item long, size_class long, key long, shingles binary")


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", words: int = 5, containment: float = 0.8) -> DataFrame:
    """Return (doc, item, containment) for each item of which a document holds enough.

    Containment is the share of an item's distinct shingles of ``words`` words that stand anywhere
    in the document, as far as windows with a likeness to the item hold them. Items shorter than a shingle only match
    documents that consist of just these words. Null and empty texts match nothing; rows without an
    id are left out; repeated rows give one result row.
    """
    spark = docs.sparkSession
    sketched = materialize(item_minima(items.select(F.col(item_col).cast("long"), F.col(item_text_col)), words), "items")
    classes = sorted(r[0] for r in sketched.select("size_class").distinct().collect())
    filter_ = spark.sparkContext.broadcast(bit_filter(sketched, "key", FILTER_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_.value
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for part in slices(np.array([len(t or "") for t in texts]), 1_500_000):
                values, counts = shingle_hashes(texts[part], words)
                own = ids[part][counts > 0]
                counts = counts[counts > 0]
                if not len(counts):
                    continue
                alone = mixed(values)
                single = np.flatnonzero(may_hold(bits, alone))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, counts)[single]), pa.array(alone[single].view(np.int64)), pa.array([v.tobytes() for v in values[single]], pa.binary())],
                    ["doc", "key", "seen"])
                blocks = -(-counts // SMALLEST)
                doc = np.repeat(np.arange(len(counts)), blocks)
                first = np.cumsum(counts) - counts
                minima = _minima(values, first[doc] + within(blocks) * SMALLEST)
                size = SMALLEST
                while classes and size <= classes[-1]:
                    if size in classes:
                        last = np.r_[doc[1:] != doc[:-1], True]
                        after = np.where(last, np.arange(len(doc)), np.arange(len(doc)) + 1)
                        keys = _keys(np.minimum(minima, minima[after]), size)
                        window, which = np.nonzero(may_hold(bits, keys))
                        if len(window):
                            begin = first[doc[window]] + within(blocks)[window] * size
                            end = np.minimum(begin + 2 * size, first[doc[window]] + counts[doc[window]])
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(own[doc[window]]), pa.array(keys[window, which].view(np.int64)), pa.array([values[a:b].tobytes() for a, b in zip(begin, end, strict=True)], pa.binary())],
                                ["doc", "key", "seen"])
                    # blocks of the next class are pairs of these
                    pair = within(blocks) % 2 == 0
                    minima = np.minimum.reduceat(minima, np.flatnonzero(pair), axis=0)
                    doc, blocks, size = doc[pair], -(-blocks // 2), size * 2

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for seen, own in zip(batch["seen"].to_pylist(), batch["shingles"].to_pylist(), strict=True):
                item = np.frombuffer(own, dtype=np.uint64)
                sizes.append(len(item))
                found.append(np.flatnonzero(np.isin(item, np.frombuffer(seen, dtype=np.uint64))))
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["item"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["doc", "item", "size", "held"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col))
    hits = map_texts(rows, run, "doc long, key long, seen binary")
    pairs = hits.join(sketched.select("key", "item", "shingles"), "key").select("doc", "item", "seen", "shingles")
    held = pairs.mapInArrow(common, "doc long, item long, size long, held array<long>")
    shingles = held.select("doc", "item", "size", F.explode("held").alias("shingle")).distinct()
    shares = shingles.groupBy("doc", "item").agg((F.count("*") / F.first("size")).alias("containment"))
    return shares.where(F.col("containment") >= containment)
