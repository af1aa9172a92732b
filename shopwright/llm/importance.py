"""Draw documents that look like a target corpus, by importance resampling over hashed word n-grams.

Each run of one to three words falls into one of a fixed number of buckets. How much more of the target
than of the corpus lies in a bucket is its gain; a document's weight is the sum over its n-grams, and
noise of the Gumbel distribution on top makes the highest scores a sample drawn by weight.

Texts are read in batches: joined with separators, so that one regular expression finds the words of
all of them, while the places of the separators tell which n-grams would cross from one text to the next.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.shingles import map_texts, slices
from shopwright.operators.ranking import global_position
from shopwright.session import materialize

BUCKETS = 10_000
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of text that are joined at once.
JOINED = 2_000_000


def _shift_tables(longest: int = 255) -> np.ndarray:
    """What ``n`` zero bytes make of each byte of a CRC-32 checksum: 256 entries for n and byte place."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    rows = [np.concatenate([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])]
    for _ in range(longest):
        rows.append((rows[-1] >> np.uint32(8)) ^ step[rows[-1] & 255])
    return np.concatenate(rows)


SHIFTS = _shift_tables()


def joined_checksums(left: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from those of both parts and the bytes of the right ones."""
    left, size = left.copy(), size.copy()
    todo = np.arange(len(left))
    while len(todo):
        now, n = left[todo], np.minimum(size[todo], 255)
        out = np.zeros(len(todo), dtype=np.uint32)
        for k in range(4):
            out ^= SHIFTS[n * 1024 + 256 * k + (now >> np.uint32(8 * k) & np.uint32(255))]
        left[todo] = out
        size[todo] -= n
        todo = todo[size[todo] > 0]
    return left ^ right


def ngram_buckets(texts: Sequence[bytes | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of each run of one to three words, and the number of words of each text."""
    texts = [t or b"" for t in texts]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    words, places = [], []
    for m in WORD.finditer(b"\n".join(texts).lower()):
        words.append(m.group())
        places.append(m.start())
    owner = np.searchsorted(begins, np.array(places, dtype=np.int64), side="right") - 1
    one = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    space = zlib.crc32(b" ")
    spaced = np.fromiter((zlib.crc32(w, space) for w in words), np.uint32, len(words))
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    two = joined_checksums(one[:-1], spaced[1:], size[1:])
    three = joined_checksums(two[:-1], spaced[2:], size[2:])
    found = [(one, owner)] + [(c[owner[n:] == owner[:-n]], owner[n:][owner[n:] == owner[:-n]]) for n, c in ((1, two), (2, three))]
    return (np.concatenate([c for c, _ in found]) % np.uint32(buckets)).astype(np.int64), np.concatenate([o for _, o in found]), np.bincount(owner, minlength=len(texts))


def _parts(column: pa.Array) -> Iterator[tuple[slice, list[bytes | None]]]:
    for part in slices(pc.fill_null(pc.binary_length(column), 0).to_numpy(), JOINED):
        yield part, column.slice(part.start, part.stop - part.start).cast(pa.binary()).to_pylist()


def bucket_counts(texts: DataFrame, text_col: str, buckets: int = BUCKETS) -> np.ndarray:
    """N-grams in each bucket over all texts. Each task sends one row for each of its buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, part in _parts(batch.column(0)):
                total += np.bincount(ngram_buckets(part, buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = map_texts(texts.select(text_col), run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, dtype=np.int64)
    out[found["bucket"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the log ratio of its smoothed shares in target and corpus, rounded down."""
    corpus, target = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_col: str = "doc_id",
                      text_col: str = "text", target_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Return (id, n_words, n_features, weight, score, rank) for each row of ``docs``.

    ``rank`` numbers the drawn rows, best score first and ties by id: ``percent`` of those with
    ``min_words`` words or more. It is null for all others. Null and empty texts have no features and
    weight 0. The noise of a score depends on ``seed`` and the id alone (null: as if empty), so rows that
    repeat an id get the same noise, and each of them can be drawn. With an empty target all gains only
    tell how frequent a bucket is in the corpus.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_col, buckets))
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _parts(batch.column(1)):
                bucket, owner, words = ngram_buckets(texts, buckets)
                weight = np.bincount(owner, sent.value[bucket], len(texts)).astype(np.int64)
                columns = [words, np.bincount(owner, minlength=len(texts)), weight]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.start, len(texts)), *map(pa.array, columns)], ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    weighed = map_texts(docs.select(F.col(id_col).alias("id"), text_col), run, f"id {kind}, n_words long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 2.0**32)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), "weights")
    eligible = scored.where(F.col("n_words") >= min_words)
    quota = percent * eligible.count() // 100
    ranked = global_position(eligible, [F.col("score").desc(), F.col("id").asc()], "rank")
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank"))).unionByName(rest)
