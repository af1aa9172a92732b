"""Hashed words and word shingles of text batches, computed with numpy inside Spark tasks.

Texts are handled as UTF-8 bytes: A-Z are lower-cased and words end at ASCII white space, so other
letters and characters stay as they are. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MIX = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def letters_only() -> bytes:
    """A byte table for `word_hashes` that turns ASCII punctuation, digits and controls into spaces."""
    return bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256)).lower()


def word_hashes(texts: Sequence[str | None], table: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, one text after the other, and the number of words of each text.

    ``table`` maps bytes before the split, as in ``bytes.translate``.
    """
    words: list[bytes] = []
    counts = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        if text:
            raw = text.encode()
            found = (raw.translate(table) if table else raw.lower()).split()
            counts[i] = len(found)
            words += found
    if not words:
        return np.empty(0, dtype=np.uint64), counts
    codes = np.empty(len(words), dtype=object)
    codes[:] = words
    return pd.util.hash_array(codes, categorize=False), counts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that all of them depend on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * SPREAD
    values = (values ^ (values >> np.uint64(32))) * SPREAD
    return values ^ (values >> np.uint64(32))


def within(counts: np.ndarray) -> np.ndarray:
    """Running numbers from 0 within each group of ``counts`` elements."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def shingle_hashes(texts: Sequence[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of ``size`` words in text order, and their number for each text.

    A text with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    words, counts = word_hashes(texts)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    place = within(n)
    at = np.repeat(np.cumsum(counts) - counts, n) + place
    left = np.repeat(counts, n) - place
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for j in range(size):
        out = np.where(left > j, (out + padded[at + j]) * MIX + np.uint64(j + 1), out)
    return mixed(out), n


def slices(counts: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of texts with at most ``limit`` elements together, or one text if it has more."""
    start, total = 0, 0
    for i, n in enumerate(counts):
        if total and total + n > limit:
            yield slice(start, i)
            start, total = i, 0
        total += int(n)
    if start < len(counts):
        yield slice(start, len(counts))


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with batches of 2 MB, since texts can be long and their words and hashes take many times their room.

    The batch size is a setting of the session, which stays as set here: Spark reads it when the
    result is computed.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
    return df.mapInArrow(function, schema)


def bit_filter(df: DataFrame, key: str | Column, bits: int) -> np.ndarray:
    """A table of 2 ** ``bits`` bits in which each key of ``df`` sets one; its size does not grow with the rows."""
    spot = F.shiftrightunsigned(key, 64 - bits) + 1  # the bitmap functions count from 1
    filled = df.groupBy(F.bitmap_bucket_number(spot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    table = np.zeros((2 ** (bits - 15), 4096), dtype=np.uint8)
    for row in filled.toLocalIterator():
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set: always for keys that the filter was made of, rarely for others."""
    at = (keys.view(np.uint64) >> np.uint64(64 - 15 - (len(table) - 1).bit_length())).astype(np.int64)
    return (table[at >> 15, (at & 32767) >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
