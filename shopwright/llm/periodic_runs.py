"""Runs of words that repeat with a period, such as a passage pasted over and over.

All texts of a slice are put one after the other, with a separator of its own between two of them. How far
two places agree is answered from a sample of the suffixes: those at places that a difference cover picks,
three of every seven. Any two places are at most six words from a pair that is in the sample, so a few
words are compared, and the rest is the smallest common prefix between two ranks of the sorted sample.

A run with period p holds two neighbours of the grid 0, p, 2p, ... So for each p these pairs are tried, n/p
of them; together they number about n log n.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.shingles import map_texts, slices, within

#: Differences of these three residues give all residues modulo 7.
CYCLE, COVER = 7, (0, 1, 3)
#: Steps from two residues to a pair in the cover.
STEPS = np.array([[next(d for d in range(CYCLE) if (a + d) % CYCLE in COVER and (b + d) % CYCLE in COVER)
                   for b in range(CYCLE)] for a in range(CYCLE)])
#: Bytes of text in a slice, and pairs of places that are tried at once.
SLICE, PAIRS = 2_000_000, 2_000_000


class CommonPrefixes:
    """Number of equal words from any two places of a sequence on.

    The sequence must end with a value that stands nowhere else, and the places asked for must have such a
    value between them or after both.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.n = len(words)
        self.words = np.concatenate([words, np.full(2 * CYCLE, -1, dtype=words.dtype)])

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rank of each sampled suffix, and minima of the common prefixes of neighbours over 1, 2, 4, ... ranks."""
        at = (np.arange(0, self.n + CYCLE, CYCLE)[:, None] + np.array(COVER)).ravel()
        at = at[: np.searchsorted(at, self.n)]
        rank = _ranks([self.words[at + k] for k in range(CYCLE)])
        # the suffix that starts a cycle later is three places on in the sample
        levels, step = [rank], len(COVER)
        while rank.max(initial=-1) + 1 < len(at):
            later = np.full(len(at), -1, dtype=rank.dtype)
            later[: max(len(at) - step, 0)] = rank[step:]
            rank = _ranks([rank, later])
            levels.append(rank)
            step *= 2
        order = np.argsort(rank)
        left, right = order[:-1].copy(), order[1:].copy()
        for k in range(len(levels) - 1, -1, -1):
            inside = np.maximum(left, right) < len(at)
            same = np.zeros(len(left), dtype=bool)
            same[inside] = levels[k][left[inside]] == levels[k][right[inside]]
            left[same] += len(COVER) << k
            right[same] += len(COVER) << k
        common = (left - order[:-1]) // len(COVER) * CYCLE
        common += self._compare(at[order[:-1]] + common, at[order[1:]] + common, np.full(len(common), CYCLE))
        minima = [common.astype(np.int32)]
        while 2 ** len(minima) <= len(common):
            last, half = minima[-1], 2 ** (len(minima) - 1)
            minima.append(np.minimum(last[:-half], last[half:]))
        return rank, minima

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from a and b on, at most ``most`` (up to one cycle)."""
        found, live = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        for k in range(CYCLE):
            live = live[most[live] > k]
            live = live[self.words[a[live] + k] == self.words[b[live] + k]]
            found[live] += 1
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = STEPS[a % CYCLE, b % CYCLE]
        found = self._compare(a, b, steps)
        more = np.flatnonzero(found == steps)
        # most pairs that agree so far differ in the next word, which needs no ranks
        more = more[self.words[(a + found)[more]] == self.words[(b + found)[more]]]
        if len(more):
            rank, minima = self._sorted
            i, j = ((x[more] + steps[more]) for x in (a, b))
            i, j = (rank[x // CYCLE * len(COVER) + np.searchsorted(COVER, x % CYCLE)] for x in (i, j))
            low, high = np.minimum(i, j), np.maximum(i, j)
            size = np.frexp(high - low)[1] - 1
            for k in np.unique(size):
                of = size == k
                found[more[of]] += np.minimum(minima[k][low[of]], minima[k][high[of] - 2**k])
        return found


def _ranks(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Dense ranks of the rows of these columns, the first column leading."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.cumsum(new)
    return out


def find_runs(words: np.ndarray, counts: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all runs, by text, start and period.

    ``words`` holds numbers from 0 for the words of all texts, ``counts`` their number for each text.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    begin = np.cumsum(counts) - counts + np.arange(len(counts)) + 1
    line = words.max(initial=-1) + 1 + np.arange(len(words) + len(counts) + 1)  # separators where no word goes
    line[np.arange(len(words)) + owner + 1] = words
    ahead, back, n = CommonPrefixes(line), CommonPrefixes(line[::-1].copy()), len(line)
    periods = np.where(counts >= shortest, counts // 2, 0)
    text, period = np.repeat(np.arange(len(counts)), periods), within(periods) + 1
    tries = (counts[text] - 1) // period
    ends, found = np.cumsum(tries), []
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, PAIRS)), len(ends)))
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        p = np.repeat(period[lo:hi], tries[lo:hi])
        a = np.repeat(begin[text[lo:hi]], tries[lo:hi]) + within(tries[lo:hi]) * p
        same = line[a] == line[a + p]
        a, p = a[same], p[same]
        before, after = back(n - a, n - a - p), ahead(a, a + p)
        long = before + after >= np.maximum(shortest - p, p)
        found.append(np.stack([a - before, a + p + after, p])[:, long])
    start, end, p = np.concatenate(found, axis=1) if found else np.empty((3, 0), dtype=np.int64)
    # a run is found for each multiple of its period too, smaller ones first
    order = np.lexsort([p, end, start])
    start, end, p = start[order], end[order], p[order]
    first = np.ones(len(p), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, p = start[first], end[first], p[first]
    order = np.lexsort([p, start])
    start, end, p = start[order], end[order], p[order]
    text = np.searchsorted(begin, start, side="right") - 1
    return text, start - begin[text], end - start, p


def _slice_runs(texts: list[bytes | None], shortest: int) -> list[pa.Array]:
    """Number of words, runs and text without repeats, for each text."""
    words: list[bytes] = []
    counts = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        found = (text or b"").split()
        counts[i] = len(found)
        words += found
    column = np.empty(len(words), dtype=object)
    column[:] = words
    text, start, length, period = find_runs(pd.factorize(column)[0], counts, shortest)
    begin = np.cumsum(counts) - counts
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, begin[text] + start + period, 1)
    np.add.at(edges, begin[text] + start + length, -1)
    kept = np.cumsum(edges)[:-1] == 0
    whole = np.ones(len(texts), dtype=bool)
    whole[text] = False
    left = [b" ".join(words[b : b + n] if w else compress(words[b : b + n], kept[b : b + n])) for b, n, w in zip(begin, counts, whole)]
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start, length, period)], ["start", "length", "period"])
    return [pa.array(counts), pa.ListArray.from_arrays(offsets, runs), pa.array(left, pa.binary()).cast(pa.string())]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12) -> DataFrame:
    """Return (id, n_words, runs, collapsed) for each row.

    Words end at ASCII white space and are compared exactly. A run is a stretch of ``shortest`` words or more
    that holds its smallest period twice and can't be extended; ``runs`` lists start, length and period, all
    in words, by start and period. ``collapsed`` keeps of each run its first period, with one space between
    words. Null and empty texts have no words, no runs and an empty ``collapsed``. Each row stands alone, also
    where an id is null or repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), SLICE):
                ids, texts = (c.slice(part.start, part.stop - part.start) for c in batch.columns)
                yield pa.RecordBatch.from_arrays([ids, *_slice_runs(texts.cast(pa.binary()).to_pylist(), shortest)], ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(F.col(id_col).alias("id"), text_col), run,
                     f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, for each row."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.rank")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.rank") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
