"""Pack token sequences by exact-complement hashing.

Only the number of pieces of each length matters for a plan, so planning works on a table of at most
``capacity`` counts whatever the size of the corpus. The longest open piece takes one, two or three
others that fill its sequence exactly, found by indexes of the available lengths and of their pair
sums; a combination is used as often as its rarest length allows. What can't be completed exactly is
packed by best fit. Spark numbers the pieces of each length and looks up each number's place.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.llm.shingles import map_texts
from shopwright.llm.tokens import encoder, text_slices
from shopwright.session import materialize

#: Rank within a length and the length share one number when places are looked up.
RANKS = 2**48


def _pair(left: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two available lengths with this sum, the longer one as long as possible."""
    small = np.arange(1, total // 2 + 1)
    ok = (left[small] > 0) & (left[total - small] > 0)
    if total % 2 == 0 and total >= 2 and left[total // 2] < 2:
        ok[-1] = False
    found = np.flatnonzero(ok)
    return (total - int(small[found[0]]), int(small[found[0]])) if len(found) else None


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``. ``left`` counts pieces by length."""
    if left[gap]:
        return (gap,)
    if pair := _pair(left, gap):
        return pair
    there = (left[: gap + 1] > 0).astype(np.float64)
    size = 2 ** int(np.ceil(np.log2(2 * gap + 2)))
    sums = np.fft.irfft(np.fft.rfft(there, size) ** 2, size)[: gap + 1] > 0.5
    for longest in np.flatnonzero((there > 0) & sums[::-1])[::-1]:
        left[longest] -= 1
        pair = _pair(left, gap - int(longest))
        left[longest] += 1
        if pair:
            return (int(longest), *pair)
    return None


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many sequences are filled so.

    ``counts[n]`` is the number of pieces of length n; the last length is the capacity.
    """
    left, capacity = counts.copy(), len(counts) - 1
    out: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...]) -> None:
        need = Counter(lengths)
        times = int(min(left[n] // k for n, k in need.items()))
        for n, k in need.items():
            left[n] -= k * times
        out.append((lengths, times))

    if left[capacity]:
        use((capacity,))
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            left[longest] -= 1
            rest = exact_fill(left, capacity - longest)
            left[longest] += 1
            if rest is None:
                break
            use((longest, *rest))
    while left.any():
        lengths, gap, spare = [], capacity, left.copy()
        while gap and (fits := np.flatnonzero(spare[: gap + 1])).size:
            lengths.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            gap -= int(fits[-1])
        use(tuple(lengths))
    return out


def places(packed: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For each run of equally long pieces: its first number, first sequence and offset, sorted by number."""
    rows, used, sequence = [], Counter(), 0
    for lengths, times in packed:
        offset = 0
        for n in lengths:
            rows.append((n * RANKS + used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """(id, text) to the pieces of each text's ids, numbered within task and length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, seen, task = encoder(tokenizer), np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for part in text_slices(batch.column(1), 1_000_000):
                size = part.stop - part.start
                ids, counts = tokens.encode(batch.column(1).slice(part.start, size))
                out, begin = [], 0
                for doc, n in zip(batch.column(0).slice(part.start, size).to_pylist(), counts.tolist(), strict=True):
                    own = np.append(ids[begin : begin + n], np.uint32(end_id)).astype("<u4")
                    begin += n
                    first = (len(own) - 1) % capacity + 1
                    start = 0
                    for k, stop in enumerate(range(first, len(own) + 1, capacity)):
                        raw = own[start:stop].tobytes()
                        out.append((doc, k, start, stop - start, zlib.crc32(raw), seen[stop - start], raw if keep_ids else None))
                        seen[stop - start] += 1
                        start = stop
                if out:
                    cols = list(zip(*out, strict=True))
                    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(cols, types, strict=True)] + [pa.array([task] * len(out), pa.int32())],
                        ["id", "piece", "start", "length", "ids_crc32", "place", "ids", "task"])

    return map_texts(docs, run, "id long, piece int, start long, length long, ids_crc32 long, place long, ids binary, task int")


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Put all documents, each ended by ``end_id``, into few sequences of at most ``capacity`` tokens.

    Only longer documents are cut: into full pieces, but for the first. Returns a row for each piece:
    id, piece, start (tokens of the document before it), length, ids_crc32 (of its little-endian
    unsigned 32-bit ids), sequence_id and offset; with ``keep_ids`` also ids, these numbers as bytes.
    A null or empty text is the end token alone. Each input row is a document of its own, also where
    an id is null or repeated. ``tokenizer`` defaults to byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cut = materialize(pieces(docs.select(F.col(id_col).cast("long"), F.col(text_col)), path, capacity, end_id, keep_ids), "pieces")
    per_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = per_task.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    sent = docs.sparkSession.sparkContext.broadcast(places(plan(counts)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, sequence, offset = sent.value
        for batch in batches:
            number = batch["length"].to_numpy() * RANKS + batch["place"].to_numpy() + batch["before"].to_numpy()
            at = np.searchsorted(start, number, side="right") - 1
            kept = [c for c in batch.schema.names if c not in ("place", "before", "task")]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [pa.array(sequence[at] + number - start[at]), pa.array(offset[at])], [*kept, "sequence_id", "offset"])

    columns = ["id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    numbered = cut.join(before.select("length", "task", "before"), ["length", "task"]).select(*columns, "place", "before", "task")
    kinds = "id long, piece int, start long, length long, ids_crc32 long, " + "ids binary, " * keep_ids
    return numbered.mapInArrow(place, kinds + "sequence_id long, offset long")
