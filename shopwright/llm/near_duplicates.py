"""Near-duplicate texts by SetSketch registers.

A SetSketch holds, for each of its registers, the minimum of exponentially distributed values of all
shingles, truncated to exponentially spaced levels. Equal registers become likelier with similarity,
so bands of registers serve as buckets; two sketches with known set sizes give a likelihood of the
similarity, which sorts out most candidates; within large buckets, samples of the shingle sets (whole sets
for shorter texts) sort out most others; the full shingle sets confirm each link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.graph import connected_components
from shopwright.llm.shingles import map_texts, mixed, shingle_hashes, slices, within
from shopwright.session import materialize

#: Bands of four 2-byte registers: two texts of similarity 0.8 share no band in 1 of 38,000 cases.
BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
#: Spacing of the register levels and rate of the exponential values.
BASE, RATE = 1.001, 20.0
#: Candidates stay while their estimate is within this many standard errors of the threshold.
SLACK = 4.0
#: Rows of one side that are compared at once in one task.
CELL = 2048
#: Shingle sets of twice this size or more are sampled for these comparisons, to about this size or more.
SAMPLED = 512


def _level(sizes: np.ndarray) -> np.ndarray:
    """How often a set of each size is halved for its sample."""
    return np.maximum(np.log2(np.maximum(sizes, 1) / SAMPLED), 0).astype(np.int64)


def _samples(sets: list[np.ndarray]) -> tuple[list[bytes], np.ndarray]:
    """Of each set the hashes that end in as many zero bits as its level, cut to 32 bits, and how many
    of these a set of the next level would keep."""
    levels = _level(np.array([len(x) for x in sets])).tolist()
    kept = [x[x & np.uint64(2**k - 1) == 0] for x, k in zip(sets, levels, strict=True)]
    deeper = [int((x & np.uint64(2 ** (k + 1) - 1) == 0).sum()) for x, k in zip(kept, levels, strict=True)]
    return [(x >> np.uint64(32)).astype("<u4").tobytes() for x in kept], np.array(deeper, dtype=np.int64)


def _common(samples: list[bytes], left: np.ndarray, right: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many sampled hashes the rows of each pair share, counted on bit sets of ``width`` hashes at a time."""
    rows, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    parts = [np.frombuffer(samples[i], dtype="<u4") for i in rows]
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in parts])
    known, code = np.unique(np.concatenate(parts), return_inverse=True)
    width = min(width, -(-len(known) // 64) * 64)
    total = np.zeros(len(left), dtype=np.int64)
    for low in range(0, len(known), width or 1):
        here = (code >= low) & (code < low + width)
        bits = np.zeros((len(rows), width), dtype=bool)
        bits[owner[here], code[here] - low] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        for k in range(0, len(left), 50_000):
            a, b = at[k : min(k + 50_000, len(left))], at[len(left) + k : len(left) + k + 50_000]
            total[k : k + 50_000] += np.bitwise_count(packed[a] & packed[b]).sum(axis=1, dtype=np.int64)
    return total


def registers(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SetSketch registers, a row for each (non-empty) set of ``counts`` shingle hashes."""
    odd = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    plus = mixed(odd)
    starts, work = np.cumsum(counts) - counts, np.empty_like(shingles)
    low = np.empty((len(counts), REGISTERS))
    for i in range(REGISTERS):
        np.multiply(shingles, odd[i], out=work)
        work += plus[i]
        work >>= np.uint64(32)
        low[:, i] = np.minimum.reduceat(work, starts)
    least = -np.log1p(-(low + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, 2**16 - 1).astype("<u2")


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(id, text) to (id, size, print, registers): set size, 16-byte content print and sketch of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for part in slices(np.array([len(t or "") for t in texts]), 1_500_000):
                values, counts = shingle_hashes(texts[part], words)
                sets = [np.unique(x) for x in np.split(values, np.cumsum(counts)[:-1])]
                sizes = np.array([len(x) for x in sets])
                full = np.flatnonzero(sizes)
                prints, rows = [None] * len(sets), [None] * len(sets)
                if len(full):
                    values, starts = np.concatenate(sets), np.cumsum(sizes[full]) - sizes[full]
                    both = np.stack([np.add.reduceat(mixed(values + np.uint64(k)), starts) for k in (1, 2)], axis=1)
                    sketch = registers(values, sizes[full])
                    for i, a, b in zip(full, both, sketch, strict=True):
                        prints[i], rows[i] = a.tobytes(), b.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(part.start, part.stop - part.start), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(rows, pa.binary())],
                    ["id", "size", "print", "registers"])

    return map_texts(docs.select("id", "text"), run, "id long, size long, print binary, registers binary")


def samples(texts: DataFrame, words: int) -> DataFrame:
    """(id, text) to (id, sample, deeper): the sample of each shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0), batch.column(1).to_pylist()
            for part in slices(np.array([len(t or "") for t in found]), 1_500_000):
                values, counts = shingle_hashes(found[part], words)
                sample, deeper = _samples([np.unique(x) for x in np.split(values, np.cumsum(counts)[:-1])])
                yield pa.RecordBatch.from_arrays([ids.slice(part.start, part.stop - part.start), pa.array(sample, pa.binary()), pa.array(deeper)],
                                                 ["id", "sample", "deeper"])

    return map_texts(texts.select("id", "text"), run, "id long, sample binary, deeper long")


def likeliest_similarity(more: np.ndarray, less: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sets of sizes ``a`` and ``b``, of whose registers
    ``more`` are larger and ``less`` are smaller in the first sketch than in the second."""
    u = a / (a + b)
    v, equal = 1 - u, REGISTERS - more - less
    level = lambda x: -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = np.maximum(level(u - v * j), 1e-12), np.maximum(level(v - u * j), 1e-12)
        return more * np.log(p) + less * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-12))

    for _ in range(14):
        one, two = low + (high - low) / 3, high - (high - low) / 3
        up = likelihood(one) < likelihood(two)
        low, high = np.where(up, one, low), np.where(up, high, two)
    return (low + high) / 2


def _estimates(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return likeliest_similarity((left > right).sum(axis=1), (left < right).sum(axis=1), a, b)


def _floor(percent: int) -> float:
    share = percent / 100
    return share - SLACK * (share * (1 - share) / REGISTERS) ** 0.5


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(-1, REGISTERS)


def _hub_estimates(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add to pairs (a, b) the estimated similarity; drop those clearly below the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            if x.num_rows:
                guess = _estimates(_sketch_matrix(x["ra"]), _sketch_matrix(x["rb"]), x["na"].to_numpy(), x["nb"].to_numpy())
                out = pa.RecordBatch.from_arrays([x["a"], x["b"], pa.array(guess)], ["a", "b", "guess"])
                yield out.filter(pa.array(guess >= _floor(percent)))

    one = sets.select(F.col("id").alias("a"), F.col("size").alias("na"), F.col("registers").alias("ra"))
    two = sets.select(F.col("id").alias("b"), F.col("size").alias("nb"), F.col("registers").alias("rb"))
    return pairs.join(one, "a").join(two, "b").mapInArrow(run, "a long, b long, guess double")


def _cross_pairs(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int, best_only: bool) -> DataFrame:
    """Candidate pairs (a, b) from one bucket whose texts are not yet in one component.

    In each bucket the rows outside its smallest component are probes; all rows are anchors. Both
    are cut into cells of about CELL rows, so no bucket has to fit into one task.
    """
    placed = members.join(roots, members.id == roots.node, "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    per = placed.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    open_ = per.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1")
    rows = placed.join(open_.select("bucket", "n", "main"), "bucket").join(sets.select("id", "size", "registers", "sample", "deeper"), "id")
    rows = rows.withColumn("across", F.ceil(F.col("n") / CELL).cast("int")).withColumn("down", F.ceil((F.col("n") - F.col("main.n")) / CELL).cast("int"))
    spot = F.xxhash64("id")
    anchor = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda i: F.struct(i.alias("i"), F.pmod(spot, "across").cast("int").alias("j"), F.lit(False).alias("probe")))
    probe = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda j: F.struct(F.pmod(spot, "down").cast("int").alias("i"), j.alias("j"), F.lit(True).alias("probe")))
    cells = rows.withColumn("cell", F.explode(F.when(F.col("root") == F.col("main.root"), anchor).otherwise(F.concat(anchor, probe))))
    cells = cells.select(F.xxhash64("bucket", "cell.i", "cell.j").alias("cell"), "cell.probe", "id", "root", "size", "deeper", "registers", "sample")
    floor, share = _floor(percent), percent / 100

    def compare(cell, probe, ids, root, size, deeper, sketch, sample) -> Iterator[pa.RecordBatch]:  # rows of whole cells, in order
        first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        length = np.diff(np.r_[first, len(cell)])
        group = np.repeat(np.arange(len(first)), length)
        probes = np.flatnonzero(probe)
        level, sampled = _level(size), np.array([len(x) // 4 for x in sample])
        for part in slices(length[group[probes]], 200_000):
            p = probes[part]
            n = length[group[p]]
            left, right = np.repeat(p, n), np.repeat(first[group[p]], n) + within(n)
            small, large = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
            keep = ~probe[right] & (root[left] != root[right]) & (100 * small >= percent * large)
            left, right = left[keep], right[keep]
            if not len(left):
                continue
            guess = _estimates(sketch[left], sketch[right], size[left], size[right])
            left, right = left[guess >= floor], right[guess >= floor]
            if not len(left):
                continue
            ends = np.flatnonzero(np.diff(group[left])) + 1  # pairs of one cell share many hashes
            both = np.concatenate([_common(sample, a, b) for a, b in zip(np.split(left, ends), np.split(right, ends), strict=True)])
            depth = np.maximum(level[left], level[right])
            united = sum(np.where(level[x] < depth, deeper[x], sampled[x]) for x in (left, right)) - both
            guess = both / np.maximum(united, 1)
            error = np.where(depth > 0, SLACK * (share * (1 - share) / np.maximum(united, 1)) ** 0.5, 0.01)  # a few hashes may be equal by chance
            keep = guess >= share - error
            left, right, guess = left[keep], right[keep], guess[keep]
            if best_only and len(left):
                order = np.lexsort((-guess, left))
                order = order[np.r_[True, left[order][1:] != left[order][:-1]]]
                left, right = left[order], right[order]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(ids[left], ids[right])), pa.array(np.minimum(ids[left], ids[right]))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        last = None

        def flush() -> Iterator[pa.RecordBatch]:
            x = pa.Table.from_batches(kept).combine_chunks()
            cols = [x[c].to_numpy() for c in ("cell", "probe", "id", "root", "size", "deeper")]
            yield from compare(*cols, _sketch_matrix(x["registers"]), x["sample"].to_pylist())

        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch["cell"].to_numpy()
            cut = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
            if kept and cell[0] != last:
                yield from flush()
                kept = []
            if cut:
                kept.append(batch.slice(0, cut))
                yield from flush()
                kept = []
            kept.append(batch.slice(cut))
            last = cell[-1]
        if kept:
            yield from flush()

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            a, b = x["a"].to_pylist(), x["b"].to_pylist()
            each = dict(zip(a + b, x["ta"].to_pylist() + x["tb"].to_pylist(), strict=True))
            values, counts = shingle_hashes(list(each.values()), words)
            sets = dict(zip(each, map(np.unique, np.split(values, np.cumsum(counts)[:-1])), strict=True))
            ok = []
            for i, j in zip(a, b, strict=True):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                ok.append(100 * both >= percent * (len(sets[i]) + len(sets[j]) - both))
            yield x.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    one, two = texts.toDF("a", "ta"), texts.toDF("b", "tb")
    both = pairs.select("a", "b").join(one, "a").join(two, "b").select("a", "b", "ta", "tb")
    return map_texts(both, run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by near-equal shingle sets.

    Two texts are linked if 100 * common >= ``percent`` * united shingles of ``words`` words. Returns
    a row for each input row: id, ``size`` (distinct shingles) and ``component`` (the smallest id
    reachable over links). Texts without words link with nothing and are their own component. Rows
    that repeat an id are one node. A null id gets the component of equal texts, or null.

    Equal sets are collapsed first. Each bucket then links its rows to the row that shares the most
    buckets. Rows left in other components are compared with the rest of their buckets: their likeliest
    partner outside their own component, for as long as that joins components (each time at least halving
    those that can be joined so), then all partners that the sketches don't rule out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    drawn = materialize(sketches(rows, words), "sketches")
    sets = materialize(drawn.where("size > 0 and id is not null").groupBy("print").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "registers")]), "sets")
    bands = [F.xxhash64(F.lit(i), F.substring("registers", 2 * ROWS * i + 1, 2 * ROWS)) for i in range(BANDS)]
    buckets = sets.select("id", F.explode(F.array(*bands)).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(buckets.join(shared, "bucket"), "buckets")
    weight = members.groupBy("id").agg(F.sum("n").alias("weight"))
    texts = materialize(rows.join(weight.select("id"), "id", "left_semi").dropDuplicates(["id"]), "texts")
    sampled = materialize(sets.select("id", "size", "registers").join(samples(texts, words), "id"), "samples")

    hubs = members.join(weight, "id").groupBy("bucket").agg(F.max(F.struct("weight", -F.col("id"))).alias("top"))
    pairs = members.join(hubs.select("bucket", (-F.col("top.col2")).alias("hub")), "bucket").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    best = _hub_estimates(pairs, sets, percent).groupBy("a").agg(F.max_by("b", "guess").alias("b"))
    roots = connected_components(materialize(_confirmed(best, texts, words, percent), "confirmed"))
    best_only = True
    while True:
        more = materialize(_confirmed(_cross_pairs(members, roots, sampled, percent, best_only), texts, words, percent), "confirmed")
        found_some = not more.isEmpty()
        if found_some:
            roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
        if not best_only:
            break
        best_only = found_some
    found = sets.join(roots, sets.id == roots.node, "left").select("print", F.coalesce("root", "id").alias("component"))
    return drawn.join(found, "print", "left").select("id", "size", F.coalesce("component", "id").alias("component"))
