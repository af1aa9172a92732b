"""Token counts of whole texts; huge ones are encoded in overlapping chunks that are spliced.

Chunks of one document are spread over tasks. Two neighbours are spliced at the first place in their
overlap where both begin a new pre-token. The pre-tokenizer reads from left to right, so from such a
place on it can only go on as it would in the whole text. A chunk is trusted up to a margin before
its end, where text that it doesn't hold could still matter. Documents in which two neighbours share
no such place are encoded again with chunks and overlaps eight times as wide.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.llm.tokens import PieceEncoder, load, text_slices
from shopwright.session import materialize

#: Characters of a chunk and of its overlap with the next one, and the untrusted end of a chunk.
CHUNK, OVERLAP, MARGIN = 32_768, 512, 64
#: Characters that a normalizer can join to the one before them; no splice is made in front of one.
WIDEN = 8


def chunk_summaries(long_texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """(id, text) to (id, chunk, last, tokens, head, tail): for each chunk its number of tokens and, at
    the places in its overlaps where a pre-token begins, the number of tokens before them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                starts = range(0, max(len(text) - overlap, 1), chunk)
                for k, at in enumerate(starts):
                    yield pa.RecordBatch.from_arrays([pa.array([row], pa.int64()), pa.array([k], pa.int32()), pa.array([k == len(starts) - 1]), pa.array([text[at : at + chunk + overlap]])], ["row", "chunk", "last", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer)
        for batch in batches:
            out = []
            for row, k, last, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = encoder.encode(text, add_special_tokens=False)
                offsets, word = found.offsets, np.array([-1 if w is None else w for w in found.word_ids], dtype=np.int64)
                begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else np.empty(0, np.int64)
                at = np.array([offsets[i][0] for i in begins], dtype=np.int64)
                head = {int(p): int(i) for p, i in zip(at, begins, strict=True) if 0 < p <= overlap - MARGIN} if k else {}
                tail = {int(p - chunk): int(i) for p, i in zip(at, begins, strict=True) if 0 < p - chunk <= overlap - MARGIN} if not last else {}
                out.append((row, k, last, len(found.ids), list(head.items()), list(tail.items())))
            if out:
                cols = list(zip(*out, strict=True))
                spots = pa.map_(pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, [pa.int64(), pa.int32(), pa.bool_(), pa.int64(), spots, spots], strict=True)], ["row", "chunk", "last", "tokens", "head", "tail"])

    parts = long_texts.mapInArrow(cut, "row long, chunk int, last boolean, text string").repartition("row", "chunk")
    return parts.mapInArrow(encode, "row long, chunk int, last boolean, tokens long, head map<long,long>, tail map<long,long>")


def spliced_counts(summaries: DataFrame) -> DataFrame:
    """(row, tokens): the tokens of each text, or null where two neighbours share no place to splice at."""
    order = Window.partitionBy("row").orderBy("chunk")
    common = F.array_min(F.array_intersect(F.map_keys("head"), F.map_keys("before")))
    parts = summaries.withColumn("before", F.lag("tail").over(order)).withColumn("at", common)
    parts = parts.withColumn("skipped", F.when(F.col("chunk") == 0, 0).otherwise(F.element_at("head", F.col("at"))))
    parts = parts.withColumn("next", F.lead("at").over(order))
    own = F.when(F.col("last"), F.col("tokens")).otherwise(F.element_at("tail", F.col("next"))) - F.col("skipped")
    return parts.groupBy("row").agg(F.when(F.count(own) == F.count("*"), F.sum(own)).alias("tokens"))


def count_tokens(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Return (id, n_bytes, n_tokens) for each row, without added special tokens.

    Null and empty texts have none. Rows that repeat an id each get their own count. The default
    tokenizer is word_bpe_49k.json in $TOKENIZER_DIR; others need a pre-tokenizer that always splits
    before a lone space between other characters.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(path)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                size = part.stop - part.start
                counts = encoder.encode(batch.column(1).slice(part.start, size))[1]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(part.start, size) for i in (0, 2)), pa.array(counts)], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = rows.where(F.length("text") <= chunk).mapInArrow(short, "id long, n_bytes long, n_tokens long")
    # equal texts are encoded once, under the hash of their content
    left = rows.where(F.length("text") > chunk).withColumn("row", F.xxhash64("text"))
    names = materialize(left.select("id", "n_bytes", "row"), "long")
    todo = left.select("row", "text")
    while not names.isEmpty():
        found = materialize(spliced_counts(chunk_summaries(todo.dropDuplicates(["row"]), path, chunk, overlap)), "spliced")
        counted = counted.unionByName(names.join(found.where("tokens is not null"), "row").select("id", "n_bytes", F.col("tokens").alias("n_tokens")))
        failed = found.where("tokens is null").select("row")
        names, chunk, overlap = materialize(names.join(failed, "row", "left_semi"), "long"), chunk * WIDEN, overlap * WIDEN
        todo = left.join(failed, "row", "left_semi").select("row", "text")
    return counted
