"""Token counts and packed sequences against the tokenizer itself. Vocabularies come from TOKENIZER_DIR."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from corpus_pipeline import pack_sequences
from shopwright.llm.packing import pack
from shopwright.llm.token_counts import count_tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabularies in TOKENIZER_DIR")


def texts():
    rng = random.Random(3)
    parts = ["the", "Élan", "naïve", "<|endoftext|>", "</s>", "x" * 90, "12345", "don't", "\n", "\t ", "  ", "漢字", "🙂", "é", "…", "a.b@c.de"]
    made = [" ".join(rng.choice(parts) for _ in range(n)) for n in (1, 5, 40, 300, 3000)]
    return [*made, "", None, " ", "\n\n", " lead", "trail ", "a" * 5000, made[4], *(f"line {i}" for i in range(40))]


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize(("chunk", "overlap"), [(32_768, 512), (400, 200), (100, 70)])
def test_counts_equal_those_of_whole_texts(spark, chunk, overlap):
    rows = list(enumerate(texts()))
    plain = tokenizer("word_bpe_49k.json")
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), chunk=chunk, overlap=overlap).collect()
    assert {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == {
        i: (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in rows}


def test_packed_ids_read_back(spark):
    rows, capacity = list(enumerate(texts())), 128
    found = pack(spark.createDataFrame(rows, "doc_id long, text string"), capacity=capacity, keep_ids=True).collect()
    plain, docs, sequences = tokenizer("byte_bpe_50k.json"), defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: (r["id"], r["piece"])):
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == len(docs[r["id"]]) and r["ids_crc32"] == zlib.crc32(r["ids"])
        docs[r["id"]] += ids
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert docs == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert len(sequences) <= -(-sum(map(len, docs.values())) // capacity) + 1


def test_packed_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(1, "a few words"), (2, "and some more of them")], "doc_id long, text string")
    found = pack_sequences(spark, docs, "").collect()
    assert {r["doc_id"] for r in found} == {1, 2}
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in found)
