"""All stages of the corpus pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline
from shopwright.session import work_dir

TOXIC = ["grobble", "snarfing", "vexwit"]  # made-up words stand for insults


def _write(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_what_it_should(spark, scratch):
    rng = random.Random(4)
    words = lambda n: [f"{rng.choice('abcdefghij')}{rng.choice('klmnopqrst')}{rng.randrange(40)}" for _ in range(n)]
    texts = {}
    for i in range(1200):
        texts[i] = words(30)
        if i % 4 == 0:
            texts[i][rng.randrange(30)] = rng.choice(TOXIC)
    labels = [(i, int(i % 4 == 0)) for i in texts]
    item, passage = words(40), " ".join(words(60))
    long = words(200)
    rows = [(i, " ".join(w)) for i, w in texts.items()]
    rows += [(2001, " ".join(long)), (2002, " ".join([*long[:-1], "other"])), (None, " ".join([*long[:-2], "an", "end"])),  # near copies
             (2003, " ".join(words(50) + item + words(50))), (None, " ".join(words(20) + item)),  # hold the benchmark item
             (2004, f"opening {' '.join(words(9))}\n{passage}"), (2005, f"another {' '.join(words(9))}\n{passage}"),  # share a passage
             (2006, "loaded twice " + " ".join(words(20))), (2007, None), (2008, ""), (None, "no id " + " ".join(words(20)))]
    rows.append(next(r for r in rows if r[0] == 2006))
    _write(spark, scratch, [(i, t, "en", len(t or "")) for i, t in rows], labels, [(1, " ".join(item)), (2, None)])

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage{k}")
        docs = spark.read.parquet(f"{scratch}/stage{k}")
        assert docs.columns == ["doc_id", "text", "lang", "n_chars"]
        left[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
        assert all(r["n_chars"] == len(r["text"] or "") for r in docs.collect())
    clean = [r for r in rows if r[0] is None or r[0] > 2000 or r[0] % 4]
    assert len(set(clean) & set(left["toxicity"])) >= 0.98 * len(set(clean))
    assert sum(r[0] is not None and r[0] < 2000 and r[0] % 4 == 0 for r in left["toxicity"]) <= 15
    assert sum(passage in (t or "") for _, t in left["line dedup"]) == 1
    assert sum(i in (2004, 2005) for i, _ in left["line dedup"]) == 2
    last = left["near-duplicates"]
    assert sum((t or "").startswith(" ".join(long[:50])) for _, t in last) == 1
    assert [i for i, _ in last].count(2006) == 1
    assert sum(" ".join(item) in (t or "") for _, t in last) == 2
    final = left["decontamination"]
    assert sorted(map(str, set(last) - set(final))) == sorted(str(r) for r in last if " ".join(item) in (r[1] or ""))
    assert {2007, 2008} <= {i for i, _ in final} and any((t or "").startswith("no id") for _, t in final)

    packed = corpus_pipeline.pack_sequences(spark, docs, scratch).collect()
    assert sorted(str(r["doc_id"]) for r in packed if r["piece"] == 0) == sorted(str(i) for i, _ in final)
    assert all(len(r["ids"]) == 4 * r["length"] for r in packed)


def test_stages_store_no_copy_of_the_texts(spark, scratch):
    rng = random.Random(5)
    texts = [" ".join(f"{rng.randrange(16**8):08x}" for _ in range(1000)) for _ in range(200)]
    _write(spark, scratch, [(i, t, "en", len(t)) for i, t in enumerate(texts)], [], [(1, "an item that no document holds")])
    docs, folder = spark.read.parquet(f"{scratch}/documents.parquet"), Path(work_dir(spark).removeprefix("file:"))
    stored = lambda at: sum(p.stat().st_size for p in at.rglob("*.parquet"))
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[1:4]):
        before = stored(folder)
        stage(spark, docs, scratch).write.parquet(f"{scratch}/kept{k}")
        assert spark.read.parquet(f"{scratch}/kept{k}").count() == len(texts)
        assert stored(folder) - before < stored(Path(scratch, "documents.parquet")) / 4, name


def test_empty_tables(spark, scratch):
    _write(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
