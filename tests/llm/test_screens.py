"""Benchmark leaks and toxicity scores on small texts."""

import random

from pyspark.sql import functions as F

from shopwright.llm.decontamination import contained_items
from shopwright.llm.toxicity import held_out, toxicity_scores


def test_items_are_found_inside_long_documents(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(n) for n in (6, 9, 14, 30, 70, 150)]
    docs = {i: words(3000) for i in range(12)}
    docs |= {100 + k: docs[k][:700] + item + docs[k][700:] for k, item in enumerate(items)}
    docs |= {200 + k: docs[k][:33] + item[: len(item) // 2] + docs[k][33:] for k, item in enumerate(items)}
    rows = [(i, " ".join(w)) for i, w in docs.items()] + [(300, None), (301, ""), (302, "two words"), (None, " ".join(items[0])), (100, " ".join(docs[100]))]
    asked = [(k, " ".join(w)) for k, w in enumerate(items)] + [(90, None), (91, ""), (92, "Two words"), (93, "three other words")]
    found = contained_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(asked, "item_id long, text string"))
    assert sorted((r["doc"], r["item"], r["containment"]) for r in found.collect()) == [*((100 + k, k, 1.0) for k in range(len(items))), (302, 92, 1.0)]


def test_scattered_and_one_shingle_items(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items, filler = {k: words(70 if k == 0 else 5) for k in range(60)}, words(9000)
    split = filler[:500] + items[0][:35] + filler[500:4000] + items[0][35:] + filler[4000:]
    docs = [(0, " ".join(split)), *((k, " ".join(filler[k * 50:k * 50 + 900] + items[k] + filler[:300])) for k in range(1, 60))]
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string"))
    shares = {(r["doc"], r["item"]): r["containment"] for r in found.collect()}
    assert shares == {(0, 0): 62 / 66, **{(k, k): 1.0 for k in range(1, 60)}}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(9)
    rows = []
    for i in range(1500):  # made-up words stand for insults
        text = [f"w{rng.randrange(300)}" for _ in range(30)]
        if i % 4 == 0:
            text[rng.randrange(30)] = rng.choice(["grobble", "snarfing", "vexwit"])
        rows.append((i, " ".join(text).replace("0", "a").replace("1", "b"), int(i % 4 == 0)))
    frame = spark.createDataFrame([*rows, (9000, None, None), (9001, "", None)], "doc_id long, text string, toxic int")
    found = toxicity_scores(frame.drop("toxic"), frame.select("doc_id", "toxic")).select("doc_id", "score", held_out("doc_id").alias("held")).collect()
    assert len(found) == 1502 and all(0 <= r["score"] <= 1 for r in found)
    tested = [r for r in found if r["held"] and r["doc_id"] < 9000]
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in tested) >= 0.97 * len(tested)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert {r["score"] for r in toxicity_scores(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))).collect()} == {0.5}
