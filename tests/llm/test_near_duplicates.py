"""Near-duplicate components against a comparison of all pairs."""

import random

import pytest

from shopwright.llm import near_duplicates as module


def plain_components(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(len(w) - words + 1, 1))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("cell", [16, 2048])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(module, "CELL", cell)
    rng = random.Random(cell)
    texts = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (60, 60, 2500, 7)]
    for _ in range(110):  # copies of copies, so that a group has links just above and below the threshold
        copy = list(rng.choice(texts))
        for _ in range(max(len(copy) // 25, 1)):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(500)}"
        texts.append(copy)
    rows = [(i + 10, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "one two"), (7, rows[0][1])]
    found = module.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert {r["id"]: (r["size"], r["component"]) for r in found.collect()} == plain_components(rows, 2, 80)


def test_empty_table(spark):
    assert module.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
