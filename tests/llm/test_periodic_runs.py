"""Periodic runs against a version that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from shopwright.llm.periodic_runs import CommonPrefixes, periodic_runs, run_digests


def _plain(text, shortest=12):
    """Runs as (start, length, period), and the text that keeps the first period of each."""
    words = (text or "").encode().split()
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(shortest, 2 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    runs = sorted((s, e - s, p) for (s, e), p in found.items())
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def _texts():
    """Made-up texts of few words, with repeated stretches, nested ones, and white space of all kinds."""
    pick = random.Random(3)
    out = [None, "", " \t\n", "a", "a " * 11, "a " * 12, "a b " * 6, "a b c " * 4 + "a", "x " + "a b a b c " * 9 + "a b", "A a " * 9,
           " x " * 12, "a\x0bb\x0ca\rb\n" * 5, "q " * 3000]
    for _ in range(150):
        words = []
        while len(words) < pick.randrange(5, 200):
            unit = [pick.choice("abcd") for _ in range(pick.choice([1, 2, 3, 5, 8, 30]))]
            words += unit * pick.choice([1, 1, 2, 3, 9]) + unit[: pick.randrange(len(unit) + 1)]
        out.append(" ".join(words))
    return out


def test_common_prefixes_of_all_places():
    pick = np.random.default_rng(2)
    words = np.append(np.tile(pick.integers(0, 2, 40), 4), 9)
    common = CommonPrefixes(words)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(160), np.arange(160)))
    a, b = a[a != b], b[a != b]
    for i, j, got in zip(a, b, common(a, b)):
        n = 0
        while max(i, j) + n < 161 and words[i + n] == words[j + n]:
            n += 1
        assert got == n


def test_runs_equal_the_plain_version(spark):
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int").repartition(3)
    found = {r["id"]: r for r in periodic_runs(docs).collect()}
    digests = {r["id"]: r for r in run_digests(periodic_runs(docs)).collect()}
    for i, text in rows:
        runs, left = _plain(text)
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        assert found[i]["collapsed"] == left
        got = digests[i]
        longest = min(((-n, s, p) for s, n, p in runs), default=None)
        want = (None,) * 4 if longest is None else (longest[1], -longest[0], longest[2], -longest[0] * 1000 // longest[2])
        assert (got["start"], got["length"], got["period"], got["exponent_milli"]) == want
        assert got["n_runs"] == len(runs)
        assert got["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert got["collapsed_sha256"] == hashlib.sha256(left.encode()).hexdigest()


def test_empty_table_and_repeated_ids(spark):
    kind = "doc_id string, text string"
    assert run_digests(periodic_runs(spark.createDataFrame([], kind))).count() == 0
    rows = spark.createDataFrame([(None, "a " * 20), ("x", "a " * 20), ("x", "b")], kind)
    assert sorted(r["n_runs"] for r in run_digests(periodic_runs(rows)).collect()) == [0, 1, 1]
