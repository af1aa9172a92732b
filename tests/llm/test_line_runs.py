"""Deleting later copies of line runs, on small texts with known answers."""

from shopwright.llm.line_runs import drop_repeated_runs

RUN = "\n".join(" ".join(f"p{i}w{j}" for j in range(20)) for i in range(3))  # 60 words in 3 lines
SHORT = " ".join(f"s{j}" for j in range(49))


def test_later_copies_go_and_the_rest_stays(spark):
    rows = [(1, f"first\n{RUN}\n{SHORT}", "a"), (2, f"second\n{RUN}\nend", "b"), (3, RUN, None), (4, f"{SHORT}\nfourth", "d"), (5, None, "e"),
            (6, "", "f"), (None, RUN, "g"), (7, f"x\n{RUN}\ny\n{RUN}", "h"), (8, RUN.rsplit("\n", 1)[0], "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    found = {r["lines"]: (r["doc_id"], r["text"], r["n"]) for r in drop_repeated_runs(docs, count_col="n").collect()}
    assert found == {
        "a": (1, rows[0][1], 0), "b": (2, "second\nend", 3), None: (3, "", 3), "d": (4, rows[3][1], 0), "e": (5, None, 0),
        "f": (6, "", 0), "g": (None, RUN, 0), "h": (7, "x\ny", 6), "i": (8, rows[8][1], 0)}


def test_empty_table(spark):
    assert drop_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
