"""Personal-data spans against a plain regular-expression search. All data here is made up for the test."""

import re

from pyspark.sql import functions as F

from shopwright.llm.private_data import private_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_search(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m.group())]


TEXTS = [
    None, "", "é😀 a.b@mail.example.com_c@d.example x@y@z.example", "@a.b a@b a@b. a@b.c.", "1.2.3.4.5.6.7.8 256.1.1.1 000255.0.0.00 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 0", "+1 (499) 555-6503. +12 +1234567 +1 2345678 (", "7" * 30_000, "1 " * 20_000 + "x",
    "a" * 50_000 + " " + "a." * 20_000 + "@b.example", "😀" * 100 + "+49 30 1234567" + "\n10.0.0.1\n",
]


def test_fixed_kinds_match_a_plain_search(spark, sf001):
    made = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs = made.unionByName(spark.read.parquet(f"{sf001}/documents.parquet").select((F.col("doc_id") + 1000).alias("doc_id"), "text"))
    for row in private_spans(docs).collect():
        assert [tuple(s) for s in row["base"]] == plain_search(row["text"]), (row["doc_id"], (row["text"] or "")[:80])


def test_secrets_are_added_and_long_words_are_not(spark):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    rows = [(i, f'some words token = "{key[i % 20:]}{key[:i % 20]}" and internationalizations follow here') for i in range(60)]
    for row in private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert [row["text"][s["start"]:s["end"]] for s in row["added"]] == [row["text"].split('"')[1]]


def test_empty_table(spark):
    assert private_spans(spark.createDataFrame([], "doc_id long, text string, base_note string")).count() == 0
