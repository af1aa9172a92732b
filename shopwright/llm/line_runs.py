"""Repeated runs of lines, found over suffix classes by prefix doubling, with DataFrame functions only.

The suffixes of all documents' line sequences are classed by their first 1, 2, 4, ... lines: the class
of 2n lines is the pair of the classes of n lines at a position and n lines further on. Suffixes in
one class share a prefix of that length, so each class is an interval of the suffix array whose common
prefix is at least as long. Only equality matters here, so a class is named by a hash instead of a
rank, and no global sort is needed. Suffixes whose class has one member can't match any longer prefix
and leave the search; what stays is as large as the repeated part of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.session import materialize


def _name(*parts: Column) -> Column:
    """A 128-bit name of a sequence of names."""
    return F.unhex(F.md5(F.concat(*parts)))


def suffix_classes(lines: DataFrame) -> list[DataFrame]:
    """Classes of repeated prefixes of 1, 2, 4, ... lines: a table (doc, pos, name) for each length.

    ``lines`` has doc, pos and name, the name of a line's text.
    """
    levels: list[DataFrame] = []
    found = lines
    while True:
        often = found.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
        found = materialize(found.join(often, "name").select("doc", "pos", "name"), "suffixes")
        if found.isEmpty():
            return levels
        levels.append(found)
        half = 2 ** (len(levels) - 1)
        after = found.select("doc", (F.col("pos") - half).alias("pos"), F.col("name").alias("next"))
        found = found.join(after, ["doc", "pos"]).select("doc", "pos", _name(F.col("name"), F.col("next")).alias("name"))


def longest_earlier_matches(levels: list[DataFrame]) -> DataFrame:
    """(doc, pos, lines): how many lines from a position on also stand, in this order, at an earlier one.

    This walks down the tree of common-prefix intervals. All suffixes begin in one interval of prefix
    length 0. From the largest power of two downwards, members that share the next lines form an
    inner interval. The earliest of them also stays outside, where it stands for the whole inner
    interval, and takes no longer match for itself; so each inner interval adds one row.
    """
    state = levels[0].select("doc", "pos", F.lit(0).alias("lines"), F.unhex(F.lit("")).alias("shared"), F.lit(True).alias("own"))
    for k in reversed(range(len(levels))):
        part = levels[k].select("doc", F.col("pos").alias("at"), "name")
        tried = (state.withColumn("at", F.col("pos") + F.col("lines")).join(part, ["doc", "at"], "left")
                 .withColumn("longer", F.when(F.col("name").isNotNull(), _name(F.col("shared"), F.col("name")))))
        inner = (tried.where("longer is not null").groupBy("longer")
                 .agg(F.min(F.struct("doc", "pos")).alias("first"), F.count("*").alias("n")).where("n > 1").select("longer", "first"))
        row = lambda inside, own: F.struct((F.col("lines") + 2**k if inside else F.col("lines")).alias("lines"), F.col("longer" if inside else "shared").alias("shared"), own.alias("own"))
        own = F.col("own")
        to = (F.when(F.col("first").isNull(), F.array(row(False, own)))
              .when(F.col("first") == F.struct("doc", "pos"), F.array(row(False, own), row(True, F.lit(False))))
              .otherwise(F.array(row(True, own))))
        # rows that share no more lines match nothing: a short key from their place deals them over all tasks
        dealt = tried.withColumn("longer", F.coalesce("longer", F.unhex(F.hex(F.xxhash64("doc", "pos")))))
        state = materialize(dealt.join(inner, "longer", "left").select("doc", "pos", F.explode(to).alias("to")).select("doc", "pos", "to.*"), "matches")
    return state.where("own and lines > 0").select("doc", "pos", "lines")


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, count_col: str | None = None) -> DataFrame:
    """Delete later copies of line runs that hold at least ``min_words`` words together.

    A run is a maximal sequence of whole lines that also stands earlier, in the order of ``id_col``
    and line number. Its first copy stays. Returns the rows and columns of ``docs`` with shortened
    texts; a text that is one large copy becomes empty. ``count_col`` adds a column with the number
    of deleted lines. Null texts stay null and rows with a null id are left as they are. Rows that
    repeat an id are told apart by their text; equal rows count as one document.
    """
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("doc")
    rows = docs.select(F.struct("*").alias("row"), doc, F.split(text_col, "\n").alias("lines"))
    lines = rows.where("doc.id is not null").select("doc", F.posexplode("lines").alias("pos", "line"))
    levels = suffix_classes(lines.select("doc", "pos", F.unhex(F.md5("line")).alias("name")).distinct())
    runs = longest_earlier_matches(levels) if levels else lines.select("doc", "pos", F.lit(0).alias("lines")).where("false")
    # a run whose predecessor is one line longer is only the rest of that one
    before = runs.select("doc", (F.col("pos") + 1).alias("pos"), (F.col("lines") - 1).alias("lines"))
    whole = runs.join(before, ["doc", "pos", "lines"], "left_anti")
    per_doc = whole.groupBy("doc").agg(F.collect_list(F.struct("pos", "lines")).alias("runs"))
    word_count = r"size(filter(split(array_join(slice(lines, r.pos + 1, r.lines), ' '), '\\s+'), w -> w <> ''))"
    long_runs = F.expr(f"filter(runs, r -> {word_count} >= {int(min_words)})")
    kept = F.expr("filter(lines, (x, i) -> not exists(runs, r -> i >= r.pos and i < r.pos + r.lines))")
    out = rows.join(per_doc, "doc", "left").withColumn("runs", long_runs).withColumn("kept", F.when(F.size("runs") > 0, kept))
    text = F.when(F.col("kept").isNull(), F.col("row")[text_col]).otherwise(F.array_join("kept", "\n"))
    count = F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept"))
    return out.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns], *([count.alias(count_col)] if count_col else []))
