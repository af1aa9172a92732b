"""Turn a raw document table into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all documents that the one before kept; ``docs`` is
read from Parquet files and ``folder`` holds the tables of labels and of benchmark items. All stages but
the last return the columns of the document table.

Each row is a document of its own, also where ids are null or repeated: its place in the files tells it
apart, so no stage stores the texts again to number them. A row loaded twice is packed once, as the
near-duplicate stage keeps one of the two. Null and empty texts pass all filters and are
packed as an end token alone. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm.decontamination import contained_items
from shopwright.llm.line_runs import drop_repeated_runs
from shopwright.llm.near_duplicates import near_duplicates
from shopwright.llm.packing import pack
from shopwright.llm.toxicity import toxicity_scores
from shopwright.session import materialize
from shopwright.sources.raw import with_position

ROW = "_row_number"  # columns that stages add for their own use
SCORE = "_toxic_score"
DROPPED = "_dropped_lines"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are likelier clean than toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity_scores(docs, labels, score_col=SCORE).where(F.col(SCORE) < 0.5).drop(SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of long line runs; documents of which nothing is left go."""
    found = drop_repeated_runs(with_position(docs, ROW), id_col=ROW, count_col=DROPPED).where((F.col(DROPPED) == 0) | (F.col("text") != ""))
    changed = F.when(F.col(DROPPED) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    rows = with_position(docs, ROW)
    copies = near_duplicates(rows, id_col=ROW).where("id <> component").select(F.col("id").alias(ROW))
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = with_position(docs, ROW)
    leaks = contained_items(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=ROW)
    return rows.join(leaks.select(F.col("doc").alias(ROW)), ROW, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048 tokens; each piece holds its tokens."""
    return pack(docs, keep_ids=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the document table in ``folder``; each stage's result is written once."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "stage")
    return docs
