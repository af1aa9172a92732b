"""The corpus jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm.decontamination import contained_items
from shopwright.llm.domain_scores import cross_entropy_difference
from shopwright.llm.importance import importance_sample
from shopwright.llm.line_runs import drop_repeated_runs
from shopwright.llm.near_duplicates import near_duplicates
from shopwright.llm.neighbours import nearest_neighbours
from shopwright.llm.packing import pack
from shopwright.llm.private_data import PATTERNS, private_spans, span_list
from shopwright.llm.token_counts import count_tokens
from shopwright.llm.toxicity import held_out, toxicity_scores
from shopwright.llm.warc import archive_pages, read_records


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    found = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in a document with at least 80 % of their five-word shingles."""
    found = contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "containment")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learnt from the labelled ones outside the held-out fifth."""
    found = toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"), keep=["doc_id"])
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of each document under links of 80 % common word pairs; the smallest id is kept."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without later copies of line runs of 50 words or more."""
    found = drop_repeated_runs(spark.read.parquet(f"{folder}/documents.parquet"), count_col="dropped_lines")
    return found.select("doc_id", "text", "dropped_lines")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of emails, IP addresses, card and phone numbers in each document, and all spans with secrets."""
    found = private_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    counts = [(F.size("base") - F.size(F.array_remove("base.kind", kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.concat("base", "added")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of each hundredth vector, among all others."""
    found = nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How close each document is to those labelled as good: loss for each word, less that of all documents."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    few = good.count() <= 1_000_000  # some 20 MB of ids; beyond that the texts are shuffled to the labels
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").join(F.broadcast(good) if few else good, "doc_id", "left")
    return cross_entropy_difference(docs, F.col("good")).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, equal ones once, and read each record back: its size, digest, type and what it refers to."""
    index = archive_pages(spark.read.parquet(f"{folder}/pages.parquet"))
    return read_records(index, payloads=False).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each document towards the benchmark texts, and the twentieth of the longer ones drawn by it."""
    found = importance_sample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
