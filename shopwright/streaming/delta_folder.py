"""A drop folder of delta batches, routed by name to the warehouse merges.

Batches arrive as comma-separated files with a header: ``customer.csv``, ``data_order.csv`` and
``data_review.csv``. A large batch can be a folder of that name, holding part files. Each delivery has a folder
of its own, such as ``2024-01-15/customer.csv``, since a file is known by its path and never read twice; one
delivery may lie in the drop folder itself.

A file stream tells which files are new. Their deliveries are merged in the order of their names, each as
customers, then orders (which may add key-only customers), then reviews (screened against the orders loaded so
far). Merges only insert unseen keys, so a micro-batch that runs again after a stop adds nothing twice, and
replaces only its own archives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopwright.operators.ranking import global_position
from shopwright.plans.warehouse import merge_customers, merge_orders, merge_reviews
from shopwright.sources.files import csv_records, current_path

ROUTED_TABLES = ("customer", "data_order", "data_review")
FILES = "path string, modificationTime timestamp, length long, content binary"


def routed(drop: str, paths: Iterable[str]) -> list[tuple[str, str, str]]:
    """(delivery, table, path) of the batches that hold these files, in loading order.

    Only a whole name routes a file, and only in the drop folder or one folder below.
    """
    plain = lambda path: re.sub("^file:/*", "/", path).rstrip("/")
    name = re.compile(f"/(?:([^/]+)/)?({'|'.join(ROUTED_TABLES)})[.]csv")
    found = {m.groups() for m in (name.fullmatch(plain(p).removeprefix(plain(drop))) for p in paths) if m}
    batches = [(delivery or "", table, "/".join(filter(None, (drop.rstrip("/"), delivery, f"{table}.csv")))) for delivery, table in found]
    return sorted(batches, key=lambda b: (b[0], ROUTED_TABLES.index(b[1])))


def read_batch(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The sound records of a batch, with ``_file``, and fields of text kept as they are."""
    return csv_records(spark, path, schema, multiline=True).where("_record is null").drop("_record")


def _in_file_order(batch: DataFrame) -> DataFrame:
    """Number a micro-batch's rows 0, 1, ... by file and line as ``position``.

    Files with line breaks in fields are never split, so ids that grow within a task follow the lines.
    """
    numbered = batch.withColumn("_row", F.monotonically_increasing_id())
    ordered = global_position(numbered, [F.col("_file").asc(), F.col("_row").asc()], "_k")
    return ordered.withColumn("position", F.col("_k") - 1).drop("_k", "_file", "_row")


def process_drop_folder(spark: SparkSession, drop: str, root: str, archive: str, checkpoints: str,
                        geo_dim: DataFrame, schemas: dict, run_date: str) -> DataFrame:
    """Merge every new routed batch of ``drop`` into the warehouse at ``root``; return table counts.

    ``schemas`` maps each routed table to the raw schema of its batches. The records of a delivery are archived
    in a folder of its name under ``archive``.
    """
    def merge(files: DataFrame, _batch_id: int) -> None:
        folders = files.select(F.regexp_replace("path", r"([.]csv)/[^/]+$", "$1").alias("path")).distinct()  # parts of a batch count once
        for delivery, table, path in routed(drop, [r["path"] for r in folders.collect()]):
            batch, kept = read_batch(spark, path, schemas[table]), f"{archive.rstrip('/')}/delivery={delivery}"
            if table == "customer":
                merge_customers(spark, root, batch.drop("_file"), geo_dim, run_date, kept)
            elif table == "data_order":
                merge_orders(spark, root, batch.drop("_file"), run_date, kept)
            else:
                known = spark.read.parquet(f"{root.rstrip('/')}/data_order").select("order_id")
                merge_reviews(spark, root, _in_file_order(batch), known, run_date, kept)

    new = spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", True).load(drop).select("path")
    (new.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoints.rstrip('/')}/files")
     .trigger(availableNow=True).start().awaitTermination())
    counts = [spark.read.parquet(current_path(spark, f"{root.rstrip('/')}/{t}")).agg(
        F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in ROUTED_TABLES]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
