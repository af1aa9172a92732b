"""Reading raw marketplace tables, with their file position when order matters.

Several jobs number rows in file order (surrogate keys, "first row wins" dedup, previews).
Parquet exposes each row's index inside its file as ``_metadata.row_index``; a table made of
several files is ordered by file path, so a row's position is the number of rows in earlier
files plus its index in its own file. The per-file offsets are a table with one row per file,
so broadcasting it is bounded by the file count, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Raw source names, as found in a source folder (one Parquet file or folder each).
RAW_TABLES = (
    "shop_categories", "shop_states", "shop_gazetteer", "shop_geolocation", "shop_sellers",
    "shop_customers", "shop_products", "shop_orders", "shop_order_items", "shop_payments",
    "shop_reviews", "shop_closed_deals",
)
# Further tables of a source folder, which no warehouse table is built from.
SIDE_TABLES = ("shop_item_events", "shop_seller_archives")


def raw_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str, position: str | None = None) -> DataFrame:
    """Read raw table ``name`` from ``folder``; add its 0-based file position as ``position``."""
    df = spark.read.parquet(raw_path(folder, name))
    return with_position(df, position) if position else df


def with_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Add the 0-based row position in file order to a freshly scanned Parquet DataFrame."""
    cols = [F.col(c) for c in df.columns]
    if len(df.inputFiles()) <= 1:
        return df.select(*cols, F.col("_metadata.row_index").cast("long").alias(name))
    scanned = df.select(*cols, F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    per_file = scanned.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (scanned.join(F.broadcast(offsets), "_file")
            .select(*cols, (F.col("_offset") + F.col("_row")).cast("long").alias(name)))
