"""Dimension rows as they stood on earlier load dates, from dated archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import date_stamp
from shopwright.sources.raw import read_raw


def as_of_load_dates(archives: DataFrame, key: str, stamp: str = "load_stamp") -> DataFrame:
    """The row in force for each key on every load date since its first archive.

    ``archives`` holds batches marked with their load day (see ``date_stamp``); rows whose mark is no such date
    are left out. A key's row stays in force until an archive has a newer one, which replaces it whole. Repeated
    rows count once; of different rows for one key and day the smallest is taken. Returns load_date, the archive's
    columns and archived_on.

    Each row first learns on which day the next one replaces it, and is then laid out over the load dates in
    between. A key has at most one row per day there, so no task holds a product of keys and dates.
    """
    day = F.try_to_timestamp(stamp, F.lit("d_M_yyyy")).cast("date")
    rows = archives.withColumn("archived_on", day).where(date_stamp("archived_on") == F.col(stamp)).drop(stamp)
    values = [c for c in rows.columns if c not in (key, "archived_on")]
    once = rows.groupBy(key, "archived_on").agg(F.min(F.struct(*values)).alias("_row"))
    until = F.lead("archived_on").over(Window.partitionBy(key).orderBy("archived_on"))
    dates = rows.agg(F.sort_array(F.collect_set("archived_on")).alias("_dates"))  # one row; at most a date per day
    spans = once.withColumn("_until", until).crossJoin(F.broadcast(dates))
    inside = F.filter("_dates", lambda d: (d >= F.col("archived_on")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return spans.select(F.explode(inside).alias("load_date"), key, "_row.*", "archived_on")


def seller_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's dimension row on every load date, from the sellers' dated archives."""
    return as_of_load_dates(read_raw(spark, folder, "shop_seller_archives"), "seller_id")
