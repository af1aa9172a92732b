"""Global ordering without single-partition windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.session import materialize


def global_position(df: DataFrame, order: Sequence[Column], name: str = "k", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total order, computed in parallel.

    Rows are range-partitioned on the order keys, sorted inside each partition, and written once
    with an id that holds the partition and the row's place in it. Places and partition sizes both
    come from that stored copy: planned twice, the range partitioning may draw different bounds.
    A row's position is the row count of earlier partitions (a small per-partition table,
    broadcast) plus its place. The order must be total (unique keys) for the result to be
    deterministic.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    # the upper bits of the id number the partition, the lower 33 the row
    local = (materialize(ranged, "positions").withColumn("_part", F.shiftright("_id", 33))
             .withColumn("_local", F.col("_id") - F.shiftleft("_part", 33) + 1))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_id", "_part", "_local", "_offset"))
