"""Exact statistics that scale with Spark.

Exact quantiles follow the linear interpolation rule (position q (n - 1) in sorted order).
They are computed from value counts: rows are first counted per distinct value with a partial
(map-side) aggregation, so a hot value collapses to one row per task before any shuffle. The
counts are dealt into ranges of values, and running sums over the ranges tell which of them hold
the wanted ranks. No task holds a whole column or group.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.session import materialize


def value_counts(df: DataFrame, value: str | Column, by: Sequence[str] = (), name: str = "v") -> DataFrame:
    """Rows per distinct non-null value (and group): columns ``*by``, ``name``, ``n``."""
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(*by, v.alias(name)).where(F.col(name).isNotNull())
            .groupBy(*by, name).agg(F.count(F.lit(1)).alias("n")))


def counts_by_range(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Store the value counts in ranges: columns ``*by``, v, n and ``range``, which numbers them in the order of (``*by``, v)."""
    counts = value_counts(df, value, by)
    return materialize(counts.repartitionByRange(*by, "v").withColumn("range", F.spark_partition_id()), "value-counts")


def quantiles_from_ranges(counts: DataFrame, qs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles per group from the counts of ``counts_by_range``.

    Returns ``*by`` plus one column ``q0, q1, ...`` per requested quantile and ``n``. Without groups
    there is always one row, with nulls if there are no values; a null group is a group of its own.
    """
    part = F.struct("range", *by).alias("part")  # structs also match where a group is null
    group = Window.partitionBy(*[F.col("part")[c] for c in by])
    earlier = group.orderBy("part.range").rowsBetween(Window.unboundedPreceding, -1)
    rows = counts.select(part, "v", "n")
    sums = (rows.groupBy("part").agg(F.sum("n").alias("rows"))  # at most a row for each range and group
            .select("part", "rows", F.sum("rows").over(group).alias("total"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))

    def rank(q: float, step: int) -> Column:
        return F.least(F.floor(F.lit(float(q)) * (F.col("total") - 1)) + step, F.col("total") - 1)

    def holds(k: Column, size: str) -> Column:
        return (k >= F.col("before")) & (k < F.col("before") + F.col(size))

    wanted = F.lit(False)
    for q in qs:
        wanted = wanted | holds(rank(q, 0), "rows") | holds(rank(q, 1), "rows")
    within = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.join(sums.where(wanted), "part").withColumn("before", F.col("before") + F.sum("n").over(within) - F.col("n"))
    ends = [F.max(F.when(holds(rank(q, step), "n"), F.col("v"))).cast("double").alias(f"v{i}_{step}") for i, q in enumerate(qs) for step in (0, 1)]
    picked = placed.select("*", *[F.col("part")[c].alias(c) for c in by]).groupBy(*by).agg(F.max("total").alias("n"), *ends)

    def between(i: int, q: float) -> Column:
        low, high, share = F.col(f"v{i}_0"), F.col(f"v{i}_1"), F.lit(float(q)) * (F.col("n") - 1)
        return F.when(low == high, low).otherwise((F.floor(share) + 1 - share) * low + (share - F.floor(share)) * high)

    return picked.select(*by, *[between(i, q).alias(f"q{i}") for i, q in enumerate(qs)], "n")


def exact_quantiles(df: DataFrame, value: str | Column, qs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles of ``value`` (nulls skipped), optionally per group."""
    return quantiles_from_ranges(counts_by_range(df, value, by), qs, by)


def box_stats(df: DataFrame, value: str, k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, fences, whiskers and outlier count of a column (nulls skipped).

    Columns: ``*by``, p25, p75, lower, upper, lower_whisker, upper_whisker, outliers, n.
    Whiskers are the extreme values inside the fences; outliers lie strictly outside.
    The value counts are stored once for the quartiles and the fences.
    """
    hist = counts_by_range(df, value, by)
    quart = quantiles_from_ranges(hist, [0.25, 0.75], by).select(
        *by, F.col("q0").alias("p25"), F.col("q1").alias("p75"), F.col("n").alias("_total"))
    fences = quart.select(*by, "p25", "p75", "_total",
                          (F.col("p25") - k * (F.col("p75") - F.col("p25"))).alias("lower"),
                          (F.col("p75") + k * (F.col("p75") - F.col("p25"))).alias("upper"))
    joined = hist.join(fences, list(by)) if by else hist.crossJoin(fences)  # one-row statistics
    inside = (F.col("v") >= F.col("lower")) & (F.col("v") <= F.col("upper"))
    return joined.groupBy(*by).agg(
        F.first("p25").alias("p25"), F.first("p75").alias("p75"),
        F.first("lower").alias("lower"), F.first("upper").alias("upper"),
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("n")).otherwise(0)).alias("outliers"),
        F.first("_total").alias("n"))


def fence_flags(df: DataFrame, value: str, k: float = 1.5, flag: str = "is_outlier") -> DataFrame:
    """Add ``flag``: value strictly outside the IQR fences of the whole column; null is never flagged."""
    quart = exact_quantiles(df, value, [0.25, 0.75])
    fences = quart.select((F.col("q0") - k * (F.col("q1") - F.col("q0"))).alias("_lo"),
                          (F.col("q1") + k * (F.col("q1") - F.col("q0"))).alias("_hi"))
    v = F.col(value)
    out = df.crossJoin(F.broadcast(fences))  # one-row statistics
    return out.withColumn(flag, F.coalesce((v < F.col("_lo")) | (v > F.col("_hi")), F.lit(False))).drop("_lo", "_hi")


def trimmed_gap_stats(df: DataFrame, gap: str | Column, k: float = 1.5) -> dict:
    """Trimmed mean of a duration in microseconds, fenced on its floored day count.

    Over non-null gaps g with d = floor(g in days): p25 and p75 are interpolated quartiles of d;
    the mean is taken over gaps whose d lies within [p25 - k IQR, p75 + k IQR], at microsecond
    precision (exact decimal sum, rounded half-even to whole microseconds).
    One job: a per-day histogram (count and exact sum) is built with partial aggregation; its
    rows, one per distinct day count, are then reduced together: the quartiles with
    ``percentile`` and the fenced sums over the same histogram held as an array.
    Returns p25_days, p75_days, kept and mean_micros (None when nothing is kept).
    """
    from shopwright.functions.columns import floor_days
    g = F.col(gap) if isinstance(gap, str) else gap
    per_day = (df.select(g.alias("g")).where(F.col("g").isNotNull())
               .select(floor_days(F.col("g")).alias("d"), F.col("g").cast("decimal(38,0)").alias("g"))
               .groupBy("d").agg(F.count(F.lit(1)).alias("n"), F.sum("g").alias("s")))
    summary = per_day.agg(F.percentile(F.col("d"), [0.25, 0.75], F.col("n")).alias("q"),
                          F.collect_list(F.struct("d", "n", "s")).alias("h"))
    row = summary.collect()[0]
    if row["q"] is None:
        return {"p25_days": None, "p75_days": None, "kept": 0, "mean_micros": None}
    p25, p75 = float(row["q"][0]), float(row["q"][1])
    lo, hi = p25 - k * (p75 - p25), p75 + k * (p75 - p25)
    kept, total = 0, Decimal(0)
    for b in row["h"]:
        if lo <= b["d"] <= hi:
            kept += int(b["n"])
            total += Decimal(b["s"])
    mean = None
    if kept:
        with localcontext() as ctx:
            ctx.prec = 80
            mean = int((total / Decimal(kept)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    return {"p25_days": p25, "p75_days": p75, "kept": kept, "mean_micros": mean}
