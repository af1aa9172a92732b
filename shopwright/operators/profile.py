"""Profile operators producing long-format rows (column_name, metric, item, value).

Table and column counts come from one aggregation pass; repeated rows are counted with a
grouping on all columns, which collapses copies on the map side; frequencies and domains are
grouped per value. Each piece is a DataFrame and the report is their union.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.stats import box_stats

PROFILE_SCHEMA = "column_name string, metric string, item string, value double"


def _row(column_name: str | None, metric: str, item, value: Column) -> Column:
    return F.struct(F.lit(column_name).cast("string").alias("column_name"), F.lit(metric).alias("metric"),
                    (item if isinstance(item, Column) else F.lit(item)).cast("string").alias("item"),
                    value.cast("double").alias("value"))


def metrics(df: DataFrame, specs: Sequence[tuple[str | None, str, str | None, Column]]) -> DataFrame:
    """One aggregation computing every (column_name, metric, item, aggregate) spec, as long rows."""
    row = df.agg(*[agg.alias(f"_m{i}") for i, (_, _, _, agg) in enumerate(specs)])
    rows = F.array(*[_row(c, m, it, F.col(f"_m{i}")) for i, (c, m, it, _) in enumerate(specs)])
    return row.select(F.explode(rows).alias("r")).select("r.*")


def column_counts(df: DataFrame, kinds: Iterable[str] = ("non_null", "nulls"), cols: Sequence[str] | None = None):
    """Specs for per-column 'non_null' and/or 'nulls' counts."""
    specs = []
    for c in cols or df.columns:
        for kind in kinds:
            agg = F.count(F.col(c)) if kind == "non_null" else F.count_if(F.col(c).isNull())
            specs.append((c, kind, None, agg))
    return specs


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: 'duplicate_rows' = rows minus distinct rows (nulls equal, text compared exactly)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct"))
    return totals.select(_row(None, "duplicate_rows", None, F.col("rows") - F.col("distinct")).alias("r")).select("r.*")


def distinct_with_null(col: str) -> Column:
    """Distinct values of a column where null counts as one value."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))


def frequencies(df: DataFrame, col: str, item: Column | None = None) -> DataFrame:
    """'frequency' rows: one per non-null value (as text) with its row count."""
    text = item if item is not None else F.col(col).cast("string")
    counts = df.where(F.col(col).isNotNull()).groupBy(text.alias("_item")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(_row(col, "frequency", F.col("_item"), F.col("_n")).alias("r")).select("r.*")


def domain(df: DataFrame, col: str, item: Column | None = None) -> DataFrame:
    """'domain' rows: one per distinct value including null, value 1."""
    text = item if item is not None else F.col(col).cast("string")
    values = df.select(text.alias("_item")).distinct()
    return values.select(_row(col, "domain", F.col("_item"), F.lit(1)).alias("r")).select("r.*")


def box_profile(df: DataFrame, cols: Sequence[str], with_pct: bool = False) -> DataFrame:
    """Quartiles, whiskers and outlier counts for several columns in one pass.

    'outlier_pct' is outliers * 100 over all rows of the table, nulls included.
    """
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("x"))
                                            for c in cols])).alias("_m")).select("_m.measure", "_m.x")
    stats = box_stats(stacked, "x", by=["measure"])
    names = ["p25", "p75", "lower_whisker", "upper_whisker", "outliers"]
    rows = [F.struct(F.col("measure").alias("column_name"), F.lit(n).alias("metric"),
                     F.lit(None).cast("string").alias("item"), F.col(n).cast("double").alias("value")) for n in names]
    if with_pct:
        total = df.agg(F.count(F.lit(1)).alias("_rows"))
        stats = stats.crossJoin(total)  # total: one row
        rows.append(F.struct(F.col("measure").alias("column_name"), F.lit("outlier_pct").alias("metric"),
                             F.lit(None).cast("string").alias("item"),
                             (F.col("outliers") * 100.0 / F.col("_rows")).alias("value")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shortest_decimal_text(col: str | Column) -> Column:
    """A double as its shortest round-trip decimal text, without an exponent from 1e-18 up to 1e20."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when(text.contains("E") & (F.abs(c) >= 1e-18), F.coalesce(plain, text)).otherwise(text)
