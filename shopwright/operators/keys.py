"""Keys: insert-only merges, inferred parent members and key-violation checks."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_keys(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Batch rows whose non-null key is not yet in the target."""
    existing = target.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    return batch.where(F.col(key).isNotNull()).join(existing, F.col(key) == F.col("_k"), "left_anti")


def insert_new(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert-only merge: the target plus batch rows with unseen keys; existing rows never change."""
    return target.unionByName(new_keys(batch, target, key).select(*target.columns))


def is_key_only(df: DataFrame, key: str) -> Column:
    """Whether a row holds nothing but its key, as ``infer_members`` adds them."""
    return reduce(and_, [F.col(c).isNull() for c in df.columns if c != key], F.col(key).isNotNull())


def complete_members(dim: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Fill the key-only rows of a dimension from ``batch`` and add its new members; complete rows stay.

    Of different batch rows with one key the smallest is taken; those without a key are left out.
    """
    values = [c for c in dim.columns if c != key]
    fresh = (batch.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
             .agg(F.min(F.struct(*values)).alias("_new")))
    both = dim.withColumn("_open", is_key_only(dim, key)).join(fresh, F.col(key) == F.col("_key"), "full")
    taken = F.col("_key").isNotNull() & F.coalesce("_open", F.lit(True))
    return both.select(*[(F.coalesce(key, "_key") if c == key else F.when(taken, F.col("_new")[c]).otherwise(F.col(c))).alias(c)
                         for c in dim.columns])


def infer_members(dim: DataFrame, facts: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """Key-only dimension rows for keys the facts reference but the dimension lacks.

    One row per distinct missing non-null key; every other dimension column is null.
    """
    dk = dim_key or fact_key
    missing = (facts.select(F.col(fact_key).alias(dk)).where(F.col(dk).isNotNull()).distinct()
               .join(dim.select(dk).where(F.col(dk).isNotNull()), dk, "left_anti"))
    fields = {f.name: f.dataType for f in dim.schema.fields}
    return missing.select(*[F.col(c).cast(t) if c == dk else F.lit(None).cast(t).alias(c) for c, t in fields.items()])


def with_inferred_members(dim: DataFrame, *refs: tuple[DataFrame, str], dim_key: str) -> DataFrame:
    """The dimension plus key-only rows for every missing key referenced by ``refs``."""
    keys = None
    for facts, col in refs:
        k = facts.select(F.col(col).alias(dim_key))
        keys = k if keys is None else keys.unionByName(k)
    return dim.unionByName(infer_members(dim, keys, dim_key))


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or occurs more than once (every such row counts).

    Counts per key are built with a partial aggregation, so a hot repeated key collapses
    on the map side; the result has one row per violating key with its row count.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1))


def count_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row, ``violations``: rows with a null or repeated key."""
    return primary_key_violations(df, key).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations"))


def foreign_key_violations(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null key has no parent; nulls never violate."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(key).isNotNull()).join(parents, F.col(key) == F.col("_pk"), "left_anti")


def count_foreign_key_violations(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """One row, ``violations``: child rows whose non-null key has no parent.

    Child keys are first counted per distinct value (partial aggregation), so a key held by a
    third of the rows becomes one row before the anti join and cannot skew it.
    """
    pk = parent_key or key
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    missing = per_key.join(parents, F.col(key) == F.col("_pk"), "left_anti")
    return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations"))
