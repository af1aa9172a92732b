"""Joins used to enrich and screen tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def enrich_by_zip(df: DataFrame, zip_col: str, geo_dim: DataFrame) -> DataFrame:
    """Inner join on integer zip; city and state_name come from the geolocation dimension.

    Rows whose zip has no dimension row are dropped. Spark broadcasts the dimension where its size
    in bytes allows; in a shuffled join it splits a hot zip.
    """
    geo = geo_dim.select(F.col("zip_code").alias("_zip"), "city", "state_name")
    return df.join(geo, F.col(zip_col) == F.col("_zip"), "inner").drop("_zip")


def drop_orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Keep child rows whose key has a parent, plus rows whose key is null."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    matched = child.join(parents, child[key] == parents["_pk"], "left_semi")
    return matched.unionByName(child.where(F.col(key).isNull()))


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(key).isNotNull()).join(parents, child[key] == parents["_pk"], "left_anti")


def null_safe_anti(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key tuple (nulls equal) is absent from ``other``."""
    right = other.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(right[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left_anti")
