"""Dimension tables: category, geolocation, seller, customer and product.

Each builder takes raw DataFrames and returns the warehouse table; the functions named after
a job take ``(spark, folder)`` and read the raw sources from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import title_case
from shopwright.operators.joins import enrich_by_zip
from shopwright.operators.repair import impute_median, repair_coordinates
from shopwright.session import materialize
from shopwright.sources.files import write_once
from shopwright.sources.raw import read_raw

# The unknown-category member: Portuguese name and English name, as the warehouse expects them.
UNKNOWN_CATEGORY = ("sin_categoria", "NoCategory")
PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def category_dim(categories: DataFrame) -> DataFrame:
    """Source rows numbered 0, 1, ... in file order, then the unknown member numbered after them.

    ``categories`` carries ``position``. The unknown member's id is the source row count,
    computed by an aggregate inside the same plan.
    """
    rows = categories.select(F.col("position").alias("product_name_id"), "product_category_name",
                             "product_category_name_english")
    unknown = categories.agg(F.count(F.lit(1)).alias("product_name_id")).select(
        "product_name_id", F.lit(UNKNOWN_CATEGORY[0]).alias("product_category_name"),
        F.lit(UNKNOWN_CATEGORY[1]).alias("product_category_name_english"))
    return rows.unionByName(unknown)


def geolocation_dim(geolocation: DataFrame, states: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per zip prefix: the earliest row with a known state, named, title-cased, repaired.

    ``geolocation`` carries ``position``. Removing exact repeats before picking the earliest
    row per zip changes nothing (the earliest row of a zip is the first copy of its values),
    so the plan goes straight to one aggregation per zip: ``min`` over a struct led by the
    position. It is partially aggregated on the map side, so the hot zip holding a tenth of
    all rows shrinks to one row per task before the shuffle. The state lookup (a bounded
    list of codes) is a broadcast join; title case and repairs run on one row per zip.
    The result is checkpointed: several tables are enriched from it and its size is checked
    before it is broadcast, and neither should rescan the largest raw table.
    """
    codes = (states.select(F.col("sigla").alias("_sigla"), F.col("nome").alias("_nome"))
                               .where(F.col("_sigla").isNotNull()).dropDuplicates(["_sigla"]))
    known = geolocation.join(codes, F.col("geolocation_state") == F.col("_sigla"), "inner")
    first = known.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code")).agg(
        F.min(F.struct("position", "geolocation_lat", "geolocation_lng", "geolocation_city", "_nome")).alias("r"))
    dim = first.select("zip_code", F.col("r.geolocation_lat").alias("geolatitud"),
                       F.col("r.geolocation_lng").alias("geolongitud"),
                       title_case(F.col("r.geolocation_city")).alias("city"),
                       F.col("r._nome").alias("state_name"))
    out = repair_coordinates(dim, gazetteer).select("zip_code", "geolatitud", "geolongitud", "city", "state_name")
    return materialize(out, "geolocation-dim")


def seller_dim(sellers: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """Seller id and zip; city and state from the geolocation dimension; unknown zips dropped."""
    s = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code"))
    return enrich_by_zip(s, "zip_code", geo_dim).select("seller_id", "zip_code", "city", "state_name")


def customer_dim(customers: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """Customer ids and zip; city and state from the geolocation dimension; unknown zips dropped."""
    c = customers.select("customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("zip_code"))
    return enrich_by_zip(c, "zip_code", geo_dim).select("customer_id", "customer_unique_id", "zip_code", "city",
                                                        "state_name")


def translated_products(products: DataFrame, cat_dim: DataFrame) -> DataFrame:
    """Products with their English category; a missing category reads as the unknown one.

    Products whose Portuguese name has no category row are dropped. The category list is a
    small fixed lookup, deduplicated on its name and broadcast after a size check.
    """
    names = (cat_dim.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english")))
    p = products.withColumn("product_category_name",
                            F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN_CATEGORY[0])))
    return p.join(names, "product_category_name", "inner")


def product_dim(products: DataFrame, cat_dim: DataFrame) -> DataFrame:
    """Translated products with missing measures filled by their medians over the survivors."""
    t = translated_products(products, cat_dim).select(
        "product_id", "product_category_name_english", *[F.col(c).cast("double").alias(c) for c in PRODUCT_MEASURES])
    return impute_median(t, PRODUCT_MEASURES)


# Jobs over a folder of raw sources.

def build_category_dim(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Category dimension from the raw category list; written once to the warehouse at ``root``, if given."""
    cats = category_dim(read_raw(spark, folder, "shop_categories", "position"))
    if root:
        write_once(cats, f"{root.rstrip('/')}/category_product")
    return cats


def build_geolocation_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation dimension: one repaired row per zip prefix."""
    return geolocation_dim(read_raw(spark, folder, "shop_geolocation", "position"),
                           read_raw(spark, folder, "shop_states"), read_raw(spark, folder, "shop_gazetteer"))


def build_seller_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension enriched from the geolocation dimension."""
    return seller_dim(read_raw(spark, folder, "shop_sellers"), build_geolocation_dim(spark, folder))


def build_customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension enriched from the geolocation dimension."""
    return customer_dim(read_raw(spark, folder, "shop_customers"), build_geolocation_dim(spark, folder))


def build_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: translated categories, imputed measures."""
    return product_dim(read_raw(spark, folder, "shop_products"), build_category_dim(spark, folder))
