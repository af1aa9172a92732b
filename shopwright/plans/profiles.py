"""Profile reports of the raw sources, one long-format table (column_name, metric, item, value) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import negate_above, outside_bounds
from shopwright.operators.profile import (box_profile, column_counts, distinct_with_null, domain, duplicate_rows,
                                          frequencies, metrics, shortest_decimal_text, union_all)
from shopwright.sources.raw import read_raw

FREIGHT_THRESHOLDS = (100, 300, 400)


def _shape(df: DataFrame):
    return [(None, "rows", None, F.count(F.lit(1))), (None, "columns", None, F.lit(len(df.columns)))]


def categories_profile(raw: DataFrame) -> DataFrame:
    """Missing values per column and repeated rows of the category list."""
    return union_all([metrics(raw, column_counts(raw, ["nulls"])), duplicate_rows(raw)])


def customers_profile(raw: DataFrame) -> DataFrame:
    """Counts, repeated rows, city frequencies and repeats of both customer ids."""
    specs = column_counts(raw) + [
        (c, "duplicate_values", None, F.count(F.lit(1)) - distinct_with_null(c))
        for c in ("customer_id", "customer_unique_id")]
    return union_all([metrics(raw, specs), duplicate_rows(raw), frequencies(raw, "customer_city")])


def products_profile(raw: DataFrame) -> DataFrame:
    """Counts, repeated rows, and box statistics with outliers of the measures and photo count."""
    cols = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm", "product_photos_qty"]
    return union_all([metrics(raw, column_counts(raw)), duplicate_rows(raw), box_profile(raw, cols, with_pct=True)])


def sellers_profile(raw: DataFrame) -> DataFrame:
    """Non-missing counts, repeated rows and number of distinct seller cities."""
    specs = column_counts(raw, ["non_null"]) + [("seller_city", "distinct", None, distinct_with_null("seller_city"))]
    return union_all([metrics(raw, specs), duplicate_rows(raw)])


def closed_deals_profile(raw: DataFrame) -> DataFrame:
    """Shape, counts, value domains of segment, lead type and business type, revenue frequencies."""
    parts = [metrics(raw, _shape(raw) + column_counts(raw))]
    parts += [domain(raw, c) for c in ("business_segment", "lead_type", "business_type")]
    parts.append(frequencies(raw, "declared_monthly_revenue", shortest_decimal_text("declared_monthly_revenue")))
    return union_all(parts)


def orders_profile(raw: DataFrame) -> DataFrame:
    """Shape, counts, repeated rows, orders missing each milestone, status frequencies."""
    return union_all([metrics(raw, _shape(raw) + column_counts(raw)), duplicate_rows(raw),
                      frequencies(raw, "order_status")])


def order_items_profile(raw: DataFrame) -> DataFrame:
    """Shape, counts, repeats, line-number frequencies, price and freight box stats, freight extremes."""
    freight = F.col("freight_value")
    specs = _shape(raw) + column_counts(raw) + [("freight_value", "max", None, F.max(freight))] + [
        ("freight_value", "rows_above", str(t), F.count_if(freight > t)) for t in FREIGHT_THRESHOLDS]
    return union_all([metrics(raw, specs), duplicate_rows(raw), frequencies(raw, "order_item_id"),
                      box_profile(raw, ["price", "freight_value"])])


def payments_profile(raw: DataFrame) -> DataFrame:
    """Type and installment domains, missing counts, repeated rows, payment value box stats and outlier share."""
    return union_all([domain(raw, "payment_type"), domain(raw, "payment_installments"),
                      metrics(raw, column_counts(raw, ["nulls"])), duplicate_rows(raw),
                      box_profile(raw, ["payment_value"], with_pct=True)])


def reviews_profile(raw: DataFrame) -> DataFrame:
    """Shape, missing counts, repeated rows and score frequencies."""
    return union_all([metrics(raw, _shape(raw) + column_counts(raw, ["nulls"])), duplicate_rows(raw),
                      frequencies(raw, "review_score")])


def geolocation_profile(raw: DataFrame) -> DataFrame:
    """Counts, repeated rows, rows per zip and coordinates out of bounds before repair."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    specs = [(None, "rows", None, F.count(F.lit(1))),
             (None, "positive_lng", None, F.count_if(lng > 0)),
             (None, "lat_above_5", None, F.count_if(lat > 5)),
             (None, "out_of_bounds", None, F.count_if(outside_bounds(negate_above(lat, 5), negate_above(lng, 0))))]
    specs += column_counts(raw, ["nulls"])
    per_zip = raw.groupBy("geolocation_zip_code_prefix").agg(F.count(F.lit(1)).alias("_n"))
    zips = per_zip.agg(F.count(F.lit(1)).alias("d"), F.max("_n").alias("m")).select(F.explode(F.array(
        F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("distinct_zips").alias("metric"),
                 F.lit(None).cast("string").alias("item"), F.col("d").cast("double").alias("value")),
        F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("max_rows_per_zip").alias("metric"),
                 F.lit(None).cast("string").alias("item"), F.col("m").cast("double").alias("value")))).alias("r")
    ).select("r.*")
    return union_all([metrics(raw, specs), duplicate_rows(raw), zips, frequencies(raw, "geolocation_state")])


# Jobs over a folder of raw sources.

def profile_categories(spark: SparkSession, folder: str) -> DataFrame:
    return categories_profile(read_raw(spark, folder, "shop_categories"))


def profile_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers_profile(read_raw(spark, folder, "shop_customers"))


def profile_products(spark: SparkSession, folder: str) -> DataFrame:
    return products_profile(read_raw(spark, folder, "shop_products"))


def profile_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return sellers_profile(read_raw(spark, folder, "shop_sellers"))


def profile_closed_deals(spark: SparkSession, folder: str) -> DataFrame:
    return closed_deals_profile(read_raw(spark, folder, "shop_closed_deals"))


def profile_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders_profile(read_raw(spark, folder, "shop_orders"))


def profile_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return order_items_profile(read_raw(spark, folder, "shop_order_items"))


def profile_payments(spark: SparkSession, folder: str) -> DataFrame:
    return payments_profile(read_raw(spark, folder, "shop_payments"))


def profile_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reviews_profile(read_raw(spark, folder, "shop_reviews"))


def profile_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    return geolocation_profile(read_raw(spark, folder, "shop_geolocation"))
