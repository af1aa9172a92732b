"""Landing the source files: typed tables for sound records, a quarantine for broken ones.

A delivery is a folder with one file for each source, ``<table>.csv`` or ``<table>.json``; a large source can
be a folder of that name holding part files. The declared columns below are all that the later jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopwright.sources.files import csv_records, json_records
from shopwright.sources.raw import raw_path

# Columns of each source file, in file order. Timestamps stay text; the jobs parse them.
SOURCE_COLUMNS = {
    "shop_categories": "product_category_name string, product_category_name_english string",
    "shop_states": "sigla string, nome string, regiao struct<id: int, nome: string>",
    "shop_geolocation": "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
                        "geolocation_city string, geolocation_state string",
    "shop_sellers": "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    "shop_closed_deals": "mql_id string, seller_id string, sdr_id string, sr_id string, won_date string, "
                         "business_segment string, lead_type string, lead_behaviour_profile string, has_company string, "
                         "has_gtin string, average_stock string, business_type string, "
                         "declared_product_catalog_size double, declared_monthly_revenue double",
    "shop_customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
                      "customer_city string, customer_state string",
    "shop_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
                   "order_approved_at string, order_delivered_carrier_date string, "
                   "order_delivered_customer_date string, order_estimated_delivery_date string",
    "shop_reviews": "review_id string, order_id string, review_score int, review_comment_title string, "
                    "review_comment_message string, review_creation_date string, review_answer_timestamp string",
    "shop_products": "product_id string, product_category_name string, product_name_lenght int, "
                     "product_description_lenght int, product_photos_qty int, product_weight_g double, "
                     "product_length_cm double, product_height_cm double, product_width_cm double",
    "shop_payments": "order_id string, payment_sequential int, payment_type string, payment_installments int, "
                     "payment_value double",
    "shop_order_items": "order_id string, order_item_id int, product_id string, seller_id string, "
                        "shipping_limit_date string, price double, freight_value double",
}
JSON_SOURCES = {"shop_states"}
# Sources whose free text may hold line breaks. Files of all others can be split across tasks.
BREAKING_LINES = {"shop_reviews"}


def read_source(spark: SparkSession, delivery: str, table: str) -> DataFrame:
    """Records of one source file, broken ones marked (see ``csv_records``)."""
    path = f"{delivery.rstrip('/')}/{table}"
    if table in JSON_SOURCES:
        return json_records(spark, f"{path}.json", SOURCE_COLUMNS[table])
    return csv_records(spark, f"{path}.csv", SOURCE_COLUMNS[table], multiline=table in BREAKING_LINES)


def land_source(spark: SparkSession, delivery: str, table: str, target: str, quarantine: str) -> int:
    """Write the sound records of a source as a typed table to the folder ``target`` and return the number
    of broken ones. These go to ``quarantine`` with the path of their file, which is read again only then."""
    records, seen = read_source(spark, delivery, table), Observation()
    counted = records.observe(seen, F.count_if(F.col("_record").isNotNull()).alias("broken"))
    counted.where("_record is null").drop("_record", "_file").write.parquet(raw_path(target, table))
    broken = seen.get["broken"] or 0
    if broken:
        bad = records.where("_record is not null").select(F.col("_file").alias("source_file"), F.col("_record").alias("record"))
        bad.write.parquet(f"{quarantine.rstrip('/')}/table_name={table}")
    return broken


def landing_report(table: DataFrame, name: str, broken: int) -> DataFrame:
    """One row: rows, broken records, nulls and text characters of a landed table."""
    total = lambda parts: F.coalesce(F.sum(sum(parts, F.lit(0).cast("long"))), F.lit(0).cast("long"))
    texts = [f.name for f in table.schema if isinstance(f.dataType, StringType)]
    return table.agg(F.count(F.lit(1)).alias("row_count"), total([F.col(c).isNull().cast("long") for c in table.columns]).alias("null_values"),
                     total([F.coalesce(F.length(c), F.lit(0)) for c in texts]).alias("characters")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(broken).cast("long").alias("broken_rows"), "null_values", "characters")


def ingest_files(spark: SparkSession, delivery: str, target: str, quarantine: str) -> DataFrame:
    """Land all source files of a delivery; return a report with one row for each.

    ``target`` then holds the tables that every job here takes as its source folder. Existing tables are not
    replaced: landing into a folder that has one of them is an error.
    """
    report = None
    for name in SOURCE_COLUMNS:
        broken = land_source(spark, delivery, name, target, quarantine)
        row = landing_report(spark.read.parquet(raw_path(target, name)), name, broken)
        report = row if report is None else report.unionByName(row)
    return report
