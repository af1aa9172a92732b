"""The ten warehouse tables, each declared once: its columns, its primary key and the parents of its keys.

The load takes its order, its types and its key checks from here, and ``create_warehouse`` the tables of the
catalog. They are in load order, parents before children.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopwright.sources.files import as_schema


@dataclass(frozen=True)
class Table:
    """``parents`` maps a column to the table that must hold its value in a column of the same name."""

    columns: str
    key: str
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return as_schema(self.columns)


TABLES = {
    "category_product": Table("product_name_id bigint, product_category_name string, product_category_name_english string",
                              "product_category_name_english"),
    "geolocation": Table("zip_code int, geolatitud double, geolongitud double, city string, state_name string", "zip_code"),
    "seller": Table("seller_id string, zip_code int, city string, state_name string", "seller_id", {"zip_code": "geolocation"}),
    "closed_deal": Table("closed_id bigint, mql_id string, seller_id string, won_date timestamp_ntz, business_segment string",
                         "closed_id", {"seller_id": "seller"}),
    "customer": Table("customer_id string, customer_unique_id string, zip_code int, city string, state_name string",
                      "customer_id", {"zip_code": "geolocation"}),
    "data_order": Table("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
                        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
                        "order_id", {"customer_id": "customer"}),
    "data_review": Table("review_id bigint, source_review_id string, order_id string, review_score int, review_creation_date date",
                         "review_id", {"order_id": "data_order"}),
    "product": Table("product_id string, product_category_name_english string, product_weight_g double, "
                     "product_length_cm double, product_height_cm double, product_width_cm double",
                     "product_id", {"product_category_name_english": "category_product"}),
    "payment": Table("payment_id bigint, order_id string, payment_sequential int, payment_type string, "
                     "payment_installments int, payment_value double", "payment_id", {"order_id": "data_order"}),
    "item": Table("orderitem_id bigint, order_id string, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
                  "quantity int, price double, freight_value double, percentagePF double", "orderitem_id",
                  {"seller_id": "seller", "order_id": "data_order", "product_id": "product"}),
}


def create_warehouse(spark: SparkSession, root: str, database: str) -> None:
    """Create the ten tables, empty, in the catalog's ``database``, over the Parquet folders under ``root``.

    Their keys are kept as table properties, as Parquet tables have none. Tables that exist stay as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}'")
    for name, table in TABLES.items():
        keys = {"primary_key": table.key, **{f"foreign_key.{c}": parent for c, parent in table.parents.items()}}
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in keys.items())
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({table.columns}) USING parquet "
                  f"LOCATION '{root.rstrip('/')}/{name}' TBLPROPERTIES ({listed})")


def describe_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """One row per column of a catalog table: place, type and role as declared, rows, nulls, distinct values.

    The primary key is taken as unique and never null, as the load has checked; the other columns' values are
    counted exactly, in one pass.
    """
    spark.catalog.refreshTable(f"{database}.{name}")
    df = spark.table(f"{database}.{name}")
    keys = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {database}.{name}").collect()}
    counts = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        counts.append(F.count(c).alias(f"_filled{i}"))
        if c != keys["primary_key"]:
            counts.append(F.count_distinct(c).alias(f"_distinct{i}"))
    rows = []
    for i, (c, kind) in enumerate(df.dtypes):
        parent = keys.get(f"foreign_key.{c}")
        role = "primary" if c == keys["primary_key"] else "foreign" if parent else None
        rows.append(F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                             F.lit(kind).alias("data_type"), F.lit(role).cast("string").alias("key_role"),
                             F.lit(parent).cast("string").alias("parent_table"), F.col("_rows").alias("row_count"),
                             (F.col("_rows") - F.col(f"_filled{i}")).alias("null_values"),
                             F.col("_rows" if role == "primary" else f"_distinct{i}").alias("distinct_values")))
    return df.agg(*counts).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def data_dictionary(spark: SparkSession, database: str) -> DataFrame:
    """Every column of the ten tables in the catalog's ``database``."""
    parts = [describe_table(spark, database, name) for name in TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
