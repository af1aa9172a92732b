"""Sales by every mix of month, state and category, and products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import month_start, parse_ts
from shopwright.plans.dimensions import build_category_dim, build_customer_dim, translated_products
from shopwright.sources.raw import read_raw

UNKNOWN = "unknown"
# Products of one order that are paired with all others by one task.
PAIRED_AT_ONCE = 1000


def cube_sales(items: DataFrame) -> DataFrame:
    """Totals of items with month, state_name and category over all eight subsets of these three.

    Columns outside a subset are null. An order has one month and one state, so it can only count twice through
    its categories: with category in the subset each of an order's categories counts, else only its first. This
    needs no distinct count, so all subsets come from one pass of partial sums.
    """
    keys = ["month", "state_name", "category"]
    lines = items.groupBy("order_id", *keys).agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
                                                 F.sum("freight_value").alias("freight"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1  # a row per category at most
    orders = F.when(F.grouping("category") == 1, F.count_if("_first")).otherwise(F.count(F.lit(1)))
    return lines.withColumn("_first", first).cube(*keys).agg(
        F.sum("items").alias("items"), orders.alias("orders"), F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Items, orders, revenue and freight by purchase month, customer state and category, with all subtotals."""
    orders = read_raw(spark, folder, "shop_orders").select(
        "order_id", "customer_id", month_start(parse_ts("order_purchase_timestamp")).alias("month"))
    places = build_customer_dim(spark, folder).select("customer_id", "state_name")
    names = translated_products(read_raw(spark, folder, "shop_products"), build_category_dim(spark, folder)).select(
        "product_id", F.col("product_category_name_english").alias("category"))
    items = (read_raw(spark, folder, "shop_order_items").select("order_id", "product_id", "price", "freight_value")
             .join(orders, "order_id").join(places, "customer_id", "left").join(names, "product_id", "left"))
    return cube_sales(items.fillna(UNKNOWN, ["state_name", "category"]))


def product_pairs(items: DataFrame) -> DataFrame:
    """(product_a, product_b, orders_together) of all products that share an order.

    A large order is dealt out: each of its products meets the others in one of several blocks, each of which
    can be a task of its own.
    """
    held = items.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    size = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / PAIRED_AT_ONCE).cast("int")
    several = held.join(size, "order_id").select("order_id", "product_id", blocks.alias("_blocks"))
    left = several.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "_blocks").cast("int").alias("_block"))
    right = several.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    pairs = left.join(right, ["order_id", "_block"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """How often each two products share an order, and how much more often than if buyers chose by chance."""
    items = read_raw(spark, folder, "shop_order_items")
    orders = items.agg(F.count_distinct("order_id").alias("_orders"))  # one row
    single = items.groupBy("product_id").agg(F.count_distinct("order_id").alias("_n"))
    out = product_pairs(items)
    for side in "ab":
        out = out.join(single.select(F.col("product_id").alias(f"product_{side}"), F.col("_n").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * F.col("_orders") / (F.col("orders_a") * F.col("orders_b"))
    return out.crossJoin(orders).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
