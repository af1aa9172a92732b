"""Fact tables: closed deals, orders, reviews, payments and order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import parse_ts, percent_of
from shopwright.operators.keys import infer_members
from shopwright.operators.repair import ORDER_TIMESTAMPS, repair_orders
from shopwright.sources.files import current_path
from shopwright.sources.raw import read_raw

DEAL_COLUMNS = ("mql_id", "seller_id", "won_date", "business_segment")


def closed_deal_fact(deals: DataFrame) -> DataFrame:
    """Deals numbered by file position, reduced to four columns, incomplete rows dropped.

    Ids are assigned before rows are dropped, so they have gaps.
    """
    d = deals.select(F.col("position").alias("closed_id"), "mql_id", "seller_id",
                     parse_ts("won_date").alias("won_date"), "business_segment")
    return d.na.drop("any", subset=list(DEAL_COLUMNS))


def parse_orders(orders: DataFrame) -> DataFrame:
    """Raw orders with the five milestone texts parsed to naive timestamps."""
    return orders.select("order_id", "customer_id", "order_status",
                         *[parse_ts(c).alias(c) for c in ORDER_TIMESTAMPS])


def order_fact(orders: DataFrame) -> DataFrame:
    """Parsed and repaired orders (stage means computed over ``orders`` itself)."""
    repaired, _ = repair_orders(parse_orders(orders))
    return repaired


def review_fact(reviews: DataFrame) -> DataFrame:
    """Reviews numbered by file position; the raw id kept; creation time narrowed to a date."""
    return reviews.select(F.col("position").alias("review_id"), F.col("review_id").alias("source_review_id"),
                          "order_id", F.col("review_score").cast("int").alias("review_score"),
                          F.to_date(parse_ts("review_creation_date")).alias("review_creation_date"))


def recode_payment_type(col: str = "payment_type"):
    """'boleto' (exact, whole value) becomes 'voucher'."""
    return F.when(F.col(col) == "boleto", F.lit("voucher")).otherwise(F.col(col))


def payment_fact(payments: DataFrame) -> DataFrame:
    """Payments numbered by file position with the payment type recoded."""
    return payments.select(F.col("position").alias("payment_id"), "order_id", "payment_sequential",
                           recode_payment_type().alias("payment_type"), "payment_installments", "payment_value")


def item_fact(items: DataFrame) -> DataFrame:
    """Items numbered by file position, shipping limit parsed, freight as a percentage of price.

    ``quantity`` is the line number within the order (the source's order_item_id), not an amount.
    """
    return items.select(F.col("position").alias("orderitem_id"), "order_id", "product_id", "seller_id",
                        parse_ts("shipping_limit_date").alias("shipping_limit_date"),
                        F.col("order_item_id").cast("int").alias("quantity"), "price", "freight_value",
                        percent_of("freight_value", "price").alias("percentagePF"))


def add_missing_parents(facts: DataFrame, root: str, table: str, key: str) -> None:
    """Append a key-only row to dimension ``table`` of the warehouse at ``root`` for each key it lacks."""
    path = current_path(facts.sparkSession, f"{root.rstrip('/')}/{table}")
    infer_members(facts.sparkSession.read.parquet(path), facts, key).write.mode("append").parquet(path)


# Jobs over a folder of raw sources. With a warehouse at ``root``, they also complete its dimensions.

def build_closed_deal_fact(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Closed-deal table; sellers unknown to the warehouse get key-only rows there."""
    deals = closed_deal_fact(read_raw(spark, folder, "shop_closed_deals", "position"))
    if root:
        add_missing_parents(deals, root, "seller", "seller_id")
    return deals


def build_order_fact(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Order table with repaired milestones; customers unknown to the warehouse get key-only rows there."""
    raw = read_raw(spark, folder, "shop_orders")
    if root:
        add_missing_parents(raw, root, "customer", "customer_id")
    return order_fact(raw)


def build_review_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Review table."""
    return review_fact(read_raw(spark, folder, "shop_reviews", "position"))


def build_payment_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Payment table."""
    return payment_fact(read_raw(spark, folder, "shop_payments", "position"))


def build_item_fact(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Order-item table; products and sellers unknown to the warehouse get key-only rows there."""
    items = item_fact(read_raw(spark, folder, "shop_order_items", "position"))
    if root:
        add_missing_parents(items, root, "product", "product_id")
        add_missing_parents(items, root, "seller", "seller_id")
    return items
