"""Analytics over the built tables: delivery, revenue, customers, sellers and categories.

Each job takes ``(spark, folder)``; the DataFrame-level functions beside them take built or
raw tables. Fact rows are aggregated per key before they meet a join wherever the join only
needs totals, so a hot seller or product is reduced on the map side instead of skewing a
shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import (days_between, floor_days, gap_micros, hours_between,
                                          month_start, parse_ts)
from shopwright.functions.stats import exact_quantiles
from shopwright.operators.ranking import global_position
from shopwright.plans.dimensions import build_customer_dim, build_geolocation_dim, build_product_dim
from shopwright.plans.facts import build_item_fact, build_order_fact, build_payment_fact, build_review_fact
from shopwright.sources.raw import read_raw

UNFULFILLED_STATUSES = ("canceled", "unavailable")


def _raw(spark, folder, name, position=None):
    return read_raw(spark, folder, name, position)


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders with the parsed purchase time."""
    return _raw(spark, folder, "shop_orders").select(
        "order_id", "customer_id", "order_status", parse_ts("order_purchase_timestamp").alias("purchased_at"))


def _person_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with the person (customer_unique_id) who placed them; orders without a customer row are left out."""
    customers = _raw(spark, folder, "shop_customers").select("customer_id", "customer_unique_id")
    return _purchases(spark, folder).join(customers, "customer_id", "inner")


def delivery_time_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and mean delivery days (purchase to delivery) per status, on repaired orders."""
    o = build_order_fact(spark, folder)
    return o.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_delivered_customer_date").alias("delivered"),
        F.avg(days_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("mean_delivery_days"))


def on_time_delivery_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delivered orders that arrived by their estimated date, per purchase month."""
    o = build_order_fact(spark, folder).where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull())
    on_time = F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")
    return (o.groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(on_time).alias("on_time"))
            .withColumn("on_time_rate", F.col("on_time") / F.col("delivered")))


def _orders_with_state(spark: SparkSession, folder: str) -> DataFrame:
    customers = build_customer_dim(spark, folder).select("customer_id", "state_name")
    return build_order_fact(spark, folder).join(customers, "customer_id", "inner")


def stage_lead_times_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours of the approval, carrier and delivery stages per customer state."""
    o = _orders_with_state(spark, folder)
    return o.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(hours_between("order_purchase_timestamp", "order_approved_at")).alias("approval_hours"),
        F.avg(hours_between("order_approved_at", "order_delivered_carrier_date")).alias("carrier_hours"),
        F.avg(hours_between("order_delivered_carrier_date", "order_delivered_customer_date")).alias("delivery_hours"))


def unfulfilled_order_share(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of canceled or unavailable orders and the item value they carried."""
    value = _raw(spark, folder, "shop_order_items").groupBy("order_id").agg(F.sum("price").alias("item_value"))
    o = _purchases(spark, folder).join(value, "order_id", "left")
    bad = F.col("order_status").isin(*UNFULFILLED_STATUSES)
    return (o.groupBy(month_start("purchased_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(bad).alias("unfulfilled"),
                 F.coalesce(F.sum(F.when(bad, F.col("item_value"))), F.lit(0.0)).alias("unfulfilled_value"))
            .select("month", "orders", "unfulfilled", (F.col("unfulfilled") / F.col("orders")).alias("share"),
                    "unfulfilled_value"))


def freight_to_price_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Freight as a percentage of price per English product category."""
    per_product = build_item_fact(spark, folder).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price_sum"), F.sum("freight_value").alias("freight_sum"),
        F.sum("percentagePF").alias("pct_sum"), F.count("percentagePF").alias("pct_n"))
    products = build_product_dim(spark, folder).select("product_id", "product_category_name_english")
    joined = per_product.join(products, "product_id", "inner")
    out = joined.groupBy("product_category_name_english").agg(
        F.sum("items").alias("items"), F.sum("price_sum").alias("price_sum"), F.sum("freight_sum").alias("freight_sum"),
        F.sum("pct_sum").alias("pct_sum"), F.sum("pct_n").alias("pct_n"))
    return out.select("product_category_name_english", "items", "price_sum", "freight_sum",
                      F.try_divide(F.col("freight_sum") * 100.0, F.when(F.col("price_sum") != 0, F.col("price_sum")))
                      .alias("freight_pct"),
                      F.try_divide(F.col("pct_sum"), F.when(F.col("pct_n") > 0, F.col("pct_n"))).alias("mean_item_pct"))


def _order_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (order_id, English category) pairs of ordered products."""
    products = build_product_dim(spark, folder).select("product_id", "product_category_name_english")
    pairs = _raw(spark, folder, "shop_order_items").select("order_id", "product_id").distinct()
    return pairs.join(products, "product_id", "inner").select("order_id", "product_category_name_english").distinct()


def satisfaction_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Review score distribution and mean per category, each review counted once per category it covers."""
    reviews = build_review_fact(spark, folder).where(F.col("order_id").isNotNull())
    per_order = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"), F.count_if(F.col("review_score").isin(1, 2)).alias("low"))
    joined = per_order.join(_order_categories(spark, folder), "order_id", "inner")
    out = joined.groupBy("product_category_name_english").agg(
        F.sum("reviews").alias("reviews"), F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"),
        F.sum("low").alias("low"))
    return out.select("product_category_name_english", "reviews",
                      (F.col("score_sum") / F.col("score_n")).alias("mean_score"),
                      (F.col("low") / F.col("reviews")).alias("low_share"))


def seller_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: orders, items, revenue, freight and the mean score of reviews of its orders."""
    items = _raw(spark, folder, "shop_order_items")
    totals = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
                                            F.sum("freight_value").alias("freight"))
    seller_orders = items.select("seller_id", "order_id").distinct()
    scores = (_raw(spark, folder, "shop_reviews").where(F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.sum("review_score").alias("s"), F.count("review_score").alias("c")))
    per_seller = seller_orders.join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("s").alias("s"), F.sum("c").alias("c"))
    return totals.join(per_seller, "seller_id", "inner").select(
        "seller_id", "orders", "items", "revenue", "freight",
        F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("mean_score"))


def top_sellers_by_month(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` sellers by item revenue in each purchase month, ties at the boundary kept.

    The rank filter lets Spark plan a partial window group limit before the shuffle, so each
    task sends only its own top sellers per month.
    """
    per_order = _raw(spark, folder, "shop_order_items").groupBy("order_id", "seller_id").agg(F.sum("price").alias("r"))
    months = _purchases(spark, folder).select("order_id", month_start("purchased_at").alias("month"))
    revenue = per_order.join(months, "order_id", "inner").groupBy("month", "seller_id").agg(F.sum("r").alias("revenue"))
    ranked = revenue.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("revenue"))))
    return ranked.where(F.col("rank") <= top).select("month", "seller_id", "revenue", F.col("rank").cast("int"))


def monthly_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Payment value per customer state and purchase month."""
    per_order = _raw(spark, folder, "shop_payments").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value"))
    customers = build_customer_dim(spark, folder).select("customer_id", "state_name")
    orders = _purchases(spark, folder).select("order_id", "customer_id", month_start("purchased_at").alias("month"))
    joined = per_order.join(orders, "order_id", "inner").join(customers, "customer_id", "inner")
    return joined.groupBy("state_name", "month").agg(
        F.sum("payments").alias("payments"), F.count_distinct("order_id").alias("orders"), F.sum("value").alias("value"))


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Persons who bought more than once, by the year of their first purchase."""
    per_person = _person_orders(spark, folder).groupBy("customer_unique_id").agg(
        F.min("purchased_at").alias("first"), F.count_distinct("order_id").alias("orders"))
    out = per_person.groupBy(F.year("first").alias("first_year")).agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("orders") >= 2).alias("repeat_persons"))
    return out.withColumn("repeat_rate", F.col("repeat_persons") / F.col("persons"))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count, value and installments per recoded payment type, with its share of all value."""
    by_type = build_payment_fact(spark, folder).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("value"), F.avg("payment_installments").alias("mean_installments"))
    total = by_type.agg(F.sum("value").alias("_total"))
    return by_type.crossJoin(total).select(  # total: one row
        "payment_type", "payments", "orders", "value", "mean_installments",
        F.try_divide(F.col("value"), F.col("_total")).alias("share_of_value"))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per person, with quintile scores 1..5.

    Scores come from each person's position in three total orders; positions are computed
    with a range-partitioned sort, never a single-partition window.
    """
    orders = _purchases(spark, folder)
    reference = orders.agg((F.max("purchased_at") + F.expr("INTERVAL 1 DAY")).alias("ref"))
    paid = _raw(spark, folder, "shop_payments").groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    po = _person_orders(spark, folder).join(paid, "order_id", "left")
    per_person = po.groupBy("customer_unique_id").agg(
        F.max("purchased_at").alias("last"), F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("monetary"))
    base = per_person.crossJoin(reference).select(  # reference: one row
        "customer_unique_id", floor_days(gap_micros("last", "ref")).cast("int").alias("recency_days"),
        "frequency", "monetary")
    uid = F.col("customer_unique_id").asc()
    r = global_position(base.select("customer_unique_id", "recency_days"), [F.col("recency_days").desc(), uid], "kr")
    f = global_position(base.select("customer_unique_id", "frequency"), [F.col("frequency").asc(), uid], "kf")
    m = global_position(base.select("customer_unique_id", "monetary"), [F.col("monetary").asc(), uid], "km")
    persons = base.agg(F.count(F.lit(1)).alias("_n"))

    def score(k: str):
        return (1 + F.floor(F.lit(5) * (F.col(k) - 1) / F.col("_n"))).cast("int")

    return (base.join(r.select("customer_unique_id", "kr"), "customer_unique_id")
            .join(f.select("customer_unique_id", "kf"), "customer_unique_id")
            .join(m.select("customer_unique_id", "km"), "customer_unique_id")
            .crossJoin(persons)  # person count: one row
            .select("customer_unique_id", "recency_days", "frequency", "monetary",
                    score("kr").alias("r_score"), score("kf").alias("f_score"), score("km").alias("m_score")))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of first-time buyers and how many of them buy in each later month."""
    months = _person_orders(spark, folder).select(
        "customer_unique_id", month_start("purchased_at").alias("month")).distinct()
    with_cohort = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_unique_id")))
    active = with_cohort.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("active"))
    sizes = active.where(F.col("months_after") == 0).select("cohort", F.col("active").alias("cohort_size"))
    return active.join(sizes, "cohort").select("cohort", "months_after", "active", "cohort_size",
                                               (F.col("active") / F.col("cohort_size")).alias("retention"))


def order_payment_reconciliation(spark: SparkSession, folder: str, tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight by more than ``tolerance``."""
    items = _raw(spark, folder, "shop_order_items").groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total"))
    paid = _raw(spark, folder, "shop_payments").groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    o = _raw(spark, folder, "shop_orders").select("order_id", "order_status")
    j = o.join(items, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id", "order_status", F.coalesce("items_total", F.lit(0.0)).alias("items_total"),
        F.coalesce("paid_total", F.lit(0.0)).alias("paid_total"))
    return j.withColumn("diff", F.col("paid_total") - F.col("items_total")).where(F.abs(F.col("diff")) > tolerance)


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def shipping_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance from seller to customer per (order, seller), from repaired zip coordinates."""
    geo = (build_geolocation_dim(spark, folder).where(
        F.col("geolatitud").isNotNull() & F.col("geolongitud").isNotNull()).select("zip_code", "geolatitud", "geolongitud"))
    sellers = (_raw(spark, folder, "shop_sellers").select(
        "seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")))
    customers = _raw(spark, folder, "shop_customers").select("customer_id", F.col("customer_zip_code_prefix").alias("customer_zip"))
    orders = _raw(spark, folder, "shop_orders").select("order_id", "customer_id").join(customers, "customer_id", "inner")
    pairs = _raw(spark, folder, "shop_order_items").select("order_id", "seller_id").distinct()
    j = pairs.join(sellers, "seller_id", "inner").join(orders, "order_id", "inner")
    sg = geo.select(F.col("zip_code").alias("seller_zip"), F.col("geolatitud").alias("slat"), F.col("geolongitud").alias("slng"))
    cg = geo.select(F.col("zip_code").alias("customer_zip"), F.col("geolatitud").alias("clat"), F.col("geolongitud").alias("clng"))
    j = j.join(sg, "seller_zip", "inner").join(cg, "customer_zip", "inner")
    return j.select("order_id", "seller_id", "seller_zip", "customer_zip",
                    haversine_km(F.col("slat"), F.col("slng"), F.col("clat"), F.col("clng")).alias("distance_km"))


def review_score_by_delay(spark: SparkSession, folder: str, clamp: int = 30) -> DataFrame:
    """Mean review score by days late (positive) or early (negative) against the estimate."""
    o = build_order_fact(spark, folder).where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
    delay = F.least(F.greatest(floor_days(gap_micros("order_estimated_delivery_date", "order_delivered_customer_date")),
                               F.lit(-clamp)), F.lit(clamp)).cast("int")
    per_order = o.select("order_id", delay.alias("delay_days"))
    scores = _raw(spark, folder, "shop_reviews").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("s"), F.count("review_score").alias("c"))
    j = per_order.join(scores, "order_id", "inner")
    return j.groupBy("delay_days").agg(F.sum("reviews").alias("reviews"), (F.sum("s") / F.sum("c")).alias("mean_score"))


def seller_late_handoff_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each seller's items handed to the carrier after the shipping limit."""
    carrier = build_order_fact(spark, folder).where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date")
    items = _raw(spark, folder, "shop_order_items").select("order_id", "seller_id",
                                                           parse_ts("shipping_limit_date").alias("limit"))
    j = items.join(carrier, "order_id", "inner")
    out = j.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items"),
                                     F.count_if(F.col("order_delivered_carrier_date") > F.col("limit")).alias("late"))
    return out.withColumn("late_rate", F.col("late") / F.col("items"))


def closed_deal_activation(spark: SparkSession, folder: str) -> DataFrame:
    """For each won deal: the seller's first sale and the days it took from the win."""
    deals = _raw(spark, folder, "shop_closed_deals").select("mql_id", "seller_id", parse_ts("won_date").alias("won_date"))
    deal_sellers = deals.select("seller_id").where(F.col("seller_id").isNotNull()).distinct()
    orders = _purchases(spark, folder).select("order_id", "purchased_at")
    seller_orders = (_raw(spark, folder, "shop_order_items").select("seller_id", "order_id")
                     .join(deal_sellers, "seller_id", "left_semi").distinct())
    first = seller_orders.join(orders, "order_id", "inner").groupBy("seller_id").agg(
        F.min("purchased_at").alias("first_sale"))
    j = deals.join(first, "seller_id", "left")
    days = floor_days(gap_micros("won_date", "first_sale")).cast("int")
    return j.select("mql_id", "seller_id", "won_date", "first_sale", days.alias("days_to_first_sale"),
                    F.coalesce(days.between(0, 90), F.lit(False)).alias("sold_within_90"))


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue of acquired sellers per business segment and lead type (once per deal)."""
    per_seller = _raw(spark, folder, "shop_order_items").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    deals = _raw(spark, folder, "shop_closed_deals").select("mql_id", "seller_id", "business_segment", "lead_type")
    j = deals.join(per_seller, "seller_id", "inner")
    return j.groupBy("business_segment", "lead_type").agg(
        F.count_distinct("mql_id").alias("deals"), F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders have each number of item lines, and their mean item value."""
    per_order = _raw(spark, folder, "shop_order_items").groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines"), F.sum("price").alias("value"))
    return per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"), F.avg("value").alias("mean_value"))


def _delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    o = _orders_with_state(spark, folder).where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
    return o.select("state_name", days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days"))


def delivery_days_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of delivery days per customer state."""
    q = exact_quantiles(_delivery_days(spark, folder), "days", [0.5, 0.9], by=["state_name"])
    return q.select("state_name", F.col("n").cast("long").alias("orders"), F.col("q0").alias("p50"),
                    F.col("q1").alias("p90"))


def approx_delivery_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state (rank error <= n / accuracy)."""
    d = _delivery_days(spark, folder)
    out = d.groupBy("state_name").agg(F.count(F.lit(1)).alias("orders"),
                                      F.percentile_approx("days", [0.5, 0.9], accuracy).alias("p"))
    return out.select("state_name", "orders", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def approx_monthly_buyers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Orders and an approximate distinct count of persons per purchase month (HyperLogLog++)."""
    po = _person_orders(spark, folder)
    return po.groupBy(month_start("purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))


def frequent_values(df: DataFrame, column: str, share: float, tracked: int = 10_000) -> DataFrame:
    """Values on more than ``share`` of all rows, with estimated counts, from one aggregate of bounded size.

    Estimates never under-count; they over-count by a few rows in ``tracked``. So at most ``2 / share``
    values can pass, which is how many are asked for.
    """
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k({column}, {int(2 / share)}, {tracked})").alias("top"))
    return found.select("rows", F.inline("top")).where(F.col("count") > F.col("rows") * share).select(F.col("item").alias(column), "count")


def approx_top_products(spark: SparkSession, folder: str, share: float = 0.005) -> DataFrame:
    """Products sold in more than ``share`` of item rows, found in one pass."""
    return frequent_values(_raw(spark, folder, "shop_order_items"), "product_id", share).withColumnRenamed("count", "items")


def order_repair_at_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Order repair over the whole order history with exact quartiles and means.

    Quartiles come from a per-day histogram and means from exact decimal sums, both built by
    partial aggregation, so the result does not depend on partitioning or file splits, and the
    repaired table itself is a single projection over the scan.
    """
    return build_order_fact(spark, folder)
