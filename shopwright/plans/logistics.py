"""Hand-off and delivery of single items from parcel scans, and the risk that an order will be late."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import days_between, hours_between, parse_ts
from shopwright.session import materialize
from shopwright.sources.raw import read_raw


def time_handoffs(items: DataFrame, scans: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item's first hand-over and delivery scan, how long it took, and whether it was handed over late.

    Event names count whatever their case and outer spaces. Scans are reduced to one row per item before any
    join, so repeated ones cost nothing there; items without scans keep their row.
    """
    event = F.lower(F.regexp_replace("event", r"^\s+|\s+$", ""))
    at = parse_ts("event_time")
    per_item = scans.groupBy("order_id", F.col("order_item_id").cast("int").alias("order_item_id")).agg(
        F.min(F.when(event == "handed_over", at)).alias("handed_over_at"), F.min(F.when(event == "delivered", at)).alias("delivered_at"))
    timed = items.join(per_item, ["order_id", "order_item_id"], "left")
    first = timed.groupBy("order_id").agg(F.min("handed_over_at").alias("_first"))
    bought = orders.select("order_id", parse_ts("order_purchase_timestamp").alias("_bought"))
    return timed.join(first, "order_id").join(bought, "order_id", "left").select(
        "order_id", "order_item_id", "seller_id", "handed_over_at", "delivered_at",
        hours_between("_bought", "handed_over_at").alias("handoff_hours"), hours_between("_first", "handed_over_at").alias("hours_after_first"),
        (F.col("handed_over_at") > parse_ts("shipping_limit_date")).alias("late"))


def item_handoff_times(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-off and delivery times of every order item."""
    return time_handoffs(*(read_raw(spark, folder, name) for name in ("shop_order_items", "shop_item_events", "shop_orders")))


RISK_FEATURES = ("lead_days", "log_lead", "hour", "weekday", "items", "log_price", "log_freight", "other_state")


def purchase_features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """What is known of each order when it is placed: promised days, time, items, prices and distance.

    Beside ``RISK_FEATURES`` it has order_id, purchased_at, delivered_at and was_late. Orders without items,
    customer or promise get zeros there.
    """
    home = customers.select("customer_id", F.col("customer_state").alias("_to"))
    start = sellers.select("seller_id", F.col("seller_state").alias("_from"))
    base = orders.select("order_id", "customer_id", parse_ts("order_purchase_timestamp").alias("purchased_at"),
                         parse_ts("order_estimated_delivery_date").alias("_promised"), parse_ts("order_delivered_customer_date").alias("delivered_at"))
    # one row per order and sending state, so an order of very many items is small before it meets its customer
    sent = items.join(start, "seller_id", "left").groupBy("order_id", "_from").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    known = base.join(home, "customer_id", "left")
    totals = sent.join(known.select("order_id", "_to"), "order_id").groupBy("order_id").agg(
        F.sum("items").alias("items"), F.sum("price").alias("price"), F.sum("freight").alias("freight"),
        F.max((F.col("_from") != F.col("_to")).cast("int")).alias("other_state"))
    lead = F.greatest(days_between("purchased_at", "_promised"), F.lit(0.0))
    return known.join(totals, "order_id", "left").select(
        "order_id", "purchased_at", "delivered_at", (F.col("delivered_at") > F.col("_promised")).alias("was_late"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in zip(RISK_FEATURES, (
            lead, F.log1p(lead), F.hour("purchased_at"), F.dayofweek("purchased_at"), F.col("items"),
            F.log1p(F.greatest("price", F.lit(0.0))), F.log1p(F.greatest("freight", F.lit(0.0))), F.col("other_state")))])


def score_late_risk(features: DataFrame, since: str) -> DataFrame:
    """(order_id, late_risk, was_late) of orders placed on or after ``since``.

    A logistic regression learns from all orders that were placed and delivered before that day. Its mean over
    them equals their late share, so its risks are probabilities. If all of these were late or none, or there are
    none, every order gets their share, drawn towards a half by one made-up order.
    """
    day = F.lit(since).cast("timestamp_ntz")
    past = features.where((F.col("purchased_at") < day) & (F.col("delivered_at") < day) & F.col("was_late").isNotNull())
    new = features.where(F.col("purchased_at") >= day)
    seen, late = past.agg(F.count(F.lit(1)), F.count_if("was_late")).first()
    if late in (0, seen):
        return new.select("order_id", F.lit((late + 0.5) / (seen + 1)).alias("late_risk"), "was_late")
    vector = VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features")
    learner = LogisticRegression(labelCol="label", maxIter=50)
    model = learner.fit(vector.transform(past.withColumn("label", F.col("was_late").cast("double"))).select("features", "label"))
    # as plain columns: the model itself holds its session, which Spark can't always send to tasks
    margin = sum((F.col(name) * float(w) for name, w in zip(RISK_FEATURES, model.coefficients)), F.lit(0.0)) + model.intercept
    return new.select("order_id", (1 / (1 + F.exp(-margin))).alias("late_risk"), "was_late")


def late_delivery_risk(spark: SparkSession, folder: str, since: str = "2023-01-01") -> DataFrame:
    """How likely each order placed since a day is to arrive late, learnt from deliveries before that day."""
    features = purchase_features(*(read_raw(spark, folder, name) for name in ("shop_orders", "shop_order_items", "shop_customers", "shop_sellers")))
    return score_late_risk(materialize(features, "order-features"), since)
