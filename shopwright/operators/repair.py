"""Repairs: order milestone chronology, zip coordinates and median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import (add_micros, gap_micros, negate_above, outside_bounds,
                                          round_to_second)
from shopwright.functions.stats import exact_quantiles, trimmed_gap_stats

PURCHASE = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
ORDER_TIMESTAMPS = (PURCHASE, APPROVED, CARRIER, DELIVERED, ESTIMATED)

# Stage names in repair order, with the (start, end) milestones whose gap they measure.
STAGES = (("approval", PURCHASE, APPROVED), ("carrier", APPROVED, CARRIER), ("delivery", CARRIER, DELIVERED))


def _micros(value: int | None):
    return F.lit(value).cast("long")


def order_gap_means(orders: DataFrame) -> list[dict]:
    """Trimmed stage means as the repair computes them, each after the previous repair.

    ``orders`` holds parsed timestamps. Returns one dict per stage (see ``trimmed_gap_stats``).
    Each stage is one scan of the four milestone columns plus a small per-day histogram, and
    the means travel into the next stage as literals, so no stage re-reads an earlier result.
    """
    stats = []
    df = orders
    s1 = trimmed_gap_stats(df, gap_micros(PURCHASE, APPROVED))
    stats.append({"stage": "approval", **s1})
    df = df.withColumn(APPROVED, F.when(F.col(CARRIER) < F.col(APPROVED),
                                        add_micros(PURCHASE, _micros(s1["mean_micros"]))).otherwise(F.col(APPROVED)))
    s2 = trimmed_gap_stats(df, gap_micros(APPROVED, CARRIER))
    stats.append({"stage": "carrier", **s2})
    df = df.withColumn(CARRIER, F.when(F.col(CARRIER) < F.col(APPROVED),
                                       add_micros(APPROVED, _micros(s2["mean_micros"]))).otherwise(F.col(CARRIER)))
    s3 = trimmed_gap_stats(df, gap_micros(CARRIER, DELIVERED))
    stats.append({"stage": "delivery", **s3})
    return stats


def apply_order_repair(orders: DataFrame, means: Sequence[int | None]) -> DataFrame:
    """Repair parsed orders with given stage means (microseconds), as one projection.

    Where carrier < approval, approval := purchase + m1; where carrier < approval still,
    carrier := approval + m2; where delivery < carrier, delivery := carrier + m3. Then, for
    delivered orders only, missing approval, carrier and delivery are filled in turn the same
    way. Null comparisons change nothing. All five timestamps are rounded to whole seconds.
    """
    m1, m2, m3 = (_micros(m) for m in means)
    a, c, d = F.col(APPROVED), F.col(CARRIER), F.col(DELIVERED)
    a1 = F.when(c < a, add_micros(PURCHASE, m1)).otherwise(a)
    c1 = F.when(c < a1, add_micros(a1, m2)).otherwise(c)
    d1 = F.when(d < c1, add_micros(c1, m3)).otherwise(d)
    delivered = F.coalesce(F.col("order_status") == "delivered", F.lit(False))
    a2 = F.when(delivered & a1.isNull(), add_micros(PURCHASE, m1)).otherwise(a1)
    c2 = F.when(delivered & c1.isNull(), add_micros(a2, m2)).otherwise(c1)
    d2 = F.when(delivered & d1.isNull(), add_micros(c2, m3)).otherwise(d1)
    fixed = {PURCHASE: F.col(PURCHASE), APPROVED: a2, CARRIER: c2, DELIVERED: d2, ESTIMATED: F.col(ESTIMATED)}
    return orders.select(*[round_to_second(fixed[col]).alias(col) if col in fixed else F.col(col)
                           for col in orders.columns])


def repair_orders(orders: DataFrame) -> tuple[DataFrame, list[dict]]:
    """Compute the stage means from ``orders`` itself and apply the repair."""
    stats = order_gap_means(orders)
    return apply_order_repair(orders, [s["mean_micros"] for s in stats]), stats


def repair_coordinates(df: DataFrame, gazetteer: DataFrame, lat: str = "geolatitud", lng: str = "geolongitud",
                       state: str = "state_name", city: str = "city") -> DataFrame:
    """Fix flipped signs, then relocate points still outside the country from a gazetteer.

    Longitude > 0 and latitude > 5 are negated first. Points then west of -73, east of -34 or
    south of -33 take both coordinates from the gazetteer row with the same state and city
    (exact text), or become null when there is none. The gazetteer is a place list, bounded
    by the number of named places, and is broadcast after a size check.
    """
    places = (gazetteer.groupBy("state_name", "city")
              .agg(F.min(F.struct("latitude", "longitude")).alias("_p"))
              .select(F.col("state_name").alias("_g_state"), F.col("city").alias("_g_city"),
                      F.col("_p.latitude").alias("_g_lat"), F.col("_p.longitude").alias("_g_lng")))
    fixed = df.withColumn(lng, negate_above(lng, 0)).withColumn(lat, negate_above(lat, 5))
    flagged = fixed.withColumn("_flag", outside_bounds(lat, lng))
    joined = flagged.join(places,
                          (F.col(state) == F.col("_g_state")) & (F.col(city) == F.col("_g_city")) & F.col("_flag"),
                          "left")
    return (joined.withColumn(lat, F.when(F.col("_flag"), F.col("_g_lat")).otherwise(F.col(lat)))
            .withColumn(lng, F.when(F.col("_flag"), F.col("_g_lng")).otherwise(F.col(lng)))
            .drop("_flag", "_g_state", "_g_city", "_g_lat", "_g_lng"))


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact medians of several columns in one pass: columns measure, median, non_null."""
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("x"))
                                            for c in cols])).alias("_m")).select("_m.measure", "_m.x")
    med = exact_quantiles(stacked, "x", [0.5], by=["measure"])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "measure string")
    return names.join(med, "measure", "left").select(
        "measure", F.col("q0").alias("median"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("non_null"))


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls in each column with that column's exact median over ``df``."""
    medians = {r["measure"]: r["median"] for r in column_medians(df, cols).collect()}
    return df.select(*[F.coalesce(F.col(c), F.lit(medians.get(c)).cast("double")).alias(c) if c in medians else F.col(c)
                       for c in df.columns])
