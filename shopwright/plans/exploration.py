"""Exploration of the raw sources: repeats, rankings, medians, outliers, distributions and screens."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import negate_above, outside_bounds, title_case
from shopwright.functions.stats import exact_quantiles, fence_flags, value_counts
from shopwright.operators.joins import orphans
from shopwright.operators.repair import column_medians, order_gap_means
from shopwright.plans.dimensions import (PRODUCT_MEASURES, UNKNOWN_CATEGORY, build_category_dim,
                                         build_geolocation_dim)
from shopwright.plans.facts import parse_orders
from shopwright.plans.profiles import FREIGHT_THRESHOLDS
from shopwright.sources.raw import read_raw

GEO_COLUMNS = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
               "geolocation_state")


def distinct_geolocation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct geolocation row once, with its first file position and number of copies."""
    geo = read_raw(spark, folder, "shop_geolocation", "position")
    return geo.groupBy(*GEO_COLUMNS).agg(F.min("position").alias("first_position"),
                                         F.count(F.lit(1)).alias("occurrences"))


def ranked_customer_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer cities ranked by how many customers name them, most frequent first.

    A city's rank is 1 + the number of cities with strictly more customers, so it depends only
    on its count. The ranking runs over the distinct count values, of which there are at most
    sqrt(2 * rows) (distinct counts c1 < c2 < ... need at least 1 + 2 + ... rows), and that
    small table is broadcast back to the cities.
    """
    counts = (read_raw(spark, folder, "shop_customers").where(F.col("customer_city").isNotNull())
              .groupBy("customer_city").agg(F.count(F.lit(1)).alias("customers")))
    levels = counts.groupBy("customers").agg(F.count(F.lit(1)).alias("cities"))
    above = Window.orderBy(F.desc("customers")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("customers", (1 + F.coalesce(F.sum("cities").over(above), F.lit(0))).cast("long").alias("rank"))
    return (counts.join(F.broadcast(ranks), "customers").select("customer_city", "customers", "rank")
            .orderBy(F.desc("customers"), F.asc("customer_city")))


def product_measure_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact medians of the four product measures over all raw products."""
    return column_medians(read_raw(spark, folder, "shop_products"), PRODUCT_MEASURES)


def payment_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment with a flag for values strictly outside the IQR fences of all payment values."""
    p = read_raw(spark, folder, "shop_payments", "position")
    return fence_flags(p, "payment_value").select("position", "order_id", "payment_sequential", "payment_value",
                                                  "is_outlier")


def order_stage_gap_means(spark: SparkSession, folder: str) -> DataFrame:
    """The three trimmed stage means the order repair uses, with their day quartiles."""
    stats = order_gap_means(parse_orders(read_raw(spark, folder, "shop_orders")))
    rows = [(s["stage"], s["p25_days"], s["p75_days"], s["kept"],
             None if s["mean_micros"] is None else s["mean_micros"] / 1e6) for s in stats]
    return spark.createDataFrame(rows, "stage string, p25_days double, p75_days double, kept long, mean_seconds double")


def histogram_bins(df: DataFrame, col: str) -> DataFrame:
    """Equal-width histogram with the bin width chosen as the smaller of Sturges and Freedman-Diaconis.

    One row per bin (empty ones included): edges split [lo, hi] equally; each bin holds
    lower <= v < upper, the last one also v = hi. A constant column gets one bin [lo - 0.5, lo + 0.5].
    """
    hist = value_counts(df, col)
    q = exact_quantiles(df, col, [0.25, 0.75])
    s = hist.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("n").alias("n")).crossJoin(q.drop("n")).collect()[0]
    spark = df.sparkSession
    if not s["n"]:
        return spark.createDataFrame([], "bin int, lower double, upper double, count long")
    lo, hi, n = float(s["lo"]), float(s["hi"]), int(s["n"])
    ids = spark.range(1).select(F.lit(0).cast("int").alias("bin"))
    if hi == lo:
        edges = ids.select("bin", F.lit(lo - 0.5).alias("lower"), F.lit(lo + 0.5).alias("upper"))
        bins = 1
    else:
        sturges = (hi - lo) / (math.log2(n) + 1)
        fd = 2 * (float(s["q1"]) - float(s["q0"])) * n ** (-1 / 3)
        width = min(sturges, fd) if fd > 0 else sturges
        bins = max(1, math.ceil((hi - lo) / width))
        step = (hi - lo) / bins
        b = F.col("id").cast("int")
        edges = spark.range(bins).select(
            b.alias("bin"), (F.lit(lo) + b * F.lit(step)).alias("lower"),
            F.when(b == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (b + 1) * F.lit(step)).alias("upper"))
    # Bin index from the value, corrected against the exact edges where floating point rounding slips.
    step = (hi - lo) / bins if hi != lo else 1.0
    raw_bin = F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit(step)), F.lit(0)), F.lit(bins - 1))
    assigned = hist.select("v", "n", raw_bin.cast("int").alias("b0"))
    lower_b = F.lit(lo) + F.col("b0") * F.lit(step)
    upper_b = F.when(F.col("b0") == bins - 1, F.lit(float("inf"))).otherwise(F.lit(lo) + (F.col("b0") + 1) * F.lit(step))
    fixed = assigned.select("n", F.when((F.col("v") < lower_b) & (F.col("b0") > 0), F.col("b0") - 1)
                            .when(F.col("v") >= upper_b, F.col("b0") + 1).otherwise(F.col("b0")).alias("bin"))
    counts = fixed.groupBy("bin").agg(F.sum("n").alias("count"))
    return edges.join(counts, "bin", "left").select("bin", "lower", "upper",
                                                    F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def freight_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of item freight values with automatic bin width."""
    return histogram_bins(read_raw(spark, folder, "shop_order_items"), "freight_value")


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, bandwidth s * n^(-1/5).

    The values are first reduced to (value, count) pairs; each pair adds its weighted kernel
    to every grid point inside its task and the per-point sums are combined, so the work is
    distinct values times grid points and the shuffle holds one row per point per task.
    """
    hist = value_counts(df, col)
    s = df.agg(F.count(col).alias("n"), F.stddev_samp(col).alias("sd"), F.min(col).alias("lo"),
               F.max(col).alias("hi")).collect()[0]
    spark = df.sparkSession
    n = int(s["n"] or 0)
    if n < 2 or not s["sd"]:
        return spark.createDataFrame([], "point int, x double, density double")
    h = float(s["sd"]) * n ** (-1 / 5)
    start, stop = float(s["lo"]) - 3 * h, float(s["hi"]) + 3 * h
    step = (stop - start) / (points - 1)
    grid_x = F.when(F.col("point") == points - 1, F.lit(stop)).otherwise(F.lit(start) + F.col("point") * F.lit(step))
    contrib = hist.select("v", "n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).select(
        "point", (F.col("n") * F.exp(-F.pow((grid_x - F.col("v")) / F.lit(h), 2) / 2)).alias("k"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return contrib.groupBy("point").agg(F.sum("k").alias("k")).select(
        F.col("point").cast("int"), grid_x.alias("x"), (F.col("k") * F.lit(norm)).alias("density"))


def freight_density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density estimate of item freight values on 200 points."""
    return density_curve(read_raw(spark, folder, "shop_order_items"), "freight_value")


def preview_orders(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw orders in file order, unchanged, with their position."""
    o = read_raw(spark, folder, "shop_orders", "position")
    return o.orderBy("position").limit(n).select("position", *[c for c in o.columns if c != "position"])


def title_case_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw city spelling of geolocation, sellers and customers, with its title-case form."""
    texts = (read_raw(spark, folder, "shop_geolocation").select(F.col("geolocation_city").alias("raw_city"))
             .unionByName(read_raw(spark, folder, "shop_sellers").select(F.col("seller_city").alias("raw_city")))
             .unionByName(read_raw(spark, folder, "shop_customers").select(F.col("customer_city").alias("raw_city"))))
    return texts.where(F.col("raw_city").isNotNull()).distinct().select("raw_city", title_case("raw_city").alias("city"))


def high_freight_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items with freight strictly above each threshold: rows, distinct orders and largest freight."""
    items = read_raw(spark, folder, "shop_order_items").where(F.col("freight_value") > min(FREIGHT_THRESHOLDS))
    over = items.select("order_id", "freight_value", F.explode(F.array(*[F.lit(t) for t in FREIGHT_THRESHOLDS]))
                        .alias("threshold")).where(F.col("freight_value") > F.col("threshold"))
    agg = over.groupBy("threshold").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                                        F.max("freight_value").alias("max_freight"))
    levels = spark.createDataFrame([(t,) for t in FREIGHT_THRESHOLDS], "threshold int")
    return levels.join(agg, "threshold", "left").select(
        "threshold", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "max_freight")


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose non-null order_id matches no order: the rows a review load must refuse."""
    reviews = read_raw(spark, folder, "shop_reviews", "position")
    o = orphans(reviews, read_raw(spark, folder, "shop_orders"), "order_id")
    return o.select("position", "review_id", "order_id", "review_score")


def enrichment_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the dimension joins drop, per source table, with the table's total."""
    geo_dim = build_geolocation_dim(spark, folder).select("zip_code")

    def by_zip(name: str, zip_col: str) -> DataFrame:
        t = read_raw(spark, folder, name)
        known = t.join(geo_dim, t[zip_col] == geo_dim["zip_code"], "left").select(geo_dim["zip_code"].isNotNull().alias("k"))
        return known.agg(F.lit(name.removeprefix("shop_").rstrip("s")).alias("table_name"),
                         F.count_if(~F.col("k")).alias("dropped"), F.count(F.lit(1)).alias("total"))

    cats = (build_category_dim(spark, folder).select("product_category_name").distinct()
                              .withColumn("_hit", F.lit(True)))
    products = read_raw(spark, folder, "shop_products").select(
        F.coalesce("product_category_name", F.lit(UNKNOWN_CATEGORY[0])).alias("product_category_name"))
    product = products.join(cats, "product_category_name", "left").agg(
        F.lit("product").alias("table_name"), F.count_if(F.col("_hit").isNull()).alias("dropped"),
        F.count(F.lit(1)).alias("total"))
    codes = (read_raw(spark, folder, "shop_states").select(F.col("sigla")).distinct()
                               .withColumn("_hit", F.lit(True)))
    distinct_geo = read_raw(spark, folder, "shop_geolocation").distinct()
    geolocation = distinct_geo.join(codes, distinct_geo["geolocation_state"] == codes["sigla"], "left").agg(
        F.lit("geolocation").alias("table_name"), F.count_if(F.col("_hit").isNull()).alias("dropped"),
        F.count(F.lit(1)).alias("total"))
    return (by_zip("shop_sellers", "seller_zip_code_prefix").unionByName(by_zip("shop_customers", "customer_zip_code_prefix"))
            .unionByName(product).unionByName(geolocation))


def geocode_flagged_places(spark: SparkSession, folder: str) -> DataFrame:
    """Zips whose first known-state point is still outside the country after the sign fix, and their new place.

    One row per flagged zip: the state and title-cased city used for the lookup, the
    coordinates before and after, and whether the gazetteer knew the place.
    """
    from shopwright.plans.dimensions import geolocation_dim
    geo = read_raw(spark, folder, "shop_geolocation", "position")
    states = read_raw(spark, folder, "shop_states")
    gaz = read_raw(spark, folder, "shop_gazetteer")
    codes = states.select(F.col("sigla").alias("_s"), F.col("nome").alias("_n")).dropDuplicates(["_s"])
    first = (geo.join(codes, F.col("geolocation_state") == F.col("_s"))
             .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code"))
             .agg(F.min(F.struct("position", "geolocation_lat", "geolocation_lng", "geolocation_city", "_n")).alias("r")))
    before = first.select("zip_code", negate_above(F.col("r.geolocation_lat"), 5).alias("lat_before"),
                          negate_above(F.col("r.geolocation_lng"), 0).alias("lng_before"))
    flagged = before.where(outside_bounds("lat_before", "lng_before"))
    after = geolocation_dim(geo, states, gaz)
    return flagged.join(after, "zip_code", "inner").select(
        "zip_code", "state_name", "city", "lat_before", "lng_before", F.col("geolatitud").alias("lat_after"),
        F.col("geolongitud").alias("lng_after"), F.col("geolatitud").isNotNull().alias("found"))
