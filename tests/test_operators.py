"""Hand-computed cases for the column helpers, statistics, repairs and key operators."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwright.functions.columns import percent_of, round_to_second, title_case
from shopwright.functions.stats import box_stats, exact_quantiles, fence_flags
from shopwright.operators.joins import drop_orphans
from shopwright.operators.keys import infer_members, insert_new
from shopwright.operators.profile import distinct_with_null, shortest_decimal_text
from shopwright.operators.ranking import global_position
from shopwright.operators.repair import repair_coordinates, repair_orders
from shopwright.plans.analytics import frequent_values
from shopwright.plans.facts import closed_deal_fact

T0 = dt.datetime(2021, 1, 1, 0, 0, 0)
ORDER_SCHEMA = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
                "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")


def _h(hours):
    return None if hours is None else T0 + dt.timedelta(hours=hours)


def test_order_repair_worked_example(spark):
    # (approved, carrier, delivered) in hours after purchase.
    cases = [("o1", "delivered", 2, 26, 74), ("o2", "delivered", 4, 28, 100), ("o3", "delivered", 6, 30, 78),
             ("o4", "delivered", 240, 36, 84), ("o5", "delivered", 4, 1, 73), ("o6", "delivered", 4, 28, 20),
             ("o7", "delivered", None, None, None), ("o8", "canceled", None, None, None)]
    rows = [(o, "c", s, T0, _h(a), _h(c), _h(d), _h(200)) for o, s, a, c, d in cases]
    repaired, stats = repair_orders(spark.createDataFrame(rows, ORDER_SCHEMA))
    assert [round(s["mean_micros"] / 3.6e9, 6) for s in stats] == [4.0, 25.6, 51.88]
    got = {r["order_id"]: (r["order_approved_at"], r["order_delivered_carrier_date"], r["order_delivered_customer_date"])
           for r in repaired.collect()}
    assert got["o1"] == (_h(2), _h(26), _h(74))
    assert got["o4"] == (_h(4), _h(36), _h(84))
    assert got["o5"] == (_h(4), _h(29.6), _h(73))
    assert got["o6"] == (_h(4), _h(28), _h(79.88))
    assert got["o7"] == (_h(4), _h(29.6), _h(81.48))
    assert got["o8"] == (None, None, None)


def test_title_case(spark):
    df = spark.createDataFrame([("mogi-guacu",), ("SÃO d'oeste",), ("4o centenario",), (None,), ("",)], "c string")
    got = [r[0] for r in df.select(title_case("c")).collect()]
    assert got == ["Mogi-Guacu", "São D'Oeste", "4O Centenario", None, ""]
    twice = df.select(title_case(title_case("c"))).collect()
    assert [r[0] for r in twice] == got


def test_round_to_second_ties_to_even(spark):
    df = spark.createDataFrame([(T0 + dt.timedelta(seconds=s),) for s in (0.5, 1.5, 1.4, 2.500001)], "t timestamp_ntz")
    got = [r[0] for r in df.select(round_to_second("t")).collect()]
    assert got == [T0, T0 + dt.timedelta(seconds=2), T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=3)]


def test_percent_of(spark):
    df = spark.createDataFrame([(5.0, 20.0), (5.0, 0.0), (5.0, None)], "f double, p double")
    assert [r[0] for r in df.select(percent_of("f", "p")).collect()] == [25.0, None, None]


def test_quartiles_fences_and_outliers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = exact_quantiles(df, "x", [0.25, 0.5, 0.75]).collect()[0]
    assert (q["q0"], q["q1"], q["q2"], q["n"]) == (1.75, 2.5, 4.75, 4)
    b = box_stats(df, "x").collect()[0]
    assert (b["lower"], b["upper"], b["outliers"], b["lower_whisker"], b["upper_whisker"]) == (-2.75, 9.25, 1, 1.0, 3.0)
    flags = [r["is_outlier"] for r in fence_flags(df, "x").orderBy(F.col("x").asc_nulls_last()).collect()]
    assert flags == [False, False, False, True, False]


def test_distinct_and_duplicates_count_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "v string")
    row = df.agg(distinct_with_null("v").alias("d"), F.count(F.lit(1)).alias("n")).collect()[0]
    assert (row["d"], row["n"] - row["d"]) == (2, 2)


def test_repair_coordinates(spark):
    dim = spark.createDataFrame([(1, 23.0, 46.0, "A", "S"), (2, 5.0, -60.0, "A", "S"), (3, -33.0, -73.0, "A", "S"),
                                 (4, -10.0, -8.0, "Known", "S"), (5, -10.0, -8.0, "Lost", "S")],
                                "zip_code int, geolatitud double, geolongitud double, city string, state_name string")
    gaz = spark.createDataFrame([("S", "Known", -12.5, -50.0)], "state_name string, city string, latitude double, longitude double")
    got = {r["zip_code"]: (r["geolatitud"], r["geolongitud"]) for r in repair_coordinates(dim, gaz).collect()}
    assert got == {1: (-23.0, -46.0), 2: (5.0, -60.0), 3: (-33.0, -73.0), 4: (-12.5, -50.0), 5: (None, None)}


def test_closed_deal_ids_keep_gaps(spark):
    deals = spark.createDataFrame([(0, "m0", "s0", "2022-01-01 00:00:00", "x"), (1, "m1", "s1", "2022-01-02 00:00:00", None),
                                   (2, "m2", "s2", "2022-01-03 00:00:00", "y")],
                                  "position long, mql_id string, seller_id string, won_date string, business_segment string")
    assert [r["closed_id"] for r in closed_deal_fact(deals).orderBy("closed_id").collect()] == [0, 2]


def test_insert_new_is_insert_only_and_replay_safe(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string")
    once = insert_new(target, batch, "k")
    assert sorted(once.collect()) == [(1, "a"), (2, "c")]
    assert sorted(insert_new(once, batch, "k").collect()) == [(1, "a"), (2, "c")]


def test_infer_members_adds_distinct_key_only_rows(spark):
    dim = spark.createDataFrame([("s1", "x")], "seller_id string, city string")
    facts = spark.createDataFrame([("s1",), ("s2",), ("s2",), (None,)], "seller_id string")
    assert infer_members(dim, facts, "seller_id").collect() == [("s2", None)]


def test_drop_orphans_keeps_null_keys(spark):
    orders = spark.createDataFrame([("o1",)], "order_id string")
    reviews = spark.createDataFrame([("r1", "o1"), ("r2", "o9"), ("r3", None)], "review_id string, order_id string")
    assert sorted(r["review_id"] for r in drop_orphans(reviews, orders, "order_id").collect()) == ["r1", "r3"]


def test_frequent_values_bounds(spark):
    rnd = random.Random(7)
    # Made-up skewed keys: one key holds a third of the rows, a few are frequent, the rest rare.
    keys = ["hot"] * 3000 + [f"warm{i}" for i in range(10) for _ in range(120)] + [f"k{rnd.randrange(5000)}" for _ in range(5000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "p string").repartition(8)
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    n = len(keys)
    found = {r["p"]: r["count"] for r in frequent_values(df, "p", share=0.01, tracked=1000).collect()}
    assert {k for k, c in exact.items() if c > n / 100} <= set(found)
    assert all(exact[k] <= c <= exact[k] + n / 200 for k, c in found.items())


def test_global_position_matches_sorted_order(spark):
    rnd = random.Random(3)
    rows = [(f"u{i:05d}", rnd.randrange(20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, x int")
    got = {r["id"]: r["k"] for r in global_position(df, [F.col("x").desc(), F.col("id").asc()], "k", partitions=7).collect()}
    want = {rid: i + 1 for i, (rid, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == want


def test_global_position_with_other_columns(spark):
    df = spark.range(400_000).select(F.xxhash64("id").alias("x"), F.sha2(F.col("id").cast("string"), 256).alias("note"), "id")
    got = global_position(df, [F.col("x").asc()], "k", partitions=16)
    ends = got.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first()
    assert tuple(ends) == (1, 400_000, 400_000)
    after = got.select((F.col("k") - 1).alias("k"), F.col("x").alias("next"))
    assert got.join(after, "k").where("x >= next").count() == 0


@pytest.mark.parametrize("groups", [["g"], []])
def test_quantiles_of_tied_and_skewed_values(spark, groups):
    rnd = random.Random(11)
    # Made-up groups: one holds most rows, with many repeated values; one has no name.
    rows = [("big", float(rnd.randrange(500)) / 7) for _ in range(6000)] + [("big", 3.5)] * 4000 + [("small", rnd.random()) for _ in range(7)]
    rows += [("one", 3.0), (None, 1.0), (None, 2.0), ("small", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    found = exact_quantiles(df, "v", [0.0, 0.5, 0.9, 1.0], groups).collect()
    names = {g for g, _ in rows} if groups else {"all"}
    assert len(found) == len(names)
    for r in found:
        vals = np.array([v for g, v in rows if v is not None and (not groups or g == r["g"])])
        assert r["n"] == len(vals)
        assert [r[f"q{i}"] for i in range(4)] == pytest.approx(np.percentile(vals, [0, 50, 90, 100]), rel=1e-12)


def test_quantiles_without_values(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert [tuple(r) for r in exact_quantiles(df, "v", [0.5]).collect()] == [(None, None)]


def test_decimal_text_has_no_exponent(spark):
    values = {0.0: "0.0", 250000.0: "250000.0", 12345678.9: "12345678.9", 5e7: "50000000.0", 0.00025: "0.00025", -1.5e8: "-150000000.0", 0.1: "0.1"}
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r["v"]: r["t"] for r in df.select("v", shortest_decimal_text("v").alias("t")).collect()} == values
