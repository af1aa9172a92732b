"""The sales cube, product pairs of large orders, address conflicts and late risks on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shopwright.plans import sales
from shopwright.plans.analytics import build_customer_dim
from shopwright.plans.feedback import conflicting_places
from shopwright.plans.logistics import late_delivery_risk, purchase_features, score_late_risk
from shopwright.sources.raw import read_raw


def _totals(rows):
    """All subtotals of (order, month, state, category, price, freight), one subset after the other."""
    want = {}
    for keep in itertools.product((True, False), repeat=3):
        for order, *keys, price, freight in rows:
            group = want.setdefault(tuple(k if on else None for k, on in zip(keys, keep)), [0, set(), 0.0, 0.0])
            group[0] += 1
            group[1].add(order)
            group[2] += price
            group[3] += freight
    return {k: (n, len(o), p, f) for k, (n, o, p, f) in want.items()}


def test_cube_counts_an_order_once_in_each_total(spark):
    pick = random.Random(4)
    home = {o: (dt.date(2022, pick.randrange(1, 4), 1), pick.choice(["SP", "RJ", "unknown"])) for o in range(80)}
    rows = [(f"o{o}", *home[o], pick.choice(["toys", "books", "unknown"]), float(pick.randrange(9)), 0.5) for o in pick.choices(range(80), k=300)]
    found = sales.cube_sales(spark.createDataFrame(rows, "order_id string, month date, state_name string, category string, price double, freight_value double"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert got == _totals(rows) and found.count() == len(got)


def test_cube_of_the_tables_adds_up(spark, sf0001):
    cube = sales.sales_cube(spark, sf0001).collect()
    items = read_raw(spark, sf0001, "shop_order_items").join(read_raw(spark, sf0001, "shop_orders"), "order_id")
    whole = [r for r in cube if (r["month"], r["state_name"], r["category"]) == (None, None, None)]
    assert [(r["items"], r["orders"]) for r in whole] == [(items.count(), items.select("order_id").distinct().count())]
    states = items.join(build_customer_dim(spark, sf0001), "customer_id", "left").groupBy("state_name").agg(F.sum("price")).collect()
    got = {r["state_name"]: r["revenue"] for r in cube if r["month"] is None and r["category"] is None and r["state_name"]}
    assert got == pytest.approx({s or "unknown": p for s, p in states})


def test_large_orders_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(sales, "PAIRED_AT_ONCE", 7)
    rows = [("big", f"p{i:03d}") for i in range(50)] * 2 + [("o2", "p001"), ("o2", "p000"), ("o3", "p000"), ("o4", None), (None, "p1"), (None, "p2")]
    found = {(r[0], r[1]): r[2] for r in sales.product_pairs(spark.createDataFrame(rows, "order_id string, product_id string")).collect()}
    want = {(a, b): 1 for a, b in itertools.combinations(sorted({p for o, p in rows if o == "big"}), 2)}
    assert found == want | {("p000", "p001"): 2}


def test_address_conflicts(spark):
    people = [("seller", "s1", 1, "SÃO CAÍ / xx", "SP"), ("seller", "s2", 1, "  sao cai\t", "RJ"), ("customer", "c1", 1, "São Caio", "SP"),
              ("customer", "c2", 2, "anything", "SP"), ("customer", "c3", 2, "anything", "??"), ("customer", "c4", 9, "x", "??")]
    places = spark.createDataFrame([(1, "Sao Cai", "São Paulo"), (2, None, "São Paulo")], "zip_code int, city string, state_name string")
    states = spark.createDataFrame([("SP", "São Paulo"), ("RJ", "Rio")], "sigla string, nome string")
    found = conflicting_places(spark.createDataFrame(people, "source string, id string, zip_code int, stated_city string, stated_state string"), places, states)
    assert {r["id"]: (r["city_differs"], r["state_differs"]) for r in found.collect()} == {"s2": (False, True), "c1": (True, False), "c3": (False, True)}


def test_late_risk_ranks_and_is_calibrated(spark, data_root):
    rows = [r for r in late_delivery_risk(spark, f"{data_root}/sf0.1").collect()]
    assert all(0 <= r["late_risk"] <= 1 for r in rows)
    known = [r for r in rows if r["was_late"] is not None]
    late, fine = (np.sort([r["late_risk"] for r in known if r["was_late"] is kind]) for kind in (True, False))
    below = (np.searchsorted(fine, late, "left") + np.searchsorted(fine, late, "right")) / 2
    assert below.mean() / len(fine) >= 0.7
    assert abs(np.mean([r["late_risk"] for r in known]) - len(late) / len(known)) <= 0.05


def test_later_events_change_no_risk(spark, sf001):
    tables = {name: read_raw(spark, sf001, f"shop_{name}") for name in ("orders", "order_items", "customers", "sellers")}
    new = F.col("order_purchase_timestamp") >= "2023-01-01"
    changed = dict(tables, orders=tables["orders"].withColumn(
        "order_delivered_customer_date", F.when(new, F.lit("2023-01-02 00:00:00")).otherwise(F.col("order_delivered_customer_date")))
        .withColumn("order_status", F.when(new, F.lit("canceled")).otherwise(F.col("order_status"))))
    risks = [{r["order_id"]: r["late_risk"] for r in score_late_risk(purchase_features(*t.values()), "2023-01-01").collect()} for t in (tables, changed)]
    assert risks[0] and risks[0] == pytest.approx(risks[1])


def test_risks_after_a_query_with_observed_metrics(spark, sf001):
    seen = Observation()
    spark.range(10).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    risks = [r["late_risk"] for r in late_delivery_risk(spark, sf001).collect()]
    assert seen.get == {"n": 10} and risks and all(0 <= r <= 1 for r in risks)


def test_without_past_outcomes_all_risks_are_equal(spark, sf0001):
    tables = [read_raw(spark, sf0001, f"shop_{name}") for name in ("orders", "order_items", "customers", "sellers")]
    assert {r["late_risk"] for r in score_late_risk(purchase_features(*tables), "2000-01-01").collect()} == {0.5}
