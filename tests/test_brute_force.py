"""Queries without a reference statement, checked against brute-force answers on the sources."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shopwright.plans import analytics, exploration
from tests.compare import duckdb_result


def test_approx_top_products_reporting_rules(spark, sf001):
    counts = duckdb_result(sf001, "SELECT product_id, count(*) AS n FROM shop_order_items GROUP BY 1")
    total = int(counts["n"].sum())
    exact = dict(zip(counts["product_id"], counts["n"]))
    got = {r["product_id"]: r["items"] for r in analytics.approx_top_products(spark, sf001).collect()}
    for p, n in exact.items():
        if n > 0.005 * total:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= 0.004 * total
        assert exact[p] <= est <= exact[p] + 0.001 * total


def test_approx_monthly_buyers_within_five_percent(spark, sf001):
    exact = duckdb_result(sf001, """
        SELECT CAST(date_trunc('month', strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
               count(*) AS orders, count(DISTINCT c.customer_unique_id) AS buyers
        FROM shop_orders o JOIN shop_customers c USING (customer_id) GROUP BY 1""")
    want = {str(m)[:10]: (o, b) for m, o, b in zip(exact["month"], exact["orders"], exact["buyers"])}
    got = {str(r["month"]): (r["orders"], r["buyers"]) for r in analytics.approx_monthly_buyers(spark, sf001).collect()}
    assert set(got) == set(want)
    for m, (orders, buyers) in got.items():
        assert orders == want[m][0]
        assert abs(buyers - want[m][1]) <= 0.05 * want[m][1]


def _delivery_days(spark, folder):
    rows = analytics._delivery_days(spark, folder).collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r["state_name"], []).append(r["days"])
    return {s: np.sort(np.array(v)) for s, v in by_state.items()}


def test_delivery_percentiles_exact_and_approximate(spark, sf001):
    days = _delivery_days(spark, sf001)
    exact = {r["state_name"]: r for r in analytics.delivery_days_by_state(spark, sf001).collect()}
    approx = {r["state_name"]: r for r in analytics.approx_delivery_percentiles(spark, sf001).collect()}
    assert set(exact) == set(approx) == set(days)
    for state, v in days.items():
        n = len(v)
        assert exact[state]["orders"] == approx[state]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            assert exact[state][col] == pytest.approx(np.percentile(v, q * 100), rel=1e-12)
            lo = v[max(0, math.floor((q - 0.01) * n))]
            hi = v[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= approx[state][col] <= hi


def test_freight_histogram_counts_every_value_once(spark, sf001):
    values = duckdb_result(sf001, "SELECT freight_value FROM shop_order_items WHERE freight_value IS NOT NULL")
    v = np.sort(values["freight_value"].to_numpy())
    bins = sorted(exploration.freight_histogram(spark, sf001).collect(), key=lambda r: r["bin"])
    assert sum(b["count"] for b in bins) == len(v)
    assert bins[0]["lower"] == v[0] and bins[-1]["upper"] == v[-1]
    for b in bins:
        inside = ((v >= b["lower"]) & (v < b["upper"])) | ((b["bin"] == len(bins) - 1) & (v == b["upper"]))
        assert int(inside.sum()) == b["count"]
