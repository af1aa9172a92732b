"""Loads, resumes and merges against a scratch warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopwright.operators.joins import drop_orphans
from shopwright.plans.dimensions import build_category_dim
from shopwright.plans.facts import build_closed_deal_fact, build_item_fact, build_order_fact
from shopwright.plans.warehouse import (LOAD_ORDER, KeyViolation, initial_load, merge_customers, merge_reviews,
                                        read_sources)
from shopwright.sources.files import table_exists


def _valid_sources(spark, folder):
    sources = read_sources(spark, folder)
    sources["shop_reviews"] = drop_orphans(sources["shop_reviews"], sources["shop_orders"], "order_id")
    return sources


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_orphan_reviews_stop_the_load_before_any_write(spark, sf0001, scratch):
    sources = _valid_sources(spark, sf0001)
    # A made-up review of an order that does not exist.
    orphan = spark.createDataFrame([("rx", "no-such-order", 3, None, None, "2024-01-01 00:00:00", "2024-01-02 00:00:00",
                                     10_000_000)], sources["shop_reviews"].schema)
    sources["shop_reviews"] = sources["shop_reviews"].unionByName(orphan)
    with pytest.raises(KeyViolation, match="data_review.order_id"):
        initial_load(spark, sources, scratch)
    assert not any(table_exists(spark, f"{scratch}/{t}") for t in LOAD_ORDER)


def test_interrupted_load_resumes_to_the_same_tables(spark, sf0001, scratch):
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    counts = {r["table_name"]: r["row_count"] for r in initial_load(spark, _valid_sources(spark, sf0001), whole).collect()}

    class Stop(Exception):
        pass

    def stop_after_third(name, seen=[]):
        seen.append(name)
        if len(seen) == 3:
            raise Stop()

    with pytest.raises(Stop):
        initial_load(spark, _valid_sources(spark, sf0001), parts, on_table_written=stop_after_third)
    assert not table_exists(spark, f"{parts}/_load_complete")
    resumed = {r["table_name"]: r["row_count"] for r in initial_load(spark, _valid_sources(spark, sf0001), parts).collect()}
    assert resumed == counts
    for t in LOAD_ORDER:
        assert _rows(spark, f"{whole}/{t}") == _rows(spark, f"{parts}/{t}")


def test_finished_load_is_not_repeated(spark, sf0001, scratch):
    initial_load(spark, _valid_sources(spark, sf0001), scratch)
    before = sorted(spark.read.parquet(f"{scratch}/item").inputFiles())
    initial_load(spark, _valid_sources(spark, sf0001), scratch)
    assert sorted(spark.read.parquet(f"{scratch}/item").inputFiles()) == before


def test_customer_merge_inserts_unseen_ids_once(spark, scratch):
    schema = "customer_id string, customer_unique_id string, zip_code int, city string, state_name string"
    spark.createDataFrame([("c1", "u1", 10, "Old", "S")], schema).write.parquet(f"{scratch}/customer")
    geo = spark.createDataFrame([(10, -10.0, -50.0, "Geo City", "S")],
                                "zip_code int, geolatitud double, geolongitud double, city string, state_name string")
    batch = spark.createDataFrame([("c1", "u9", 10, "x", "y"), ("c2", "u2", 10, "x", "y"), ("c3", "u3", 99, "x", "y"),
                                   (None, "u4", 10, "x", "y")],
                                  "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
                                  "customer_city string, customer_state string")
    for _ in range(2):
        out = merge_customers(spark, scratch, batch, geo, "2024-01-15", f"{scratch}/archive")
    assert sorted(tuple(r) for r in out.collect()) == [("c1", "u1", 10, "Old", "S"), ("c2", "u2", 10, "Geo City", "S")]
    archived = spark.read.parquet(f"{scratch}/archive/customer")
    assert archived.where(F.col("load_date") == "2024-01-15").count() == 3


def test_review_merge_numbers_new_pairs_after_the_maximum(spark, scratch):
    schema = "review_id long, source_review_id string, order_id string, review_score int, review_creation_date date"
    spark.createDataFrame([(0, "r0", "o1", 5, None), (1, "r1", "o2", 4, None)], schema).write.parquet(f"{scratch}/data_review")
    batch = spark.createDataFrame(
        [(3, "r1", "o2", 1, "2024-01-01 00:00:00"), (5, "r2", "o9", 1, "2024-01-01 00:00:00"),
         (7, "r3", None, 2, "2024-01-02 00:00:00"), (9, "r4", "o1", 3, "2024-01-03 00:00:00"),
         (11, "r4", "o1", 1, "2024-01-04 00:00:00")],
        "position long, review_id string, order_id string, review_score int, review_creation_date string")
    orders = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    for _ in range(2):
        out = merge_reviews(spark, scratch, batch, orders, "2024-01-15", f"{scratch}/archive")
    got = sorted((r["review_id"], r["source_review_id"], r["order_id"], r["review_score"]) for r in out.collect())
    assert got == [(0, "r0", "o1", 5), (1, "r1", "o2", 4), (2, "r3", None, 2), (3, "r4", "o1", 3)]


@pytest.mark.parametrize("build, parents", [(build_order_fact, ["customer"]), (build_closed_deal_fact, ["seller"]),
                                            (build_item_fact, ["product", "seller"])])
def test_fact_builds_add_missing_parents_once(spark, sf0001, scratch, build, parents):
    keys = {p: {r[0] for r in build(spark, sf0001).select(f"{p}_id").distinct().collect()} - {None} for p in parents}
    for p in parents:
        spark.createDataFrame([(min(keys[p]), "known")], f"{p}_id string, note string").write.parquet(f"{scratch}/{p}")
    for _ in range(2):
        build(spark, sf0001, scratch)
        for p in parents:
            want = sorted((k, "known" if k == min(keys[p]) else None) for k in keys[p])
            assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/{p}").collect()) == want


def test_category_table_is_written_once(spark, sf0001, scratch):
    first = build_category_dim(spark, sf0001, scratch)
    files = spark.read.parquet(f"{scratch}/category_product").inputFiles()
    build_category_dim(spark, sf0001, scratch)
    written = spark.read.parquet(f"{scratch}/category_product")
    assert written.inputFiles() == files and written.count() == first.count()
