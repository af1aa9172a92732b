"""Dimension history, table versions and the completion of key-only customers."""

from __future__ import annotations

import datetime as dt

import pytest

from shopwright.plans.history import as_of_load_dates
from shopwright.plans.warehouse import complete_customers, merge_customers
from shopwright.sources.files import current_path, write_version

ARCHIVES = "seller_id string, load_stamp string, zip_code long, city string"

def test_rows_in_force_on_each_load_date(spark):
    # Made-up archives: a repeated row, a later row without a city, and marks that are no dates.
    rows = [("a", "5_3_2022", 1, "X"), ("a", "5_3_2022", 1, "X"), ("a", "10_12_2022", 2, None), ("b", "6_3_2022", 3, "Y"),
            ("b", "31_2_2022", 9, "Z"), ("b", "07_3_2022", 9, "Z"), ("b", None, 9, "Z"), ("c", "soon", 9, "Z")]
    found = as_of_load_dates(spark.createDataFrame(rows, ARCHIVES), "seller_id").collect()
    d1, d2, d3 = dt.date(2022, 3, 5), dt.date(2022, 3, 6), dt.date(2022, 12, 10)
    assert sorted(tuple(r) for r in found) == [(d1, "a", 1, "X", d1), (d2, "a", 1, "X", d1), (d2, "b", 3, "Y", d2), (d3, "a", 2, None, d3), (d3, "b", 3, "Y", d2)]


CUSTOMERS = "customer_id string, customer_unique_id string, zip_code int, city string, state_name string"


def test_key_only_customers_are_completed_once(spark, scratch):
    old = [("c1", "u1", 1, "Old", "S"), ("c2", None, None, None, None), ("c3", None, None, None, None), ("c4", None, 4, None, None)]
    spark.createDataFrame(old, CUSTOMERS).write.parquet(f"{scratch}/customer")
    batch = spark.createDataFrame([("c1", "u9", 9, "New", "T"), ("c2", "u2", 2, "Two", "T"), ("c2", "u2", 2, "Two", "T"),
                                   ("c4", "u9", 9, "New", "T"), ("c5", "u5", 5, None, "T"), (None, "u6", 6, "x", "y")], CUSTOMERS)
    want = [("c1", "u1", 1, "Old", "S"), ("c2", "u2", 2, "Two", "T"), ("c3", None, None, None, None), ("c4", None, 4, None, None), ("c5", "u5", 5, None, "T")]
    for origins in (["loaded", "completed", "key_only", "loaded", "inserted"], ["loaded", "loaded", "key_only", "loaded", "loaded"]):
        found = sorted((tuple(r) for r in complete_customers(spark, scratch, batch).collect()), key=lambda r: r[0])
        assert found == [(*row, origin) for row, origin in zip(want, origins)]
    # later merges go on with the new version
    geo = spark.createDataFrame([(7, 0.0, 0.0, "Seven", "S")], "zip_code int, geolatitud double, geolongitud double, city string, state_name string")
    late = spark.createDataFrame([("c3", "u3", 7), ("c6", "u6", 7)], "customer_id string, customer_unique_id string, customer_zip_code_prefix int")
    merged = merge_customers(spark, scratch, late, geo, "2024-01-15", f"{scratch}/archive")
    assert sorted(merged.collect(), key=lambda r: r[0]) == [*want, ("c6", "u6", 7, "Seven", "S")]


def test_a_stopped_write_leaves_the_table(spark, scratch):
    path = f"{scratch}/t"
    spark.range(3).write.parquet(path)
    write_version(spark.read.parquet(path).selectExpr("id + 10 as id"), path)
    with pytest.raises(Exception, match="made to fail"):
        write_version(spark.read.parquet(current_path(spark, path)).selectExpr("if(id < 0, id, raise_error('made to fail')) as id"), path)
    assert sorted(r[0] for r in spark.read.parquet(current_path(spark, path)).collect()) == [10, 11, 12]
