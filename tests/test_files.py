"""CSV export and scan, and routing of the drop folder."""

import os

from pyspark.sql import functions as F

from shopwright.plans.tables import TABLES
from shopwright.sources.files import csv_scan, csv_sink
from shopwright.sources.landing import SOURCE_COLUMNS
from shopwright.streaming.delta_folder import _in_file_order, process_drop_folder, read_batch, routed


def test_csv_round_trip(spark, scratch):
    rows = [(1, " a "), (2, 'say "hi", twice'), (3, "two\nlines"), (4, None)]
    csv_sink(spark.createDataFrame(rows, "k int, v string"), f"{scratch}/out")
    found = csv_scan(spark, f"{scratch}/out", "k int, v string", multiline=True)
    assert sorted(tuple(r) for r in found.collect()) == rows


def test_only_exact_names_are_routed():
    names = ("customer.csv", "customer_feedback.csv", "customers.csv", "customer", "customer.csv.bak", "day2/data_review.csv",
             "day2/customer.csv", "day1/data_order.csv", "a/b/customer.csv")
    for drop in ("/x/drop", "file:///x/drop/", "hdfs://host/drop"):
        seen = drop.rstrip("/").replace("file:///", "file:/")
        found = routed(drop, [f"{seen}/{name}" for name in names])
        assert [b[:2] for b in found] == [("", "customer"), ("day1", "data_order"), ("day2", "customer"), ("day2", "data_review")]
        assert found[1][2] == f"{drop.rstrip('/')}/day1/data_order.csv"


def test_folder_of_part_files_is_one_batch_in_file_order(spark, scratch):
    # Made-up review texts with quotes, commas and line breaks.
    rows = [(f"r{i}", None if i % 3 else f'line {i},\n"next"') for i in range(40)]
    csv_sink(spark.createDataFrame(rows, "id string, note string").repartitionByRange(4, F.substring("id", 2, 9).cast("int"))
             .sortWithinPartitions(F.substring("id", 2, 9).cast("int")), f"{scratch}/drop/data_review.csv")
    found = _in_file_order(read_batch(spark, f"{scratch}/drop/data_review.csv", "id string, note string")).orderBy("position")
    assert [tuple(r) for r in found.collect()] == [(*row, i) for i, row in enumerate(rows)]


def test_deliveries_of_two_days_load_in_order_and_once(spark, scratch):
    """Made-up deliveries: the second day repeats the names of the first, and a review comes before its order."""
    write = lambda table, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/root/{table}")
    write("customer", [("c0", "u0", 1, "X", "S")], TABLES["customer"].schema)
    write("data_order", [], TABLES["data_order"].schema)
    write("data_review", [], TABLES["data_review"].schema)
    geo = spark.createDataFrame([(1, 0.0, 0.0, "X", "S")], TABLES["geolocation"].schema)
    schemas = {"customer": SOURCE_COLUMNS["shop_customers"], "data_order": SOURCE_COLUMNS["shop_orders"], "data_review": SOURCE_COLUMNS["shop_reviews"]}

    def deliver(day, customer, order, reviewed):
        os.makedirs(f"{scratch}/drop/{day}")
        at = "2024-01-01 00:00:00"
        for table, row in (("customer", f"{customer},u,1,x,S"), ("data_order", f"{order},{customer},created,{at},,,,{at}"),
                           ("data_review", f"r{day},{reviewed},5,,ok,{at},{at}")):
            with open(f"{scratch}/drop/{day}/{table}.csv", "w") as f:
                f.write(",".join(c.split()[0] for c in schemas[table].split(", ")) + f"\n{row}\n")

    def run():
        counts = process_drop_folder(spark, f"{scratch}/drop", f"{scratch}/root", f"{scratch}/archive", f"{scratch}/ck", geo, schemas, "2024-01-15")
        return {r["table_name"]: r["row_count"] for r in counts.collect()}

    deliver("1", "c1", "o1", "o1")
    assert run() == {"customer": 2, "data_order": 1, "data_review": 1}
    deliver("3", "c3", "o3", "o2")
    deliver("2", "c2", "o2", "o3")  # its review names an order that only the next delivery brings
    for _ in range(2):
        assert run() == {"customer": 4, "data_order": 3, "data_review": 2}
    assert {r["order_id"] for r in spark.read.parquet(f"{scratch}/root/data_review").collect()} == {"o1", "o2"}
    assert sorted(os.listdir(f"{scratch}/archive")) == ["delivery=1", "delivery=2", "delivery=3"]
