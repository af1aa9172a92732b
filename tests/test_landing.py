"""Source files with missing values, odd text and broken records."""

from __future__ import annotations

import pytest

from shopwright.sources.files import csv_records, csv_scan, json_records
from shopwright.sources.landing import SOURCE_COLUMNS, ingest_files


def _write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


def test_text_is_kept_and_missing_values_are_null(spark, scratch):
    # Made-up comments with quotes, commas, line breaks, outer spaces and words that only look like missing values.
    _write(f"{scratch}/a.csv", 'id,note,price\n1," say ""hi"", twice\r\nok ",2.50\n2,NA,NaN\n3,"",nan\n4,Nan, 7\n5,null ,\n6,é🙂,1e3\n')
    found = csv_scan(spark, f"{scratch}/a.csv", "id int, note string, price double", multiline=True)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, ' say "hi", twice\r\nok ', 2.5), (2, None, None), (3, None, None), (4, "Nan", 7.0), (5, "null ", None), (6, "é🙂", 1000.0)]


@pytest.mark.parametrize("multiline", [False, True])
def test_broken_records_are_marked(spark, scratch, multiline):
    _write(f"{scratch}/a.csv", "id,note,price\n1,a,2\n2,b\n3,c,4,5\nfour,d,6\n5,,\n")
    found = csv_records(spark, f"{scratch}/a.csv", "id int, note string, price double", multiline).collect()
    assert [(r["id"], r["_record"]) for r in found] == [(1, None), (2, "2,b"), (3, "3,c,4,5"), (None, "four,d,6"), (5, None)]
    assert all(r["_file"].endswith("/a.csv") for r in found)


def test_json_document(spark, scratch):
    _write(f"{scratch}/a.json", '[{"id": 1, "place": {"id": 2, "nome": "x"}},\n {"place": null, "id": 3}]')
    _write(f"{scratch}/b.json", '[{"id": "?"}]')
    found = json_records(spark, f"{scratch}/*.json", "id int, place struct<id: int, nome: string>").orderBy("id").collect()
    assert [(r["id"], r["place"] and tuple(r["place"]), r["_record"] is None) for r in found] == [(None, None, False), (1, (2, "x"), True), (3, None, True)]


def test_delivery_lands_as_typed_tables_with_a_quarantine(spark, scratch):
    for name, columns in SOURCE_COLUMNS.items():
        if name != "shop_states":
            header = ",".join(c.split()[0] for c in columns.split(", "))
            _write(f"{scratch}/{name}.csv", header + "\n")
    _write(f"{scratch}/shop_states.json", '[{"sigla": "SP", "nome": "São Paulo"}]')
    _write(f"{scratch}/shop_sellers.csv", "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,123,são paulo,SP\ns2,12\ns3,,N/A,RJ\n")
    report = {r["table_name"]: tuple(r)[1:] for r in ingest_files(spark, scratch, f"{scratch}/landed", f"{scratch}/bad").collect()}
    assert report.pop("shop_sellers") == (2, 1, 2, 17)
    assert report.pop("shop_states") == (1, 0, 1, 11)
    assert set(report.values()) == {(0, 0, 0, 0)} and len(report) == 9
    landed = spark.read.parquet(f"{scratch}/landed/shop_sellers.parquet")
    assert sorted(tuple(r) for r in landed.collect()) == [("s1", 123, "são paulo", "SP"), ("s3", None, None, "RJ")]
    bad = spark.read.parquet(f"{scratch}/bad").collect()
    assert [(r["table_name"], r["record"], r["source_file"].endswith("shop_sellers.csv")) for r in bad] == [("shop_sellers", "s2,12", True)]
