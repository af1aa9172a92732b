"""CSV exports hold the built tables and are left alone afterwards."""

from shopwright.plans import warehouse


def test_counts_equal_those_of_the_built_tables(spark, sf0001, scratch, monkeypatch):
    built = {k: t.count() for k, t in warehouse.build_tables(warehouse.read_sources(spark, sf0001)).items()}
    count = lambda: {r["table_name"]: r["row_count"] for r in warehouse.export_normalized_tables(spark, sf0001, scratch).collect()}
    assert count() == built
    monkeypatch.setattr(warehouse, "build_tables", None)  # a second run builds nothing
    assert count() == built
