"""The warehouse: ten tables, their keys, the initial load, exports and incremental merges.

Tables are Parquet folders under a warehouse root. Parquet tables cannot enforce keys, so
the load checks them itself: every primary key must be non-null and unique, and every
non-null foreign key must have a parent. A load builds all ten tables, adds key-only parent
rows, gives them their declared types (see ``tables``), stages them as Parquet under the checkpoint
directory (cutting lineage, so validation and writing never recompute them), validates, and only then
writes them parents first. A log row is appended after each table and a completion marker is written last, so a stopped load resumes where it stopped and a finished load is
never repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.operators.joins import drop_orphans
from shopwright.operators.keys import (complete_members, count_foreign_key_violations, count_primary_key_violations,
                                       infer_members, is_key_only, new_keys)
from shopwright.operators.ranking import global_position
from shopwright.operators.repair import repair_orders
from shopwright.plans.dimensions import category_dim, customer_dim, geolocation_dim, product_dim, seller_dim
from shopwright.plans.facts import closed_deal_fact, item_fact, parse_orders, payment_fact, review_fact
from shopwright.plans.tables import TABLES
from shopwright.session import fresh_dir, materialize
from shopwright.sources.files import csv_sink, current_path, dated_snapshot, stage_batch, table_exists, write_version
from shopwright.sources.raw import RAW_TABLES, read_raw

# Tables in load order, their primary keys, and their foreign keys as (child table, column, parent table).
LOAD_ORDER = tuple(TABLES)
PRIMARY_KEYS = {name: table.key for name, table in TABLES.items()}
FOREIGN_KEYS = tuple((name, column, parent) for name, table in TABLES.items() for column, parent in table.parents.items())
# Raw sources that are numbered by file position when read.
POSITIONED = {"shop_categories", "shop_geolocation", "shop_closed_deals", "shop_reviews", "shop_payments",
              "shop_order_items"}
LOG_TABLE = "_load_log"
DONE_TABLE = "_load_complete"


class KeyViolation(RuntimeError):
    """Raised when a table breaks a primary or foreign key; nothing has been written."""


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All raw sources of a folder, with file positions where the builders number rows."""
    return {name: read_raw(spark, folder, name, "position" if name in POSITIONED else None) for name in RAW_TABLES}


def build_tables(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten warehouse tables built from raw sources, without inferred parent rows."""
    cats = category_dim(sources["shop_categories"])
    geo = geolocation_dim(sources["shop_geolocation"], sources["shop_states"], sources["shop_gazetteer"])
    orders, _ = repair_orders(parse_orders(sources["shop_orders"]))
    return {
        "category_product": cats,
        "geolocation": geo,
        "seller": seller_dim(sources["shop_sellers"], geo),
        "closed_deal": closed_deal_fact(sources["shop_closed_deals"]),
        "customer": customer_dim(sources["shop_customers"], geo),
        "data_order": orders,
        "data_review": review_fact(sources["shop_reviews"]),
        "product": product_dim(sources["shop_products"], cats),
        "payment": payment_fact(sources["shop_payments"]),
        "item": item_fact(sources["shop_order_items"]),
    }


def add_inferred_parents(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add one key-only row per distinct missing key: customers of orders, sellers of deals and
    items, products of items."""
    out = dict(tables)
    out["customer"] = tables["customer"].unionByName(infer_members(tables["customer"], tables["data_order"], "customer_id"))
    seller_refs = tables["closed_deal"].select("seller_id").unionByName(tables["item"].select("seller_id"))
    out["seller"] = tables["seller"].unionByName(infer_members(tables["seller"], seller_refs, "seller_id"))
    out["product"] = tables["product"].unionByName(infer_members(tables["product"], tables["item"], "product_id"))
    return out


def key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per primary key (null or repeated keys, every such row) and per foreign key
    (non-null values without a parent), one row each."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        parts.append(count_primary_key_violations(tables[table], key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("primary").alias("kind"),
            F.lit(None).cast("string").alias("parent_table"), "violations"))
    for child, col, parent in FOREIGN_KEYS:
        parts.append(count_foreign_key_violations(tables[child], col, tables[parent], col).select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), F.lit("foreign").alias("kind"),
            F.lit(parent).alias("parent_table"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_path(root, DONE_TABLE)).select("table_name", "row_count")


def initial_load(spark: SparkSession, sources: Mapping[str, DataFrame], root: str,
                 on_table_written: Callable[[str], None] | None = None) -> DataFrame:
    """Load the ten tables under ``root`` once; resume a stopped load; skip a finished one.

    Returns one row per table with its row count. Raises ``KeyViolation`` (writing nothing)
    when any key is broken after parent inference. ``on_table_written`` is called with each
    table name once that table and its log row are written (progress reporting).
    """
    if table_exists(spark, _path(root, DONE_TABLE)):
        return _counts(spark, root)
    done = set()
    if table_exists(spark, _path(root, LOG_TABLE)):
        done = {r["table_name"] for r in spark.read.parquet(_path(root, LOG_TABLE)).select("table_name").collect()}
    tables = add_inferred_parents(build_tables(sources))
    tables = {name: materialize(stage_batch(df, TABLES[name].schema), f"load-{name}") for name, df in tables.items()}
    bad = key_report(tables).where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']} ({r['kind']}): {r['violations']}" for r in bad)
        raise KeyViolation(f"key violations, nothing written: {detail}")
    counts = []
    for name in LOAD_ORDER:
        df = tables[name]
        if name not in done:
            df.write.mode("overwrite").parquet(_path(root, name))
            spark.createDataFrame([(name,)], "table_name string").write.mode("append").parquet(_path(root, LOG_TABLE))
            if on_table_written:
                on_table_written(name)
        counts.append(spark.read.parquet(_path(root, name)).agg(F.lit(name).alias("table_name"),
                                                                F.count(F.lit(1)).alias("row_count")))
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    summary.write.mode("overwrite").parquet(_path(root, DONE_TABLE))
    return _counts(spark, root)


def export_normalized(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write each table as CSV with a header under ``out/<table>``, leaving existing exports alone.

    An existing export is not recomputed (write mode 'ignore' never runs the plan). Returns
    the number of data rows in each export, read back from the files.
    """
    counts = []
    for name in LOAD_ORDER:
        path = _path(out, name)
        if not table_exists(spark, path, "csv"):
            csv_sink(tables[name], path, mode="ignore")
        back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
        counts.append(back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# Incremental merges: the warehouse table is the state; only unseen keys are inserted.

def merge_customers(spark: SparkSession, root: str, batch: DataFrame, geo_dim: DataFrame, run_date: str,
                    archive: str) -> DataFrame:
    """Enrich a customer batch, archive it under ``run_date``, insert customers with unseen ids.

    Returns the customer table after the merge. Replaying the batch inserts nothing.
    """
    target_path = current_path(spark, _path(root, "customer"))
    target = spark.read.parquet(target_path)
    enriched = stage_batch(customer_dim(batch, geo_dim), target.schema)
    dated_snapshot(enriched, _path(archive, "customer"), run_date)
    staged = spark.read.parquet(_path(archive, "customer")).where(F.col("load_date") == F.lit(run_date).cast("date"))
    fresh = new_keys(stage_batch(staged, target.schema), target, "customer_id").dropDuplicates(["customer_id"])
    fresh.write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)


def complete_customers(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Fill the key-only customers that orders brought in from a later batch, and insert its new customers.

    ``batch`` has the columns of the customer table, of which a whole new version is written. Returns it with
    ``origin``: 'loaded' for rows that were complete before, 'completed', 'key_only' for those that still wait,
    and 'inserted'. Complete rows never change, so a second run leaves every row as it is.
    """
    path = _path(root, "customer")
    before = spark.read.parquet(current_path(spark, path))
    after = spark.read.parquet(write_version(complete_members(before, stage_batch(batch, before.schema), "customer_id"), path))
    was = before.select(F.col("customer_id").alias("_id"), is_key_only(before, "customer_id").alias("_open"))
    origin = (F.when(F.col("_open").isNull(), "inserted").when(~F.col("_open"), "loaded")
              .when(is_key_only(after, "customer_id"), "key_only").otherwise("completed"))
    return after.join(was, F.col("customer_id") == F.col("_id"), "left").select(*after.columns, origin.alias("origin"))


def merge_orders(spark: SparkSession, root: str, batch: DataFrame, run_date: str, archive: str) -> DataFrame:
    """Repair an order batch with its own stage means, archive it, add key-only customers for
    unknown customer ids of the inserted orders, and insert orders with unseen ids."""
    target_path = _path(root, "data_order")
    target = spark.read.parquet(target_path)
    repaired, _ = repair_orders(parse_orders(batch))
    dated_snapshot(stage_batch(repaired, target.schema), _path(archive, "data_order"), run_date)
    staged = spark.read.parquet(_path(archive, "data_order")).where(F.col("load_date") == F.lit(run_date).cast("date"))
    fresh = new_keys(stage_batch(staged, target.schema), target, "order_id").dropDuplicates(["order_id"])
    fresh = materialize(fresh, "order-delta")
    customers_path = current_path(spark, _path(root, "customer"))
    customers = spark.read.parquet(customers_path)
    infer_members(customers, fresh, "customer_id").write.mode("append").parquet(customers_path)
    fresh.write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)


def merge_reviews(spark: SparkSession, root: str, batch: DataFrame, orders: DataFrame, run_date: str,
                  archive: str) -> DataFrame:
    """Insert a review batch: archive it, drop reviews of unknown orders, add unseen
    (source id, order) pairs numbered after the current largest review id in batch file order.

    ``batch`` carries ``position`` (its file order); ``orders`` lists known order ids.
    """
    target_path = _path(root, "data_review")
    target = spark.read.parquet(target_path)
    dated_snapshot(batch, _path(archive, "data_review"), run_date)
    staged = spark.read.parquet(_path(archive, "data_review")).where(
        F.col("load_date") == F.lit(run_date).cast("date")).drop("load_date")
    known = drop_orphans(staged, orders.select("order_id"), "order_id")
    rows = review_fact(known).withColumnRenamed("review_id", "batch_position")
    seen = target.select(F.col("source_review_id").alias("_s"), F.col("order_id").alias("_o"))
    unseen = rows.join(seen, F.col("source_review_id").eqNullSafe(F.col("_s")) & F.col("order_id").eqNullSafe(F.col("_o")),
                       "left_anti")
    first = unseen.groupBy("source_review_id", "order_id").agg(
        F.min(F.struct("batch_position", "review_score", "review_creation_date")).alias("r")).select(
        "source_review_id", "order_id", "r.*")
    first = materialize(first, "review-delta")
    start = target.agg(F.coalesce(F.max("review_id"), F.lit(-1)).alias("_max"))
    numbered = global_position(first, [F.col("batch_position").asc()], "_k").crossJoin(start)  # start: one row
    fresh = numbered.select((F.col("_max") + F.col("_k")).alias("review_id"), "source_review_id", "order_id",
                            "review_score", "review_creation_date")
    stage_batch(fresh, target.schema).write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)


# Jobs over a folder of raw sources.

def key_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key violations of the ten built tables before any parent inference."""
    return key_report(build_tables(read_sources(spark, folder)))


def export_normalized_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the ten built tables as CSV under ``out``, or a fresh folder under the session's work
    folder. Nothing is built if all of them are there."""
    out = out or fresh_dir(spark, "export")
    complete = all(table_exists(spark, _path(out, name), "csv") for name in LOAD_ORDER)
    return export_normalized(spark, {} if complete else build_tables(read_sources(spark, folder)), out)
