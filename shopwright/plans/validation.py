"""Screening raw fact sources against their declared schema and value domains.

Each rule is a boolean column; one pass per table evaluates all of them, counts the rows
breaking each rule (a row breaking a rule twice counts once) and, when asked, writes every
row that breaks any rule to a quarantine table together with the names of the rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import is_bad_ts
from shopwright.sources.raw import read_raw

# Order statuses the source system uses, compared exactly.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")
SCORE_RANGE = (1, 5)


def _any(cols: list[Column]) -> Column:
    return F.coalesce(reduce(lambda a, b: a | b, cols), F.lit(False))


def _amount_bad(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) < 0)


def source_rules(table: str) -> dict[str, Column]:
    """The rules that apply to one raw source, as rule name -> 'row breaks it' column."""
    if table == "shop_orders":
        ts = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date", "order_estimated_delivery_date"]
        return {"bad_timestamp": _any([is_bad_ts(c) for c in ts]),
                "null_key": F.col("order_id").isNull(),
                "unknown_status": F.coalesce(~F.col("order_status").isin(*ORDER_STATUSES), F.lit(True))}
    if table == "shop_order_items":
        return {"bad_timestamp": is_bad_ts("shipping_limit_date"), "null_key": F.col("order_id").isNull(),
                "negative_amount": _any([_amount_bad("price"), _amount_bad("freight_value")])}
    if table == "shop_payments":
        return {"null_key": F.col("order_id").isNull(), "negative_amount": _any([_amount_bad("payment_value")])}
    if table == "shop_reviews":
        lo, hi = SCORE_RANGE
        return {"bad_timestamp": _any([is_bad_ts("review_creation_date"), is_bad_ts("review_answer_timestamp")]),
                "null_key": F.col("review_id").isNull(),
                "bad_score": F.coalesce(~F.col("review_score").between(lo, hi), F.lit(True))}
    if table == "shop_closed_deals":
        return {"bad_timestamp": is_bad_ts("won_date"), "null_key": F.col("mql_id").isNull()}
    raise ValueError(f"no rules for {table}")


VALIDATED = ("shop_orders", "shop_order_items", "shop_payments", "shop_reviews", "shop_closed_deals")
SHORT_NAMES = {"shop_orders": "orders", "shop_order_items": "items", "shop_payments": "payments",
               "shop_reviews": "reviews", "shop_closed_deals": "deals"}


def flag_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``broken_rules``: the names of the rules a row breaks (empty when clean)."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return df.withColumn("broken_rules", F.filter(names, lambda x: x.isNotNull()))


def rule_counts(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """One row per rule with the number of rows breaking it, zero included."""
    row = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("bad_rows")) for name in rules])
    return row.select(F.explode(pairs).alias("r")).select(F.lit(table_name).alias("table_name"), "r.rule", "r.bad_rows")


def validate_sources(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Counts of bad rows per table and rule; with ``quarantine``, write every bad row there.

    Quarantined rows keep their source columns as JSON text, so one table can hold rows of
    every source: columns table_name, position, broken_rules, record.
    """
    counts = []
    for name in VALIDATED:
        raw = read_raw(spark, folder, name, "position" if quarantine else None)
        rules = source_rules(name)
        counts.append(rule_counts(raw, SHORT_NAMES[name], rules))
        if quarantine:
            data_cols = [c for c in raw.columns if c != "position"]
            bad = flag_rules(raw, rules).where(F.size("broken_rules") > 0).select(
                F.lit(SHORT_NAMES[name]).alias("table_name"), "position", "broken_rules",
                F.to_json(F.struct(*data_cols), {"ignoreNullFields": "false"}).alias("record"))
            bad.write.mode("overwrite").partitionBy("table_name").option("partitionOverwriteMode", "dynamic").parquet(quarantine)
    return reduce(DataFrame.unionByName, counts)


def validate_raw_sources(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Bad-row counts per raw fact source and rule; bad rows go to ``quarantine`` (or a fresh
    folder under the session's work folder)."""
    from shopwright.session import fresh_dir
    return validate_sources(spark, folder, quarantine or fresh_dir(spark, "quarantine"))
