"""File sources and sinks: CSV and JSON scans, normalized CSV export, write-once and dated archives."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Besides an empty field, these texts stand for a missing value in source files.
MISSING_TEXTS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def _with_raw_record(schema: StructType | str) -> StructType:
    return StructType(list(as_schema(schema).fields) + [StructField("_record", StringType())])


def as_schema(schema: StructType | str) -> StructType:
    """A schema given as such or as column declarations, like 'id long, name string'."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def csv_records(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    """Records of comma-separated files with a header, typed as declared.

    Quoted fields may hold commas, doubled quotes and (with ``multiline``) line breaks; a file with these is
    read by one task, so large ones should come as a folder of part files. Fields that are empty or one of
    ``MISSING_TEXTS`` become null, all other text is kept as it is. ``_record`` holds the text of records that
    lack fields, have too many, or hold a value of another type, and is null for sound ones; ``_file`` is the
    file's path.
    """
    declared = as_schema(schema)
    texts = StructType([StructField(f.name, StringType()) for f in declared])
    raw = (spark.read.schema(_with_raw_record(texts)).option("header", True).option("escape", '"').option("multiLine", multiline)
           .option("columnNameOfCorruptRecord", "_record").option("columnPruning", False).csv(path))
    raw = raw.select(*[F.when(~F.col(f.name).isin(*MISSING_TEXTS), F.col(f.name)).alias(f.name) for f in declared],
                     "_record", F.col("_metadata.file_path").alias("_file"))
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in declared]
    mistyped = reduce(or_, [F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull() for f in declared])
    whole = F.to_csv(F.struct(*texts.names), {"escape": '"'})
    return raw.select(*typed, F.coalesce("_record", F.when(mistyped, whole)).alias("_record"), "_file")


def json_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Records of JSON documents, each one object or an array of objects, with ``_record`` and ``_file``
    as ``csv_records`` has them. Fields that an object lacks are null; a value of another type marks all
    records of its document, since it can't be told which of them to trust."""
    raw = (spark.read.schema(_with_raw_record(schema)).option("multiLine", True)
           .option("columnNameOfCorruptRecord", "_record").json(path))
    return raw.select("*", F.col("_metadata.file_path").alias("_file"))


def csv_scan(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    """The sound records of ``csv_records``."""
    return csv_records(spark, path, schema, multiline).where("_record is null").drop("_record", "_file")


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Normalized CSV: a header, no index column, fields with commas, quotes or line breaks quoted,
    nulls empty, spaces around values kept."""
    (df.write.mode(mode).option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` unless ``path`` already exists; the plan is not even run when it does."""
    writer = df.write.mode("ignore")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.format(fmt).save(path)


def dated_snapshot(df: DataFrame, path: str, run_date: str) -> None:
    """Archive a batch under its run date; a rerun on the same day replaces only that day's folder."""
    (df.withColumn("load_date", F.lit(run_date).cast("date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(path))


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a readable table exists at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def current_path(spark: SparkSession, path: str) -> str:
    """Folder that holds the table at ``path`` now: its newest version, or ``path`` itself if there is none."""
    log = f"{path.rstrip('/')}_versions"
    if not table_exists(spark, log):
        return path
    return spark.read.parquet(log).orderBy(F.col("number").desc()).first()["folder"]


def write_version(df: DataFrame, path: str) -> str:
    """Write a whole new version of the table at ``path`` and make it the current one; return its folder.

    The new rows go to a folder of their own, which is entered in a log once it is complete. So ``df`` may read
    the current version, and a stop at any moment leaves that in force. Earlier versions stay. Two writers of one
    table must not run at the same time.
    """
    spark, log = df.sparkSession, f"{path.rstrip('/')}_versions"
    number = spark.read.parquet(log).agg(F.max("number")).first()[0] + 1 if table_exists(spark, log) else 1
    folder = f"{path.rstrip('/')}_v{number}_{uuid.uuid4().hex}"
    df.write.parquet(folder)
    spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(log)
    return folder


def stage_batch(df: DataFrame, schema: StructType) -> DataFrame:
    """Coerce a batch to the target's column names, order and types (absent columns become null)."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])
