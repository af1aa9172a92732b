"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: naive timestamps are compared in UTC, AQE re-plans joins and
# coalesces shuffle partitions at run time, and skewed sort-merge joins are split.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(app: str = "shopwright", cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """Return a local session with the settings the jobs expect (tests and single-node runs)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession, local_fallback: bool | None = None) -> str:
    """Return the shared work folder: the context's checkpoint directory.

    On a cluster it comes from ``spark.checkpoint.dir`` (a shared file system path set by the
    deployment) or an earlier ``setCheckpointDir``. Only for local sessions (or with
    ``local_fallback=True``) a fresh folder is made and registered when none is set.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if local_fallback is None:
        local_fallback = sc.master.startswith("local")
    if configured:
        sc.setCheckpointDir(configured)
    elif local_fallback:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopwright-"))
    else:
        raise RuntimeError("no checkpoint directory: set spark.checkpoint.dir to a shared folder")
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared work folder, e.g. for one run's checkpoints."""
    return f"{work_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, kind: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the work folder and read it back.

    This cuts the lineage like a checkpoint, but computes the plan only once, stores columns
    (so later reads prune them) and survives lost executors, since the files are shared.
    """
    path = fresh_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
