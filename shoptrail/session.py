"""Spark session defaults and the shared work folder.

Jobs that must materialise data (stores, quarantines, checkpoints, exports)
write below a *work folder*.  On a cluster it is the shared folder named by
``spark.checkpoint.dir``; only when that setting is missing (a laptop, a test)
does :func:`work_folder` create a private temporary folder and register it as
the checkpoint folder of the session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "shoptrail", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tuned for.

    Adaptive execution re-plans joins (broadcast when a side turns out small,
    split skewed partitions) and coalesces small shuffle partitions at run time.
    The UI server stays off.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a folder already given to the context);
    only when neither is set does it create a private temporary folder and
    register it with the context, as a local run or a test needs.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="shoptrail-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def together(job: Callable, *given: Iterable) -> list:
    """Run a small Spark job for each item at the same time, as ``map`` would one after the other."""
    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(job, *given))


def written_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the checkpoint root and read back, for results that several steps share.

    Unlike a cache it outlives lost executors, and no step repeats the work behind it.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
