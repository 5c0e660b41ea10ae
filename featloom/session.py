"""Session helpers: a local session for tests and scripts, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "featloom",
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with adaptive execution and skew-join handling on and the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder of its own; on a
    cluster an unset folder is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="featloom-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A named output folder under the shared checkpoint folder."""
    # The session's own checkpoint folder has a new name in every application; results outlive it.
    base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return os.path.join(base, "featloom-out", name)


def dataset_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """A named output folder for results derived from one input folder.

    Materialised tables are reused only for the same input folder, and only
    while the names, sizes and times of its files stay the same.
    """
    files = spark.read.format("binaryFile").load(f"{data_dir}/*.parquet")
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20, 0)"))).first()
    digest = hashlib.md5(f"{data_dir} {state[0]} {state[1]}".encode()).hexdigest()[:12]
    return work_dir(spark, f"{name}/{digest}")
