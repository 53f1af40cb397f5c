"""Session helpers and the locations jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sluice",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with settings suited to these jobs.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones; the session time zone is UTC because reading timestamps are epoch
    milliseconds; the web UI is off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Stream checkpoints, lineage cuts and job outputs go below it.  It must be
    a location every executor can reach, so it is read from the session and
    never invented here.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; set it to a shared folder before running "
            "jobs that checkpoint or write state")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder name for one run of a job, below the checkpoint root.

    Nothing is created here; Spark's writers create the folder on first use.
    A new name per run keeps runs apart without deleting anything.
    """
    base = (root or checkpoint_root(spark)).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"
