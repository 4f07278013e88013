"""Session helpers: the shared work folder and a local session for tools and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    It is the folder the session names in ``spark.checkpoint.dir`` (or set
    with ``SparkContext.setCheckpointDir``).  On a cluster an unset folder is
    an error: a machine-local temporary folder would lose state with the
    executor that wrote it.  Only a local-mode session, whose tasks all run
    on one machine, gets a fresh scratch folder when none is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: set it to a folder every executor shares"
    )


def shuffle_partitions(spark: SparkSession, default: int = 200) -> int:
    """The session's shuffle partition count, or ``default`` when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", str(default))
    try:
        return max(1, int(value))
    except ValueError:
        return default


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "rowtide", job, uuid.uuid4().hex)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that every use sees the same rows."""
    path = os.path.join(new_run_folder(df.sparkSession, job), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app: str = "rowtide", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session configured like the cluster: AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
